"""Company, group, market and regional indicators, computed for all countries and years at once."""
