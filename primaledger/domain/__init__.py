"""Static reference data for the six markets: countries, lines of business, accounts and metrics."""
