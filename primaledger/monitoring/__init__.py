"""Feed monitoring: freshness, completeness, label mapping coverage and entity resolution."""
