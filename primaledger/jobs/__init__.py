"""Jobs that read and validate source data, write tables, views or files, and return a run summary."""
