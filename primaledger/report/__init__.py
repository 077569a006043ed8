"""Annual market report generation, news extraction and auditing."""
