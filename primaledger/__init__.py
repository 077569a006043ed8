"""Spark pipelines that build ledgers and reports from insurers' regulatory filings in six Latin American markets."""

__version__ = "0.1.0"
