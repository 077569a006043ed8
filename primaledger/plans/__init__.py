"""Named queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Load and publish queries run the real job against a scratch warehouse on shared storage and return the data it
wrote. Queries that only read files are dry runs of the job that unpacks them. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use to compute expected results.
"""

from datetime import date

FOCUS_YEAR = 2025
AS_OF = date(2026, 8, 11)
