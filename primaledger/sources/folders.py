"""Read a job's inputs from a directory of Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from primaledger.concurrency import memoize_by_key
from primaledger.errors import InputError
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.schemas import TABLES
from primaledger.storage import build_glob, exists
from primaledger.versions import VersionedTable

# By default, Spark skips files over a week older than the latest it has seen, which often drops moved or restored files.
UNLIMITED_FILE_AGE = "365000d"


class TableFolder:
    """A directory that stores each input table as ``<name>.parquet`` or as a warehouse-style ``<name>`` subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._csv_files = memoize_by_key(self._index_csv)

    def location(self, name: str) -> tuple[str, dict[str, str]]:
        """Return the path and reader options for a table's current files."""
        if versioned_table := self._versions(name):
            return (
                versioned_table.location(versioned_table.current().folders),
                versioned_table.options,
            )
        for path in (f"{self.path}/{name}", f"{self.path}/{name}.parquet"):
            if exists(self.spark, path):
                return path, {}
        raise InputError(f"There is no table {name} in {self.path}")

    def has(self, name: str) -> bool:
        return any(
            exists(self.spark, f"{self.path}/{candidate}")
            for candidate in (f"{name}.parquet", name)
        )

    def table(self, name: str) -> DataFrame:
        path, options = self.location(name)
        return self.spark.read.schema(TABLES[name]).options(**options).parquet(path)

    def as_filed(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files, including undeclared columns."""
        path, options = self.location(name)
        return self.spark.read.options(**options).parquet(path, mergeSchema=True)

    def excerpt(
        self,
        name: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        search_terms: Sequence[str],
    ) -> DataFrame:
        """Filter a large table with ``filter_fn``. Every row it returns must contain one of ``search_terms``."""
        return filter_fn(self.table(name))

    def files(self, *feeds: str) -> DataFrame:
        """Return the landed files for the given feeds."""
        return self.table("landed_files").filter(F.col("feed").isin(*feeds))

    def csv(self, feed: str) -> CsvFiles:
        """Return a feed's landed CSV files, indexed once and cached for all callers."""
        return self._csv_files(feed)

    def cells(self, *feeds: str) -> DataFrame:
        """Return the workbook cells for the given feeds."""
        return self.table("sheet_cells").filter(F.col("feed").isin(*feeds))

    def provider_rows(self, *feeds: str) -> DataFrame:
        """Return the data rows for the given data provider feeds."""
        return self.table("provider_rows").filter(F.col("feed").isin(*feeds))

    def unread(self, feed: str) -> list[DataFrame]:
        """Return reject records for a feed's unparsed files. Always empty here, as tables hold only parsed data."""
        return []

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        return self._stream_tables([name], max_files_per_batch)

    def rows_of(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Return the table rows for one micro-batch of its ``stream``."""
        return batch_df

    def stream_files(
        self, feed: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a feed's landed files as a stream."""
        return self.stream("landed_files", max_files_per_batch).filter(
            F.col("feed") == feed
        )

    def _versions(self, name: str) -> VersionedTable | None:
        versioned_table = VersionedTable(self.spark, f"{self.path}/{name}")
        return versioned_table if versioned_table.current() else None

    def _index_csv(self, feed: str) -> CsvFiles:
        return CsvFiles.of_payloads(self.files(feed))

    def _stream_tables(
        self, names: list[str], max_files_per_batch: int | None
    ) -> DataFrame:
        reader = self._stream_reader(max_files_per_batch).schema(TABLES[names[0]])
        if not any(map(self._versions, names)):
            # A streaming source cannot be a single file path, but it can be a glob that matches one file.
            return reader.parquet(
                build_glob(
                    self.path,
                    [name + suffix for name in names for suffix in ("", ".parquet")],
                )
            )
        if len(names) > 1:
            raise InputError(
                f"Versioned tables cannot be followed together: {', '.join(names)}"
            )
        path, options = self.location(names[0])
        return reader.options(**options).parquet(path)

    def _stream_reader(self, max_files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", max_files_per_batch)
            if max_files_per_batch
            else reader
        )
