"""Job input source backed by a landing folder of raw files."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.concurrency import memoize_by_key
from primaledger.errors import InputError
from primaledger.feeds import (
    argentina,
    chile,
    colombia,
    ecuador,
    full_income,
    mexico,
    peru,
    provider,
)
from primaledger.operators.headers import HeaderRules
from primaledger.operators.rows import (
    get_loadable_rows,
    empty_dataframe,
    get_rejected_files,
    union_by_name,
)
from primaledger.sources import blocks, groups, payloads, workbooks
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import FILE_TABLES, TABLES
from primaledger.storage import (
    escaped,
    exists,
    glob_paths,
    create_scratch_folder,
    staged,
)


class CsvFeed(NamedTuple):
    read: Callable[[CsvFiles], DataFrame]
    headers: HeaderRules


WORKBOOK_FEEDS = (
    argentina.STATEMENTS_FEED,
    chile.STATEMENTS,
    mexico.POLICIES_FEED,
    mexico.RESULTS_FEED,
    peru.STATEMENTS,
    peru.PREMIUMS_FEED,
    *provider.FEEDS,
)
CSV_FEEDS = {
    argentina.BALANCES_FEED: CsvFeed(
        argentina.balance_records, argentina.BALANCE_HEADERS
    ),
    colombia.FILINGS_FEED: CsvFeed(colombia.filing_records, colombia.HEADERS),
}
# The provider's body sheet becomes ``provider_rows``, so only its other sheets are needed as cells.
PROVIDER_GRID_SHEETS = (
    provider.RATE_SHEET,
    mexico.BALANCE_SHEET,
    full_income.WIDE_SHEET,
)
# Each micro-batch's paths are collected to the driver. Files over this limit go to the next batch of the same run.
PATHS_PER_BATCH = 10_000


class LandingFolder(TableFolder):
    """Expose the XLSX, CSV and JSON files under ``path/<delivery>/<feed>/`` as input tables.

    Millions of small files are better stored as rows in ``file_tables``, which take precedence if they exist. Tables
    that no feed supplies fall back to ``TableFolder``; the manually edited ``account_map`` may also be supplied as
    ``account_map.csv``. Each sheet is extracted once and staged on shared storage, as its reader makes several passes.
    Provider files are routed to a reader by file name, so leftover copies are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_tables: Sequence[str] = FILE_TABLES
    ):
        super().__init__(spark, path)
        self._file_tables = [name for name in file_tables if self.has(name)]
        self._sheets = memoize_by_key(self._unpack_sheets)
        self._bodies = memoize_by_key(self._unpack_bodies)

    @classmethod
    def of(cls, source: TableFolder) -> "LandingFolder":
        """Return ``source`` if it is already a ``LandingFolder``, otherwise create one for the same path."""
        return source if isinstance(source, cls) else cls(source.spark, source.path)

    def table(self, name: str) -> DataFrame:
        if name in CSV_FEEDS:
            return CSV_FEEDS[name].read(self.csv(name))
        match name:
            case "landed_files" if self._file_tables:
                return union_by_name(*map(super().table, self._file_tables))
            case "landed_files":
                return self.files(*WORKBOOK_FEEDS, *CSV_FEEDS, groups.FEED)
            case "sheet_cells":
                return self.cells(*WORKBOOK_FEEDS)
            case "provider_rows":
                return self.provider_rows(*provider.FEEDS)
            case "ec_ranking":
                return ecuador.cast_ranking_columns(
                    self.csv(self._landed(name)).table(ecuador.RANKING_COLUMNS)
                )
            case "ec_directory":
                return ecuador.read_directory(self.csv(self._landed(name)))
            case "account_map" if exists(self.spark, f"{self.path}/{name}.csv"):
                options = {
                    "header": True,
                    "escape": '"',
                    "multiLine": True,
                    "enforceSchema": False,
                }
                return self.spark.read.csv(
                    escaped(f"{self.path}/{name}.csv"), TABLES[name], **options
                )
            case "insurer_groups" if not self.has(name):
                return groups.get_latest_groups(
                    groups.read_group_maps(self.files(groups.FEED))
                )
        return super().table(name)

    def as_filed(self, name: str) -> DataFrame:
        if name == colombia.FILINGS_FEED:
            return colombia.filing_records(
                self.csv(name), colombia.detect_new_columns(self.csv(name))
            )
        return self.table(name)

    def excerpt(
        self,
        name: str,
        row_filter: Callable[[DataFrame], DataFrame],
        search_terms: Sequence[str],
    ) -> DataFrame:
        if name == "ec_ranking":
            return ecuador.read_ranking(
                self._blocks(self._landed(name)), row_filter, search_terms
            )
        return super().excerpt(name, row_filter, search_terms)

    def files(self, *feeds: str) -> DataFrame:
        if self._file_tables:
            return super().files(*feeds)
        paths = self._paths(*feeds)
        return (
            payloads.read_landed_files(self.spark.read, paths)
            if paths
            else empty_dataframe(self.spark, TABLES["landed_files"])
        )

    def cells(self, *feeds: str) -> DataFrame:
        cells = workbooks.extract_cells(union_by_name(*map(self._sheets, feeds)))
        return (
            full_income.with_labels_as_text(cells)
            if provider.FULL_INCOME_FEED in feeds
            else cells
        )

    def provider_rows(self, *feeds: str) -> DataFrame:
        return get_loadable_rows(union_by_name(*map(self._bodies, feeds)))

    def unread(self, feed: str) -> list[DataFrame]:
        if feed in CSV_FEEDS:
            return [self.csv(feed).rejected(CSV_FEEDS[feed].headers)]
        unreadable_files = workbooks.find_unreadable_files(self._sheets(feed))
        empty_files = workbooks.find_files_without_cells(self._sheets(feed)).filter(
            ~provider.resolve_route().isin(*provider.BODY_ROUTES)
        )
        if feed not in provider.FEEDS:
            return [unreadable_files, empty_files.drop("feed")]
        ignored_files = (
            self.files(feed)
            .filter(provider.resolve_route() == "ignored")
            .selectExpr("file_path", "'ignored' AS reason")
        )
        return [
            union_by_name(
                unreadable_files, get_rejected_files(self._bodies(feed)), ignored_files
            ).distinct(),
            empty_files.drop("feed"),
        ]

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        if name in CSV_FEEDS:
            return self.arrivals([name], max_files_per_batch)
        return super().stream(name, max_files_per_batch)

    def rows_of(self, name: str, batch: DataFrame) -> DataFrame:
        return self.arrived(batch).table(name) if name in CSV_FEEDS else batch

    def arrivals(
        self, feeds: Sequence[str], max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files of ``feeds`` for use with ``arrived``. Without file tables, only paths are streamed."""
        if self._file_tables:
            return self._stream_tables(self._file_tables, max_files_per_batch).filter(
                F.col("feed").isin(*feeds)
            )
        reader = self._stream_reader(max_files_per_batch or PATHS_PER_BATCH)
        return payloads.stream_landed_paths(
            reader, f"{escaped(self.path)}/*/{{{','.join(feeds)}}}"
        )

    def arrived(self, batch: DataFrame) -> "LandingFolder":
        """Return a source limited to the files in one micro-batch of ``arrivals``, usable by any batch reader."""
        if not self._file_tables:
            return _FileSubset(
                self.spark, self.path, [file.path for file in batch.collect()]
            )
        folder = create_scratch_folder(self.spark)
        batch.write.parquet(f"{folder}/landed_files")
        return LandingFolder(self.spark, folder)

    def stream_files(
        self, feed: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        if self._file_tables:
            return self._stream_tables(self._file_tables, max_files_per_batch).filter(
                F.col("feed") == feed
            )
        return payloads.read_landed_files(
            self._stream_reader(max_files_per_batch), f"{self.path}/*/{feed}"
        )

    def _unpack_sheets(self, feed: str) -> DataFrame:
        if feed not in provider.FEEDS:
            return staged(workbooks.read_sheets(self.files(feed)))
        routed_files = self.files(feed).filter(provider.resolve_route() != "ignored")
        return staged(workbooks.read_sheets(routed_files, PROVIDER_GRID_SHEETS))

    def _unpack_bodies(self, feed: str) -> DataFrame:
        routed_files = self.files(feed).filter(
            provider.resolve_route().isin(*provider.BODY_ROUTES)
        )
        return staged(provider.ingest_body_sheets(routed_files, numbers_as_text=True))

    def _paths(self, *feeds: str) -> list[str]:
        return glob_paths(self.spark, self.path, f"*/{{{','.join(feeds)}}}")

    def _index_csv(self, feed: str) -> CsvFiles:
        if self._file_tables and feed in CSV_FEEDS:
            return super()._index_csv(feed)
        return CsvFiles.of_blocks(self._blocks(feed))

    def _blocks(self, feed: str) -> DataFrame:
        lines = blocks.read_blocks(self.spark, self._paths(feed))
        return lines.withColumn("file_path", F.substring_index("file_path", "/", -3))

    def _landed(self, feed: str) -> str:
        """Return ``feed``, or raise ``InputError`` if it has no folder."""
        if not self._paths(feed):
            raise InputError(f"Nothing has landed at {self.path}/*/{feed}")
        return feed


class _FileSubset(LandingFolder):
    """A landing folder restricted to an explicit list of files."""

    def __init__(self, spark: SparkSession, path: str, files: Sequence[str]):
        super().__init__(spark, path, file_tables=())
        self._files = files

    def _paths(self, *feeds: str) -> list[str]:
        return [escaped(file) for file in self._files if file.split("/")[-2] in feeds]
