"""File utilities for any Hadoop-compatible file system, and shared storage for intermediate results.

Intermediate results are written under the cluster's ``spark.checkpoint.dir``, so once materialized they
survive the loss of any executor.
"""

import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import unquote

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array(spark: SparkSession, class_name: str, elements: Sequence):
    array = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, class_name), len(elements)
    )
    array[:] = elements
    return array


def escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?,{}\[\]]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, on any file system that Spark can read."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains anything besides the marker and hidden files that Spark's readers skip."""
    file_system, pattern = _get_fs_and_path(spark, f"{escaped(folder)}/[^_.]*")
    return bool(file_system.globStatus(pattern))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, escaped for Spark's readers."""
    file_system, glob = _get_fs_and_path(spark, f"{escaped(folder)}/{pattern}")
    return [
        escaped(status.getPath().toString())
        for status in file_system.globStatus(glob) or ()
    ]


def build_glob(folder: str, names: Sequence[str]) -> str:
    """Build a single path or glob pattern that matches the given entries of ``folder``."""
    alternatives = ",".join(map(escaped, names))
    return f"{escaped(folder)}/{alternatives if len(names) == 1 else f'{{{alternatives}}}'}"


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in ``folder`` that match a glob pattern."""
    file_system, glob = _get_fs_and_path(spark, f"{escaped(folder)}/{pattern}")
    return [status.getPath().getName() for status in file_system.globStatus(glob) or ()]


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of ``frame``'s input files, listing each folder once and reading no data."""
    names_by_folder = defaultdict(set)
    for path in frame.inputFiles():
        folder, _, name = unquote(path).rpartition("/")
        names_by_folder[folder].add(name)
    total = 0
    for folder, names in names_by_folder.items():
        file_system, hadoop_path = _get_fs_and_path(frame.sparkSession, f"{folder}/")
        total += sum(
            file.getLen()
            for file in file_system.listStatus(hadoop_path)
            if file.getPath().getName() in names
        )
    return total


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or folder. The destination must not already exist."""
    (file_system, src), (_, dst) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, to
    )
    if file_system.exists(dst) or not (
        file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)
    ):
        raise OSError(f"Could not move {path} to {to}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Fails if ``path`` already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())
    move(spark, temp_path, path)


def _without_checksums(spark: SparkSession, file_system):
    """Use the raw file system for local paths, since checksum files prevent concat, atomic renames and later edits."""
    if file_system.getUri().getScheme() != "file":
        return file_system
    raw_fs = _get_hadoop_class(spark, "fs.RawLocalFileSystem")()
    raw_fs.initialize(file_system.getUri(), file_system.getConf())
    return raw_fs


def _join(spark: SparkSession, file_system, parts: Sequence, whole) -> None:
    """Concatenate ``parts`` into ``whole`` natively (HDFS relinks the blocks), or by copying if that is unsupported."""
    file_system.create(whole).close()
    try:
        if parts:
            file_system.concat(whole, _java_array(spark, "fs.Path", parts))
    except UnsupportedOperationException:
        _copy_together(spark, file_system, parts, whole)


def _copy_together(spark: SparkSession, file_system, parts: Sequence, whole) -> None:
    with closing(file_system.create(whole, True)) as output_stream:
        for part in parts:
            with closing(file_system.open(part)) as input_stream:
                _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                    input_stream, output_stream, 1 << 20
                )


def _replace_file(spark: SparkSession, file_system, new, location) -> None:
    """Atomically replace ``location`` with ``new``. A plain rename suffices locally; HDFS needs ``OVERWRITE``."""
    if file_system.getUri().getScheme() != "file":
        overwrite = _java_array(
            spark,
            "fs.Options$Rename",
            [_get_hadoop_class(spark, "fs.Options$Rename").OVERWRITE],
        )
        _get_hadoop_class(spark, "fs.FileUtil").rename(
            file_system, new, location, overwrite
        )
    elif file_system.isDirectory(location) or not file_system.rename(new, location):
        raise OSError(f"Could not replace {location.toString()}")


@contextmanager
def one_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder for part files, then concatenate them in order into a single file at ``path``.

    A file named ``head`` comes first. The staging folder is a sibling of ``path``, so the result can be committed
    with a rename. Any failure before the rename leaves the existing file intact.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    folder = f"{parent}/.{name}.{uuid.uuid4().hex}"
    file_system, staging_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
        file_system = _without_checksums(spark, file_system)
        statuses = file_system.globStatus(
            _get_hadoop_class(spark, "fs.Path")(f"{escaped(folder)}/{{head,part-*}}")
        )
        parts = {
            status.getPath().getName(): status.getPath()
            for status in statuses
            if status.getLen()
        }
        sorted_names = sorted(
            parts, key=lambda part: -1 if part == "head" else int(part.split("-")[1])
        )
        merged, target = (
            _get_hadoop_class(spark, "fs.Path")(uri)
            for uri in (f"{folder}/whole", f"{parent}/{name}")
        )
        _join(spark, file_system, [parts[part] for part in sorted_names], merged)
        _replace_file(spark, file_system, merged, target)
    finally:
        file_system.delete(staging_path, True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it if needed. Only local mode may use a temporary fallback."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="primaledger-")
        file_system, hadoop_path = _get_fs_and_path(spark, Path(folder).as_uri())
        file_system.deleteOnExit(hadoop_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{get_checkpoint_folder(spark)}/primaledger-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def checkpoint_to_storage(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, preserving its partitioning and ordering."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet on shared storage and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics, so a join
    broadcasts it if it is small enough and shuffles it otherwise.
    """
    path = f"{create_scratch_folder(frame.sparkSession)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
