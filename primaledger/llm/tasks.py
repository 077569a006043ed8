"""Helpers for passing texts and models to Python code running in Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from primaledger.llm.ragged import runs

# Bytes of text that a task processes per batch. A batch exceeds this by at most one document.
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES``, unless the session already configures it.

    By default, 64 MB of text and all its results are held in memory in both the JVM and the Python worker.
    This setting does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over ``texts`` in consecutive slices of about ``BATCH_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[start:end] for start, end in runs(sizes, BATCH_BYTES))


def sanitise_text(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts in an Arrow UDF, returning a column with one result per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply_in_batches, result_type)(sanitise_text(text))


class _PickleByValue:
    """Serialises a value and its classes with cloudpickle, as for task functions. Unpickles as the wrapped value."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model or vocabulary whose size depends on its parameters rather than on the corpus."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
