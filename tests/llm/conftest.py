import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting):
    """Reduce partition counts to limit per-task overhead, since these jobs have many small stages."""
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.leafNodeDefaultParallelism", 2)
