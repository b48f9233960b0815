import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few partitions: the inputs are small, and each partition of a Python stage costs a worker round trip."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 3)
