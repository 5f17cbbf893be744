import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small DataFrame from rows and a schema string, over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
