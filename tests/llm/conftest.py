import pyarrow.parquet as pq
import pytest

from tillsight.session import overridden


@pytest.fixture(scope="package", autouse=True)
def shuffled_joins(spark):
    """Disable automatic broadcast joins so small tables are shuffled, as they would be at scale."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample(sample_folder):
    """Provide `sample(name)`, which reads a table from the sample folder as a list of dicts."""
    return lambda name: pq.read_table(f"{sample_folder}/{name}.parquet").to_pylist()
