import pytest
from pyspark.sql import SparkSession

from tests.rough_market import generate_dirty_tables, write_dataset
from tests.support import dataset
from tickmart.session import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("databases")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def sample_dir():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("rough"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_pieces(spark, monkeypatch):
    """Split small inputs into many partitions and segments to simulate large inputs."""
    monkeypatch.setattr("tickmart.operators.ordering.SEGMENT_BITS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
