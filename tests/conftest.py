import os

import pytest

from seatledger.session import create_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST transitions, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            # The tests run many tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample datasets")
    return datasets.Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
