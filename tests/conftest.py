from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazecast.jobs.service import Service
from hazecast.session import build_session
from tests import toy_snapshot
from tests.support import groups_limited_to


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a time zone that is far from UTC and observes DST, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=[100_000, 7], ids=["whole groups", "split groups"])
def either_route(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test once with each group in a single task, and once with all but the smallest groups split."""
    with groups_limited_to(spark, request.param):
        yield


@pytest.fixture
def service(spark: SparkSession, tmp_path) -> Service:
    return Service(spark, str(tmp_path / "home"))


@pytest.fixture(scope="session")
def toy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return toy_snapshot.write(
        tmp_path_factory.mktemp("toy"), toy_snapshot.generate_tables()
    )
