import os
from pathlib import Path

import pytest

from pitwall.session import build_session
from pitwall.warehouse.build import build_source_star
from tests.archive import make_small_season
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_dir):
    """Return the path to a mid-sized test archive."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def season(spark):
    return make_small_season(spark)


@pytest.fixture(scope="session")
def season_star(season):
    return build_source_star(season)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even in tiny tables."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
