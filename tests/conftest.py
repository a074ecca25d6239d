import os
from itertools import count
from pathlib import Path

import pytest

from lootlens.runtime import build_session
from lootlens.sources.exports import Exports
from lootlens.sources.store import Store
from tests.arrivals import landed_tables
from tests.awkward import generate_edge_case_tables
from tests.rows import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR does not name the folder that holds sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_dir(data_root) -> str:
    """Path to the standard dataset: about a thousand players over ten months."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small dataset of edge cases."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_exports(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), ())
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def archive(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "archive"))


@pytest.fixture
def landed(spark, tmp_path):
    """Factory for exports of rows loaded before April 23 or on ``load_days``, excluding the indices in ``held_up``."""
    export_ids = count()

    def make_exports(*load_days, held_up=()) -> Exports:
        return Exports(
            spark,
            write_exports(
                tmp_path / f"exports{next(export_ids)}",
                landed_tables(load_days, held_up),
            ),
        )

    return make_exports
