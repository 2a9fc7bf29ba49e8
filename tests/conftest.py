import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Hour and day boundaries must be computed in UTC, even if the session time zone is not aligned with them.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables_left(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that lists the labels of its intermediate tables."""
    checkpoint_dir = tmp_path / "shared"
    original_dir = spark.conf.get("spark.checkpoint.dir", "")
    # This config cannot be changed through `spark.conf` once the session has started.
    sql_conf = spark._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(checkpoint_dir))
    yield lambda: sorted(
        table_path.name.rpartition("-")[0] for table_path in checkpoint_dir.iterdir()
    )
    sql_conf.setConfString("spark.checkpoint.dir", original_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
