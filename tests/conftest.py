from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from splitline.operators.groups import GROUP_ROWS_SETTING
from splitline.operators.joins import BROADCAST_ROWS_SETTING
from splitline.session import build_session
from splitline.workspace import TASK_ROWS_SETTING
from tests.support import SMALL_TASK_ROW_LIMIT


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        # Fault recovery tests may delete a stage's input repeatedly, forcing many retries.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low group size threshold, so small inputs exercise the large-group code paths."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session like `crowded_spark`, with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "8")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def narrow_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low per-task row limit, so small inputs need more partitions than configured."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(SMALL_TASK_ROW_LIMIT))
    return session
