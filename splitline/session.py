"""SparkSession builder with the recommended configuration for these jobs.

The settings are for tuning only; jobs produce the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("splitline")
        .setAll([*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()])
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
