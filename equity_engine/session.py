"""Recommended Spark session configuration. No job depends on these settings for correctness."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Adaptive query execution splits partitions skewed by hot symbols.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Full statements far exceed the default 100-field limit for whole-stage codegen.
    "spark.sql.codegen.maxFields": "300",
    # Iterative jobs rerun the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state retains every key seen, so it outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "equity-engine") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Later ``config`` calls override them."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)
