"""Default Spark session configuration for the warehouse."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE uses runtime sizes rather than estimates, so it can safely broadcast larger tables.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Some streams keep state per customer or line, which must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints are intermediate results; let Spark clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled loads are monitored through the audit tables and the event log.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "cupel") -> SparkSession.Builder:
    """Return a builder with :data:`SPARK_CONFIG`. Deployments set master, resources and storage."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
