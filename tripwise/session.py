"""A SparkSession builder tuned for these jobs. The settings affect only performance, not results."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Recording the Python call site of every column expression takes longer than many report queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Hyperparameter tuning reuses a few hundred codegen stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Random forest training shuffles millions of small JVM objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def session_builder() -> SparkSession.Builder:
    """A builder that leaves the master, memory and ``spark.checkpoint.dir`` to the cluster's configuration."""
    return SparkSession.builder.appName("tripwise").config(map=_SETTINGS)
