"""Spark session configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# IN filters with up to this many values are pushed down to skip non-matching Parquet pages.
MAX_PUSHDOWN_VALUES = 128

REQUIRED_SETTINGS = {
    # Use UTC for day and hour boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Allow duplicate keys in JSON objects; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
    # The JVM's case mappings are faster than ICU's, which also take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages expand their input, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# In local mode, listing directories on the driver is faster than launching a job, and this
# checkpoint manager renames files without spawning a process per rename.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. The table readers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (
        PREFERRED_SETTINGS | (LOCAL_SETTINGS if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int | str = "*", memory: str = "4g", settings: Mapping | None = None
) -> SparkSession:
    """Return a configured local session for tests and experiments, with optional extra ``settings``."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("millrace")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=dict(settings or {}))
    )
    return configure(builder.getOrCreate())
