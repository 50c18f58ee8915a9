"""SparkSession helpers. The CLI builds its own session, but jobs can run in any session."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run the same plans in every micro-batch; cache their generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    name: str = "careloop", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partitions come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=_DEFAULT_CONFIG | (settings or {}))
        .getOrCreate()
    )


def get_task_count(spark: SparkSession) -> int:
    """Return a task count that fully utilizes the cluster and is independent of input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
