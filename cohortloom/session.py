"""SparkSession configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

# These settings do not affect results. The JVM never JIT-compiles methods over 8,000 bytes, so Spark
# must split the generated code for wide rows. Omitting the codegen stage ID from class names lets
# otherwise identical stages share compiled code.
CODE_GENERATION_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("cohortloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **CODE_GENERATION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_code_generation(spark: SparkSession) -> None:
    """Apply :data:`CODE_GENERATION_SETTINGS` to an existing session, keeping any values already set."""
    for key, value in CODE_GENERATION_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    Inputs that already have enough partitions are not shuffled.
    """
    cores = core_count(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Run independent Spark actions in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max(max_workers, 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
