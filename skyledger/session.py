"""SparkSession setup for the CLI, and scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "skyledger",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Live views rerun the same plans every micro-batch, and together they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression would take longer than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle sizes come from ``settings`` or ``spark-submit``."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the parent's SQL config plus overrides, for DataFrames that are evaluated later.

    It shares the SparkContext, catalog tables and cache, but not temporary views or functions.
    """
    derived_session = spark.newSession()
    initial_conf = derived_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            derived_session.conf.set(key, value)
    return derived_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    A streaming query copies the session's settings when it starts, so it keeps them for its lifetime.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
