"""Job registry. Each job takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

Jobs only pass input tables to a function or class that takes DataFrames and settings, defined alongside the job or
in ``operators`` and ``streaming``. Jobs that can be expressed in SQL have a ``<job>.sql`` file next to their code.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    archive,
    boards,
    climate,
    ingest,
    live,
    models,
    names,
    quality,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (ingest, archive, upkeep, live, boards, names, quality, climate, models)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }
