"""Working space for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import session_settings
from skyledger.sources.filesystem import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files are not read again once the table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Names of the intermediate tables staged so far by the innermost computation.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("intermediates")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root shared by all executors.

    It may be unset only in local mode, which falls back to a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a folder, view or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace. The folder is not created until the first write."""
    return f"{_workspace_path(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which suits large data and gives joins accurate size statistics."""
    return stage_result(rows.sparkSession, lambda: rows)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete the intermediate tables it staged. Nothing else may read them."""
    name = unique_name("staged")
    _INTERMEDIATE_PATHS.get([]).append(name)
    return _write_result(spark, compute, f"{_workspace_path(spark)}/{name}")


def stage_resumable_result(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str, name: str
) -> DataFrame:
    """Like ``stage_result``, but write to ``folder`` and reuse an earlier run's completed result of the same name.

    Each attempt writes its own table and records it in a marker file on success, so partial output is never read.
    """
    store = Folder(spark, folder)
    marker = f"{name}.done"
    if not store.holds(marker):
        attempt_name = unique_name(name)
        _write_result(spark, compute, f"{store.path}/{attempt_name}")
        store.create_text(marker, attempt_name)
    return spark.read.parquet(escape_glob(f"{store.path}/{store.read_text(marker)}"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _workspace_path(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/skyledger"


def _write_result(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str
) -> DataFrame:
    intermediates: list[str] = []
    token = _INTERMEDIATE_PATHS.set(intermediates)
    try:
        result_df = compute()
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            result_df.write.parquet(folder)
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    for name in intermediates:
        Folder(spark, _workspace_path(spark)).remove(name)
    return spark.read.schema(result_df.schema).parquet(escape_glob(folder))
