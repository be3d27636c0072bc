"""Tables loaded incrementally from the archive folder. Each tracks its loaded files and reads only new ones."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from skyledger.operators.files import FILE_ROW_SCHEMA
from skyledger.operators.readings import (
    filter_finite_readings,
    local_date,
    with_event_time,
)
from skyledger.operators.splitting import split_at_median_time
from skyledger.operators.summaries import (
    DAILY_KEYS,
    DAILY_SUMMARY_SCHEMA,
    merge_summaries,
    summarize,
    temperature_stats,
)
from skyledger.sources import tables
from skyledger.sources.archive_folder import ArchiveFolder
from skyledger.sources.packed_files import PackedFiles, restore_archive_folder
from skyledger.sources.part_files import PartFiles
from skyledger.sources.table_set import TableSpec, TableSet
from skyledger.sources.workspace import new_folder

_LOADED_FILES_TABLE = TableSpec("file_name string")


class CompactedArchive:
    """The archive's many small CSV files, compacted into a Parquet table partitioned by ``local_date``.

    Rows with no valid timestamp go to the null partition. A run writes one file per partition, or several if large.
    """

    def __init__(self, spark: SparkSession, folder: str):
        readings = TableSpec(
            f"{FILE_ROW_SCHEMA}, local_date date", partition_by=("local_date",)
        )
        self._store = TableSet(
            spark, folder, {"readings": readings, "loaded": _LOADED_FILES_TABLE}
        )

    def refresh(self, source: PartFiles) -> int:
        """Append rows from new files and return the row count. Nothing is committed unless every row was written."""
        with self._store.commit() as commit:
            batch = source.read_new(commit.read("loaded"))
            if batch is None:
                return 0
            metrics = Observation()
            dated = with_event_time(
                batch.rows.observe(metrics, count("*").alias("rows"))
            ).select("*", local_date())
            rows_written = commit.append("readings", dated).count()
            # The observed count is missing for an empty run and inflated after a retry, so recount in those cases.
            if (
                rows_written == 0 or rows_written != metrics.get["rows"]
            ) and rows_written != batch.rows.count():
                raise RuntimeError(
                    f"compaction wrote {rows_written} rows, which is not what it read"
                )
            commit.append("loaded", batch.names)
        return rows_written

    def read(self) -> DataFrame:
        return self._store.snapshot().read("readings")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive folder and summarise the written table per date."""
    compacted = CompactedArchive(spark, new_folder(spark, "compacted"))
    compacted.refresh(ArchiveFolder(spark, restore_archive_folder(spark, data_dir)))
    return (
        compacted.read()
        .groupBy("local_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_name").alias("source_files"),
            count_distinct("city_name").alias("cities"),
            F.sum("humidity").alias("humidity_sum"),
        )
    )


class DailySummary:
    """Temperature aggregates per city and day. Late readings are merged into their day without rescanning history."""

    def __init__(self, spark: SparkSession, folder: str):
        summary_spec = TableSpec(
            DAILY_SUMMARY_SCHEMA, partial(merge_summaries, keys=DAILY_KEYS)
        )
        self._store = TableSet(
            spark, folder, {"days": summary_spec, "loaded": _LOADED_FILES_TABLE}
        )

    def seed(self, archive: DataFrame) -> None:
        """Initialize the table from archived readings. Subsequent calls are no-ops."""
        self._store.seed("days", self._summarize(archive))

    def refresh(self, source: PartFiles) -> None:
        """Merge files that have not been loaded yet into the summary."""
        with self._store.commit() as commit:
            batch = source.read_new(commit.read("loaded"))
            if batch is not None:
                commit.append("days", self._summarize(batch.rows), combined=True)
                commit.append("loaded", batch.names)

    def read(self) -> DataFrame:
        return (
            self._store.snapshot()
            .read("days")
            .select(*DAILY_KEYS, *temperature_stats())
        )

    @staticmethod
    def _summarize(readings: DataFrame) -> DataFrame:
        return summarize(filter_finite_readings(readings), ["city_name", local_date()])


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a daily summary from the archive table, then refresh it incrementally from the archive files.

    The first refresh receives the older half of the files. The second receives all of them and loads only new ones.
    """
    summary = DailySummary(spark, new_folder(spark, "daily_summary"))
    files = tables.archive_files(spark, data_dir)
    summary.seed(tables.stored_readings(spark, data_dir))
    older_files, _ = split_at_median_time(files, "modified_at", "file_name")
    summary.refresh(PackedFiles(older_files))
    summary.refresh(PackedFiles(files))
    return summary.read()
