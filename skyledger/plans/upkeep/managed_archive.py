"""A writable archive table that supports backfilling from the topic and rolling up old readings into summaries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count, lit

from skyledger.functions.clock import archive_date_text, parse_clock
from skyledger.operators.messages import to_archive_rows
from skyledger.operators.readings import local_date, filter_timed_readings
from skyledger.operators.summaries import (
    DAILY_KEYS,
    DAILY_SUMMARY_SCHEMA,
    merge_summaries,
    summary_merge_aggregates,
    summarize,
    temperature_stats,
)
from skyledger.schemas import ARCHIVE_SCHEMA, READING_COLUMNS
from skyledger.sources import tables
from skyledger.sources.table_set import TableSpec, TableSet
from skyledger.sources.workspace import new_folder, stage_as_parquet

RETENTION_CUTOFF = datetime(2024, 4, 1)


class ManagedArchive:
    """Raw readings plus daily summaries of expired readings. Every change is a single atomic commit."""

    def __init__(self, spark: SparkSession, folder: str):
        summary_spec = TableSpec(
            DAILY_SUMMARY_SCHEMA, partial(merge_summaries, keys=DAILY_KEYS)
        )
        self.store = TableSet(
            spark, folder, {"raw": TableSpec(ARCHIVE_SCHEMA), "summaries": summary_spec}
        )

    def start_from(self, path: str) -> None:
        """Shallow-clone a Parquet archive table, whose files are never modified. No-op if already initialized."""
        with self.store.commit() as commit:
            if not commit.parts:
                commit.start_from("raw", path)

    def backfill(self, messages: DataFrame) -> DataFrame:
        """Insert and return the deduplicated readings from ``messages`` that are missing from the archive.

        Readings must have a name and a valid timestamp. Those before the latest retention cutoff are skipped,
        since the summaries may already include them.
        """
        with self.store.commit() as commit:
            is_retained = col("creation_time") >= commit.notes.get("expired_before", "")
            incoming = stage_as_parquet(
                filter_timed_readings(to_archive_rows(messages))
                .filter(is_retained)
                .select(*READING_COLUMNS)
            )
            return commit.append(
                "raw", _find_new_readings(incoming, commit.read("raw"))
            )

    def expire(self, before: datetime) -> None:
        """Replace readings that have a name and a valid timestamp before the cutoff with daily per-city summaries."""
        cutoff = before.isoformat(sep=" ", timespec="seconds")
        # Valid timestamps sort lexicographically, so this predicate can skip whole row groups before any parsing.
        is_old = col("creation_time") < cutoff
        is_expired = (
            is_old
            & col("city_name").isNotNull()
            & parse_clock(col("creation_time")).isNotNull()
        )
        with self.store.commit() as commit:
            raw = commit.read("raw")
            expired = filter_timed_readings(raw.filter(is_old))
            if not expired.isEmpty():
                commit.append(
                    "summaries",
                    summarize(expired, ["city_name", local_date()]),
                    combined=True,
                )
                commit.replace("raw", raw.filter(~is_expired))
                commit.notes["expired_before"] = max(
                    cutoff, commit.notes.get("expired_before", "")
                )

    def raw_readings(self) -> DataFrame:
        return self.store.snapshot().read("raw")

    def tiers(self) -> DataFrame:
        """Return the stored row count, underlying reading count and temperature statistics per city and ``tier``."""
        snapshot = self.store.snapshot()
        raw_tier = summarize(snapshot.read("raw"), ["city_name"]).withColumns(
            {"tier": lit("raw"), "kept_rows": col("readings")}
        )
        summary_tier = (
            snapshot.read("summaries")
            .groupBy("city_name")
            .agg(
                lit("summary").alias("tier"),
                count("*").alias("kept_rows"),
                *summary_merge_aggregates()
            )
        )
        return raw_tier.unionByName(summary_tier).select(
            "city_name", "tier", "kept_rows", *temperature_stats()
        )


def _find_new_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming readings that are not already stored, as archive rows.

    Only archive rows for the incoming dates are shuffled; the broadcast is bounded at one row per date. Unlike an
    anti-join, grouping the union of both sides treats nulls as equal and deduplicates before the shuffle.
    """
    day = col("creation_time").substr(1, 10)
    incoming_days = broadcast(incoming.select(day.alias("day")).distinct())
    existing = stored.join(incoming_days, day == col("day"), "left_semi").select(
        *READING_COLUMNS
    )
    combined = incoming.withColumn("is_stored", lit(False)).unionByName(
        existing.withColumn("is_stored", lit(True))
    )
    missing = (
        combined.groupBy(*READING_COLUMNS)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
    )
    return missing.select(
        *READING_COLUMNS, archive_date_text(col("creation_time")).alias("creation_date")
    )


def _create_writable_copy(spark: SparkSession, data_dir: str) -> ManagedArchive:
    archive = ManagedArchive(spark, new_folder(spark, "archive"))
    archive.start_from(tables.table_path(data_dir, "stored_readings"))
    return archive


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a copy of the archive table and return the backfilled readings."""
    return _create_writable_copy(spark, data_dir).backfill(
        tables.topic_messages(spark, data_dir)
    )


def archive_retention_rollup(
    spark: SparkSession, data_dir: str, before: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Expire old readings in a copy of the archive table and return statistics per city and retention tier."""
    archive = _create_writable_copy(spark, data_dir)
    archive.expire(before)
    return archive.tiers()
