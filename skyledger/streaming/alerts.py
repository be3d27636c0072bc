"""Heat alerts and per-city temperature anomaly detection on live readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    lit,
    stddev_samp,
    struct,
    timestamp_micros,
    unix_micros,
)

from skyledger.functions.measures import has_name, has_plausible_temperature
from skyledger.operators.messages import decode_valid_messages
from skyledger.operators.readings import (
    filter_finite_readings,
    filter_plausible_readings,
)
from skyledger.operators.shaping import as_lookup
from skyledger.operators.timelines import Timeline, collapse_runs, sample_for_skew
from skyledger.schemas import ARRIVAL_SCHEMA, ARRIVAL_COLUMNS, column_names
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.sources.workspace import cached
from skyledger.streaming.view import LiveView

# An alert stores the arrival columns of the message that raised it, with its peak in the temperature column.
_THRESHOLD_READING_SCHEMA = f"city_name string, {ARRIVAL_SCHEMA}, temperature double"
_ALERT_SCHEMA = (
    f"{_THRESHOLD_READING_SCHEMA}, last_hot_at timestamp, cleared_at timestamp"
)


class HeatAlerts(LiveView):
    """Per-city alerts, raised by a reading at or above ``raise_at`` and cleared by the next at or below ``clear_at``.

    Readings between the thresholds are ignored, so an alert is a run of consecutive hot readings among the rest.
    Those remaining readings are stored because data can arrive out of order, e.g. when a partition lags. Alerts
    affected by a batch are retracted and recomputed. An alert whose hot readings all precede the batch is represented
    by a single reading with its peak temperature, so in-order batches never rescan old readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        raise_at: float = 35.0,
        clear_at: float = 30.0,
    ):
        if clear_at >= raise_at:
            raise ValueError("clear_at must be below raise_at")
        tables = {
            "readings": TableSpec(_THRESHOLD_READING_SCHEMA),
            "alerts": TableSpec(f"{_ALERT_SCHEMA}, sign bigint", _apply_retractions),
        }
        super().__init__(spark, folder, tables)
        self.raise_at = raise_at
        self.clear_at = clear_at

    def prepare(self, messages: DataFrame) -> DataFrame:
        meets_threshold = (col("temperature") >= self.raise_at) | (
            col("temperature") <= self.clear_at
        )
        readings = decode_valid_messages(messages).filter(
            has_plausible_temperature() & meets_threshold
        )
        return readings.select(*column_names(_THRESHOLD_READING_SCHEMA))

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        new_readings = commit.append("readings", batch)
        batch_starts = new_readings.groupBy("city_name").agg(
            F.min("msg_time").alias("reach")
        )
        recent_alerts = commit.read("alerts").filter(
            _is_active_until(_min_msg_time(new_readings))
        )
        with cached(
            recent_alerts.join(as_lookup(batch_starts), "city_name").filter(
                _is_active_until(col("reach"))
            )
        ) as affected_alerts:
            with cached(
                _select_readings_to_evaluate(
                    commit.read("readings"), batch_starts, affected_alerts
                )
            ) as readings:
                new_alerts = self._alerts(readings).withColumn("sign", lit(1))
                commit.append(
                    "alerts",
                    new_alerts.unionByName(
                        affected_alerts.drop("reach").withColumn("sign", lit(-1))
                    ),
                )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("alerts").select(
            "city_name",
            "partition_no",
            "msg_offset",
            col("msg_time").alias("raised_at"),
            "cleared_at",
            col("temperature").alias("peak_temperature"),
        )

    def _alerts(self, readings: DataFrame) -> DataFrame:
        timeline = Timeline(["city_name"], ARRIVAL_COLUMNS).fitted(
            sample_for_skew(readings)
        )
        run_columns = {
            "is_hot": col("temperature") >= self.raise_at,
            "start": struct(*ARRIVAL_COLUMNS),
        }
        aggregations = {"start": F.min, "temperature": F.max, "last_hot_at": F.max}
        runs = collapse_runs(
            readings.withColumns(run_columns),
            timeline,
            ["is_hot"],
            aggregations,
            peek="start",
        )
        cleared_at = col("next_start.msg_time").alias("cleared_at")
        return runs.filter("is_hot").select(
            "city_name", "start.*", "temperature", "last_hot_at", cleared_at
        )


def _select_readings_to_evaluate(
    readings: DataFrame, batch_starts: DataFrame, affected_alerts: DataFrame
) -> DataFrame:
    """Select each city's readings from its earliest time in the batch, or from the start of an overlapping alert."""
    arrival = struct(*ARRIVAL_COLUMNS)
    precedes_batch = col("last_hot_at") < col("reach")
    # A timestamp with null partition and offset sorts before all messages with that timestamp.
    candidate_starts = batch_starts.toDF("city_name", "msg_time").unionByName(
        affected_alerts.filter(~precedes_batch), allowMissingColumns=True
    )
    replay_starts = candidate_starts.groupBy("city_name").agg(
        F.min(arrival).alias("restart")
    )
    recent_readings = readings.filter(
        col("msg_time") >= _min_msg_time(candidate_starts)
    ).withColumn("last_hot_at", col("msg_time"))
    replay_readings = (
        recent_readings.join(as_lookup(replay_starts), "city_name")
        .filter(arrival >= col("restart"))
        .drop("restart")
    )
    return replay_readings.unionByName(
        affected_alerts.filter(precedes_batch).select(*replay_readings.columns)
    )


def _apply_retractions(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(*column_names(_ALERT_SCHEMA))
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def _is_active_until(timestamp: Column) -> Column:
    return col("cleared_at").isNull() | (col("cleared_at") >= timestamp)


def _min_msg_time(df: DataFrame) -> Column:
    """Return the minimum ``msg_time`` as a literal, so predicate pushdown can skip older files."""
    return timestamp_micros(
        lit(df.agg(unix_micros(F.min("msg_time"))).first()[0]).cast("bigint")
    )


class HistoryAnomalies(LiveView):
    """Live readings more than ``deviations`` standard deviations from the archive mean for their city and hour of day.

    Call ``seed`` first. The baselines are stored with the view, so they stay the same across restarts.
    """

    MIN_BASELINE_READINGS = 10
    MIN_BASELINE_STDDEV = 0.001

    def __init__(
        self, spark: SparkSession, folder: str | None = None, deviations: float = 3.0
    ):
        baseline_schema = "baseline_mean double, baseline_stddev double"
        reading_schema = "partition_no bigint, msg_offset bigint, city_name string, creation_time string, temperature double"
        tables = {
            "baselines": TableSpec(
                f"city_name string, hour_of_day int, {baseline_schema}"
            ),
            "anomalies": TableSpec(f"{reading_schema}, {baseline_schema}"),
        }
        super().__init__(spark, folder, tables)
        self.deviations = deviations

    def seed(self, archive: DataFrame) -> None:
        """Compute and store the baselines from archived readings. Subsequent calls have no effect."""
        baselines = (
            filter_plausible_readings(archive.filter(has_name()))
            .groupBy("city_name", hour("event_time").alias("hour_of_day"))
            .agg(
                count("*").alias("readings"),
                avg("temperature").alias("baseline_mean"),
                stddev_samp("temperature").alias("baseline_stddev"),
            )
            .filter(col("readings") >= self.MIN_BASELINE_READINGS)
            .filter(col("baseline_stddev") > self.MIN_BASELINE_STDDEV)
        )
        self.store.seed("baselines", baselines)

    def prepare(self, messages: DataFrame) -> DataFrame:
        snapshot = self.store.snapshot()
        if not snapshot.is_seeded("baselines"):
            raise RuntimeError("seed the view with the archive before starting it")
        readings = filter_finite_readings(decode_valid_messages(messages)).withColumn(
            "hour_of_day", hour("event_time")
        )
        readings_with_baseline = readings.join(
            snapshot.read("baselines"), ["city_name", "hour_of_day"]
        )
        abs_deviation = F.abs(col("temperature") - col("baseline_mean"))
        anomalies = readings_with_baseline.filter(
            abs_deviation > self.deviations * col("baseline_stddev")
        )
        return anomalies.select(*column_names(self.store.tables["anomalies"].schema))

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("anomalies", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("anomalies")
