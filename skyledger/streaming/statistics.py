"""Running statistics over the topic. Each is exact or within its error bounds for any message order and batching."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    window,
)

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    wall_clock_from_seconds,
    wall_clock_bucket,
    utc_bucket,
)
from skyledger.functions.measures import has_name, is_placeholder
from skyledger.operators.latest import greatest_per_key, get_top_rows
from skyledger.operators.messages import decode_valid_messages, decode_messages
from skyledger.operators.readings import filter_plausible_readings
from skyledger.operators.summaries import (
    SUMMARY_SCHEMA,
    mean_humidity,
    merge_summaries,
    summarize,
    temperature_stats,
)
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.sources.workspace import cached
from skyledger.streaming.view import SMALL_STATE_SETTINGS, LiveView


class HourlyCityStats(LiveView):
    """Temperature and humidity statistics per city and wall-clock hour.

    Late readings can update any past hour, so Spark's state store could never evict one. Instead, each batch
    appends partial aggregates to the table, which merges them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        merge = partial(merge_summaries, keys=["city_name", "hour_no"])
        super().__init__(
            spark,
            folder,
            {
                "hours": TableSpec(
                    f"city_name string, hour_no bigint, {SUMMARY_SCHEMA}", merge
                )
            },
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        hour_no = wall_clock_bucket(col("event_time"), HOUR).alias("hour_no")
        return filter_plausible_readings(decode_valid_messages(messages)).select(
            "city_name", hour_no, "temperature", "humidity"
        )

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append(
            "hours", summarize(batch, ["city_name", "hour_no"]), combined=True
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        hour_start = wall_clock_from_seconds(col("hour_no") * HOUR).alias("hour_start")
        return snapshot.read("hours").select(
            "city_name", hour_start, *temperature_stats(), mean_humidity()
        )


class SlidingThroughput(LiveView):
    """Counts of messages, accepted messages, placeholders and bytes over a sliding window of broker time.

    The stream counts each message once, in a tumbling pane one slide long. Panes are summed into windows on read.
    """

    output_mode = "update"
    settings = SMALL_STATE_SETTINGS
    _COUNTERS = ("messages", "accepted", "placeholders", "payload_bytes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        slide_seconds: int = 15 * MINUTE,
        slides_per_window: int = 4,
    ):
        schema = ", ".join(
            ["pane_start timestamp", *(f"{name} bigint" for name in self._COUNTERS)]
        )
        deduplicate = partial(greatest_per_key, keys=["pane_start"], order=["messages"])
        super().__init__(spark, folder, {"panes": TableSpec(schema, deduplicate)})
        self.slide_seconds = slide_seconds
        self.slides_per_window = slides_per_window

    def prepare(self, messages: DataFrame) -> DataFrame:
        panes = decode_messages(messages).groupBy(
            window("msg_time", f"{self.slide_seconds} seconds")
        )
        return panes.agg(
            count("*").alias("messages"),
            count_if(has_name()).alias("accepted"),
            count_if(is_placeholder()).alias("placeholders"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        ).select(col("window.start").alias("pane_start"), *self._COUNTERS)

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("panes", batch, combined=True)

    def present(self, snapshot: Snapshot) -> DataFrame:
        pane_offsets = [
            slide * self.slide_seconds for slide in range(self.slides_per_window)
        ]
        panes = snapshot.read("panes").withColumn("lead", explode(lit(pane_offsets)))
        window_start = timestamp_seconds(
            unix_seconds("pane_start") - col("lead")
        ).alias("window_start")
        return panes.groupBy(window_start).agg(
            *(F.sum(name).alias(name) for name in self._COUNTERS)
        )


class ReportingSessions(LiveView):
    """Gap-based reporting sessions for each city, including open sessions.

    Messages are grouped into time buckets the size of the maximum gap, so a city's messages in one bucket belong to
    the same session and are pre-aggregated to one row before the shuffle. ``session_window`` would cause skew by
    sending every message from a high-volume city to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        max_pause_seconds: int = 4 * HOUR,
    ):
        schema = "city_name string, first_seen timestamp, last_seen timestamp, messages bigint"
        super().__init__(
            spark, folder, {"sessions": TableSpec(schema, self._join_periods)}
        )
        self.max_pause_seconds = max_pause_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_valid_messages(messages).select("city_name", "msg_time")

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        partial_sessions = batch.groupBy(
            "city_name", utc_bucket(col("msg_time"), self.max_pause_seconds)
        ).agg(
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
            count("*").alias("messages"),
        )
        commit.append("sessions", partial_sessions)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("sessions")

    def _join_periods(self, partial_sessions: DataFrame) -> DataFrame:
        city_window = Window.partitionBy("city_name").orderBy("first_seen", "last_seen")
        previous_end = F.max("last_seen").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("first_seen") - unix_micros(previous_end)
        return (
            partial_sessions.withColumn(
                "after_pause", gap_micros > self.max_pause_seconds * 1_000_000
            )
            .withColumn("session_no", count_if("after_pause").over(city_window))
            .groupBy("city_name", "session_no")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("messages").alias("messages"),
            )
        )


class FrequentCities(LiveView):
    """Finds heavy hitters, the cities with at least ``min_share`` of accepted messages, using a fixed-size sketch.

    This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012). It never overcounts,
    and undercounts by at most ``min_share / 4`` of all messages. There are no false negatives.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, min_share: float = 0.01
    ):
        super().__init__(
            spark, folder, {"counters": TableSpec("city_name string, messages bigint")}
        )
        self.min_share = min_share
        self.counters = ceil(4 / min_share)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_valid_messages(messages).select("city_name")

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        increments = batch.select(
            "city_name", lit(1).alias("messages"), lit(1).alias("new")
        )
        counts = (
            increments.unionByName(commit.read("counters").withColumn("new", lit(0)))
            .groupBy("city_name")
            .agg(F.sum("messages").alias("messages"), F.sum("new").alias("new"))
        )
        with cached(counts):
            # With k counters, subtracting the (k + 1)th largest count from all counts leaves at most k positive.
            top_counts = get_top_rows(
                counts.select("messages"), ["messages"], self.counters + 1
            ).collect()
            decrement = (
                top_counts[-1].messages if len(top_counts) > self.counters else 0
            )
            retained_counts = counts.filter(col("messages") > decrement).withColumn(
                "messages", col("messages") - decrement
            )
            commit.replace("counters", retained_counts.repartition(1))
            commit.notes["undercount"] = commit.notes.get("undercount", 0) + decrement
            commit.notes["total"] = commit.notes.get("total", 0) + (
                counts.agg(F.sum("new")).first()[0] or 0
            )

    def present(self, snapshot: Snapshot) -> DataFrame:
        total = snapshot.notes.get("total", 0)
        undercount = snapshot.notes.get("undercount", 0)
        share_upper_bound = try_divide(col("messages") + undercount, lit(total))
        return (
            snapshot.read("counters")
            .filter(share_upper_bound >= self.min_share)
            .select(
                "city_name",
                col("messages").alias("estimated_messages"),
                lit(total).cast("bigint").alias("total_messages"),
            )
        )
