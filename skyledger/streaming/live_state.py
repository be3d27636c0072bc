"""Streaming views of the latest readings from the topic, per city and overall.

"Latest" means arrival order, so a late message overwrites a newer reading. There is no watermark: state never expires
and late messages are never dropped. Only ``CurrentWeather`` orders readings by event time.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import DEFAULT_ZONE, local_time_text
from skyledger.functions.measures import has_name
from skyledger.operators.boards import BOARD_SCHEMA, Watchlist
from skyledger.operators.latest import greatest_per_key, top_per_key, get_top_rows
from skyledger.operators.messages import (
    decode_valid_messages,
    received_at,
    to_live_rows,
)
from skyledger.operators.ranking import rank_top_rows, with_global_rank
from skyledger.operators.readings import filter_timed_readings
from skyledger.schemas import (
    ARCHIVE_COLUMNS,
    ARRIVAL_COLUMNS,
    LIVE_ROW_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
    column_names,
)
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.sources.topics import Topic
from skyledger.sources.workspace import cached
from skyledger.streaming.running import REFRESH_INTERVAL
from skyledger.streaming.view import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    LiveView,
    get_last_error,
)

DEFAULT_RECENT_ROWS = 200
DEFAULT_ROWS_PER_CITY = 20

_COUNTED_LIVE_ROW_SCHEMA = f"{LIVE_ROW_SCHEMA}, messages_seen bigint"
_last_per_city = partial(greatest_per_key, keys=["city_name"], order=ARRIVAL_COLUMNS)


class LiveBoard(LiveView):
    """The last reading received for each city on the watchlist.

    The state has one row per watched city, plus one null-slot row for all other cities. Each row has its own counters.
    """

    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        watchlist: Watchlist = Watchlist(),
    ):
        super().__init__(
            spark,
            folder,
            {
                "board": TableSpec(
                    f"{BOARD_SCHEMA}, messages_seen bigint, last_event timestamp"
                )
            },
        )
        self.watchlist = watchlist

    def prepare(self, messages: DataFrame) -> DataFrame:
        readings = self.watchlist.with_slot(to_live_rows(messages))
        counters = {"messages_seen": count("*"), "last_event": F.max("msg_time")}
        latest_per_slot = greatest_per_key(
            readings, ["slot"], self.watchlist.precedence(ARRIVAL_COLUMNS), **counters
        )
        return self.watchlist.display(latest_per_slot, *counters)

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.replace("board", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        watched_rows = snapshot.read("board").filter(col("slot").isNotNull())
        return self.watchlist.in_order(watched_rows.select(*column_names(BOARD_SCHEMA)))

    def read_with_status(self, zone: str = DEFAULT_ZONE) -> DataFrame:
        """Return the board rows with the feed's counters and last error, all from the same commit.

        Until a watched city reports, the result is a single row with null board columns and state ``warming_up``.
        """
        snapshot = self.store.snapshot()
        is_watched = col("slot").isNotNull()
        state = snapshot.read("board").agg(
            sort_array(
                collect_list(when(is_watched, struct(*column_names(BOARD_SCHEMA))))
            ).alias("board"),
            zeroifnull(F.sum("messages_seen")).alias("messages_seen"),
            local_time_text(F.max("last_event"), zone).alias("last_event_local"),
        )
        error = lit(get_last_error(snapshot)).cast("string")
        return state.select(
            inline_outer("board"),
            when(size("board") > 0, "live").otherwise("warming_up").alias("feed_state"),
            "messages_seen",
            "last_event_local",
            error.isNotNull().alias("has_error"),
            error.alias("consumer_error"),
        )


class LiveSnapshot(LiveView):
    """A consistent snapshot of the latest reading per city, the most recent readings overall and the counters.

    The result has a ``section`` for each: ``latest`` ranked by city name, ``recent`` in descending arrival order,
    and a single ``status`` row. To read only some sections, pass ``store.snapshot()`` to the matching methods.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        recent_rows: int = DEFAULT_RECENT_ROWS,
        zone: str = DEFAULT_ZONE,
    ):
        latest_spec = TableSpec(
            _COUNTED_LIVE_ROW_SCHEMA,
            partial(_last_per_city, messages_seen=F.sum("messages_seen")),
        )
        super().__init__(
            spark, folder, {"latest": latest_spec, "recent": TableSpec(LIVE_ROW_SCHEMA)}
        )
        self.recent_rows = recent_rows
        self.zone = zone

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_live_rows(messages)

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            commit.append("latest", batch.withColumn("messages_seen", lit(1)))
            candidates = batch.unionByName(commit.read("recent"))
            commit.replace(
                "recent", get_top_rows(candidates, ARRIVAL_COLUMNS, self.recent_rows)
            )

    def latest(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest reading for each city, unordered."""
        return snapshot.read("latest").drop("messages_seen")

    def recent(self, snapshot: Snapshot) -> DataFrame:
        """Return the most recent readings, with their rank in ``place``."""
        return rank_top_rows(snapshot.read("recent"), ARRIVAL_COLUMNS, self.recent_rows)

    def status(self, snapshot: Snapshot) -> DataFrame:
        """Return a single row with the latest ``msg_time`` and the total ``messages_seen``."""
        total_messages = zeroifnull(F.sum("messages_seen"))
        return snapshot.read("latest").agg(
            F.max("msg_time").alias("msg_time"), total_messages.alias("messages_seen")
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        latest = with_global_rank(self.latest(snapshot), ["city_name"])
        recent = self.recent(snapshot)
        status = self.status(snapshot).withColumn("place", lit(1))
        sections = (
            latest.withColumn("section", lit("latest"))
            .unionByName(recent.withColumn("section", lit("recent")))
            .unionByName(
                status.withColumn("section", lit("status")), allowMissingColumns=True
            )
        )
        return sections.select(
            "section",
            "place",
            *ARCHIVE_COLUMNS,
            received_at(self.zone),
            "messages_seen",
        )


class LastArrivals(LiveView):
    """The last reading received and the message count for each city."""

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str | None = None):
        # Each update includes the city's running count, so the row with the highest count is the latest.
        deduplicate = partial(
            greatest_per_key, keys=["city_name"], order=["messages_seen"]
        )
        super().__init__(
            spark, folder, {"cities": TableSpec(_COUNTED_LIVE_ROW_SCHEMA, deduplicate)}
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _last_per_city(to_live_rows(messages), messages_seen=count("*"))

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("cities", batch, combined=True)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("cities").select(*ARCHIVE_COLUMNS, "messages_seen")


class LiveTail:
    """Tails the topic from its current end into a ``LastArrivals`` view. State is not restored on restart."""

    def __init__(self, spark: SparkSession, topic: Topic):
        self._spark = spark
        self._topic = topic
        self._view = LastArrivals(spark)
        self._query: StreamingQuery | None = None

    def start(
        self, trigger: str = REFRESH_INTERVAL, joined_at: datetime | None = None
    ) -> StreamingQuery:
        """Start with empty state, skipping messages before ``joined_at`` (default: now). No-op if already running."""
        if self._query is None or not self._query.isActive:
            messages = self._topic.stream(
                self._spark, since=joined_at or datetime.now(timezone.utc)
            )
            self._view = LastArrivals(self._spark)
            self._query = self._view.start(messages, trigger)
        return self._query

    def read(self) -> DataFrame:
        """Return the state of the current or most recent run."""
        return self._view.read()


class RecentPerCity(LiveView):
    """The most recent readings, limited per city so that high-volume cities do not evict low-volume ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        recent_rows: int = DEFAULT_ROWS_PER_CITY,
    ):
        newest_first = [desc(name) for name in ARRIVAL_COLUMNS]
        limit_per_city = partial(
            top_per_key, keys=["city_name"], order=newest_first, count=recent_rows
        )
        super().__init__(
            spark,
            folder,
            {"buffers": TableSpec(f"{LIVE_ROW_SCHEMA}, place int", limit_per_city)},
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_live_rows(messages)

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("buffers", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("buffers").select(*ARCHIVE_COLUMNS, "place")


class CurrentWeather(LiveView):
    """The latest reading per city by event time, seeded from the archive. Late data never overwrites a newer reading.

    ``outcome`` is the upsert result: the topic ``inserted`` the city, ``updated`` it, or ``kept`` the archived reading.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        deduplicate = partial(
            greatest_per_key,
            keys=["city_name"],
            order=["creation_time", "temperature", "humidity", "from_archive"],
            city_in_archive=bool_or("city_in_archive"),
        )
        current_spec = TableSpec(
            f"{READING_SCHEMA}, from_archive boolean, city_in_archive boolean",
            deduplicate,
        )
        super().__init__(spark, folder, {"current": current_spec})

    def seed(self, archive: DataFrame) -> None:
        """Initialize the table from archived readings. Subsequent calls are no-ops."""
        self.store.seed(
            "current", self._candidates(archive.filter(has_name()), from_archive=True)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self._candidates(decode_valid_messages(messages), from_archive=False)

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.append("current", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        outcome = (
            when(col("from_archive"), "kept")
            .when(col("city_in_archive"), "updated")
            .otherwise("inserted")
        )
        return snapshot.read("current").select(
            *READING_COLUMNS, outcome.alias("outcome")
        )

    @staticmethod
    def _candidates(readings: DataFrame, from_archive: bool) -> DataFrame:
        source_flags = dict.fromkeys(
            ["from_archive", "city_in_archive"], lit(from_archive)
        )
        return (
            filter_timed_readings(readings)
            .select(*READING_COLUMNS)
            .withColumns(source_flags)
        )
