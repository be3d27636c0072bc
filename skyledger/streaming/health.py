"""Track the live feed's status and its counts of accepted and dropped messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from skyledger.functions.clock import DEFAULT_ZONE, local_time_text
from skyledger.functions.measures import has_name
from skyledger.operators.boards import Watchlist
from skyledger.operators.messages import NOT_OBJECT, UNDECODABLE, decode_messages
from skyledger.sources.table_set import Commit, Snapshot, TableSpec
from skyledger.streaming.view import SMALL_STATE_SETTINGS, LiveView, get_last_error

_COUNTERS = ("messages_sent", "messages_seen", "undecodable", "not_objects", "nameless")
_STATE_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNTERS),
        "last_event timestamp",
        "has_board boolean",
    ]
)


class FeedHealth(LiveView):
    """Single-row view of the feed's state, message counters, last event time and last consumer error.

    The state is ``warming_up`` until a message arrives for a city on the watchlist, then ``live``.
    """

    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        watchlist: Watchlist = Watchlist(),
        zone: str = DEFAULT_ZONE,
    ):
        super().__init__(spark, folder, {"counters": TableSpec(_STATE_SCHEMA)})
        self.watchlist = watchlist
        self.zone = zone

    def prepare(self, messages: DataFrame) -> DataFrame:
        defect = col("defect")
        return self.watchlist.with_slot(decode_messages(messages)).agg(
            count("*").alias("messages_sent"),
            count_if(has_name()).alias("messages_seen"),
            count_if(defect == UNDECODABLE).alias("undecodable"),
            count_if(defect == NOT_OBJECT).alias("not_objects"),
            count_if(defect.isNull() & ~has_name()).alias("nameless"),
            F.max(when(has_name(), col("msg_time"))).alias("last_event"),
            bool_or(col("slot").isNotNull()).alias("has_board"),
        )

    def merge(self, batch: DataFrame, commit: Commit) -> None:
        commit.replace("counters", batch)

    def present(self, snapshot: Snapshot) -> DataFrame:
        # The table has at most one row; aggregating it gives a row of zero counts before the first batch.
        return snapshot.read("counters").agg(
            when(bool_or("has_board"), "live")
            .otherwise("warming_up")
            .alias("feed_state"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTERS),
            local_time_text(F.max("last_event"), self.zone).alias("last_event_local"),
            lit(get_last_error(snapshot)).cast("string").alias("consumer_error"),
        )
