"""Reconstruct historical snapshots of the live board."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    sequence,
    struct,
    timestamp_seconds,
)

from skyledger.functions.clock import HOUR, utc_bucket
from skyledger.operators.boards import Watchlist
from skyledger.operators.messages import to_live_rows
from skyledger.schemas import ARCHIVE_COLUMNS, ARRIVAL_COLUMNS
from skyledger.sources import tables


def replay_board(
    messages_df: DataFrame, watchlist: Watchlist = Watchlist()
) -> DataFrame:
    """Return a snapshot of the live board at each UTC hour boundary (``as_of``) up to the last message.

    Messages are reduced to one candidate per city and hour. Each candidate is forward-filled until a later one takes
    precedence, which avoids a join between hours and messages.
    """
    candidate = struct(*watchlist.precedence([*ARRIVAL_COLUMNS, *ARCHIVE_COLUMNS]))
    first_snapshot_hour = (
        utc_bucket(col("msg_time") - expr("INTERVAL 1 MICROSECOND"), HOUR) + 1
    )
    hourly_df = (
        watchlist.watched(to_live_rows(messages_df))
        .groupBy("slot", first_snapshot_hour.alias("hour_no"))
        .agg(F.max(candidate).alias("contender"))
    )
    slot_window = Window.partitionBy("slot").orderBy("hour_no")
    final_hour = messages_df.agg(utc_bucket(F.max("msg_time"), HOUR)).scalar()
    intervals_df = hourly_df.withColumns(
        {
            "shown": F.max("contender").over(slot_window),
            "next_hour_no": lead("hour_no").over(slot_window),
        }
    ).withColumn("until", coalesce(col("next_hour_no") - 1, final_hour))
    filled_df = intervals_df.filter(col("until") >= col("hour_no")).select(
        explode(sequence("hour_no", "until")).alias("hour_no"), "slot", "shown.*"
    )
    snapshots_df = watchlist.display(
        filled_df.withColumn("as_of", timestamp_seconds(col("hour_no") * HOUR)), "as_of"
    )
    return snapshots_df.drop("creation_date")


def board_history_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly snapshots of the live board from the topic's retained messages."""
    return replay_board(tables.topic_messages(spark, data_dir))
