"""Serve the board from live state or the archive, optionally falling back to the archive when live state is empty."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.operators.boards import Watchlist
from skyledger.operators.latest import DEFAULT_ROW_CAP
from skyledger.sources.archive_folder import ArchiveFolder
from skyledger.sources.catalog import load_history, stored_readings_table
from skyledger.sources.packed_files import restore_archive_folder
from skyledger.sources.part_files import DEFAULT_FILE_CAP, PartFiles
from skyledger.sources.topics import replay_topic
from skyledger.sources.workspace import unique_name
from skyledger.streaming.live_state import LiveBoard

BOARD_SOURCES = ("live", "stored", "auto")


def live_board(
    spark: SparkSession, data_dir: str, watchlist: Watchlist = Watchlist()
) -> DataFrame:
    """Return the last reading received from the topic for each watchlist city."""
    return LiveBoard(spark, watchlist=watchlist).drain(replay_topic(spark, data_dir))


def read_stored_board(
    spark: SparkSession,
    table: str,
    files: PartFiles | None = None,
    *,
    watchlist: Watchlist = Watchlist(),
    row_cap: int | None = DEFAULT_ROW_CAP,
    file_cap: int | None = DEFAULT_FILE_CAP,
) -> DataFrame:
    """Build the board from the archive table, falling back to ``files``. The result is empty if neither is available."""
    return watchlist.stored_board(
        load_history(spark, table, files, row_cap=row_cap, file_cap=file_cap).rows
    )


def stored_board(
    spark: SparkSession,
    data_dir: str,
    watchlist: Watchlist = Watchlist(),
    row_cap: int | None = DEFAULT_ROW_CAP,
) -> DataFrame:
    """Return the latest archived reading for each watchlist city.

    Only the table's latest ``row_cap`` rows are considered, so cities without recent readings are omitted.
    """
    with stored_readings_table(spark, data_dir) as table:
        return read_stored_board(spark, table, watchlist=watchlist, row_cap=row_cap)


def stored_board_from_files(
    spark: SparkSession,
    data_dir: str,
    watchlist: Watchlist = Watchlist(),
    file_cap: int | None = DEFAULT_FILE_CAP,
) -> DataFrame:
    """Build the stored board from the fallback CSV folder, simulating an unavailable archive table.

    Only the folder's last ``file_cap`` files in name order are considered.
    """
    folder = ArchiveFolder(spark, restore_archive_folder(spark, data_dir))
    return read_stored_board(
        spark, unique_name("missing"), folder, watchlist=watchlist, file_cap=file_cap
    )


def serve_board(
    source: str,
    read_live: Callable[[], DataFrame],
    read_stored: Callable[[], DataFrame],
) -> DataFrame:
    """Return the board with its source in ``origin``. ``auto`` falls back to the stored board if the live one is empty."""
    if source not in BOARD_SOURCES:
        raise ValueError(f"source must be one of {BOARD_SOURCES}, not {source!r}")
    if source != "stored":
        board_df = read_live()
        if source == "live" or not board_df.isEmpty():
            return board_df.select(lit("live").alias("origin"), "*")
    return read_stored().select(lit("stored").alias("origin"), "*")


def board_with_fallback(
    spark: SparkSession, data_dir: str, source: str = "auto"
) -> DataFrame:
    """Return the board as served before the first message arrives and after the last one is processed."""
    live_state = LiveBoard(spark)
    read_stored = partial(stored_board, spark, data_dir)
    warmup_df = serve_board(source, live_state.read, read_stored).select(
        lit("warming_up").alias("moment"), "*"
    )
    live_state.drain(replay_topic(spark, data_dir))
    running_df = serve_board(source, live_state.read, read_stored).select(
        lit("running").alias("moment"), "*"
    )
    return warmup_df.unionByName(running_df)
