"""Dashboard service that combines the live board and its status."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.operators.boards import Watchlist
from skyledger.streaming.following import RETRY_SECONDS
from skyledger.streaming.live_state import LiveBoard
from skyledger.streaming.running import IMMEDIATE_TRIGGER
from skyledger.streaming.view import StreamSource

REFRESH_SECONDS = 10.0


class Dashboard:
    """Consumes a topic and serves the board with its counters and last error, all from the same commit.

    After a failed read, the last board is still served along with the error. The stream automatically resumes from
    its checkpoint after ``retry_seconds``, and a successful read clears the error.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: StreamSource,
        watchlist: Watchlist = Watchlist(),
        refresh_seconds: float = REFRESH_SECONDS,
        retry_seconds: float = RETRY_SECONDS,
        folder: str | None = None,
        zone: str = DEFAULT_ZONE,
    ):
        self._board = LiveBoard(spark, folder, watchlist)
        self._refresh_seconds = refresh_seconds
        self._zone = zone
        self.follower = self._board.follower(topic, IMMEDIATE_TRIGGER, retry_seconds)

    def refresh(self) -> DataFrame:
        """Return a snapshot of the board and its status. Later batches do not change the returned rows."""
        return self._board.read_with_status(self._zone)

    def refreshes(self) -> Iterator[DataFrame]:
        """Yield a snapshot immediately and after each interval, consuming the topic until the iterator is closed."""
        with self.follower:
            yield self.refresh()
            while self.follower.attend(self._refresh_seconds):
                yield self.refresh()
