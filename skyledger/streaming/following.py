"""Supervise a streaming query and restart it on failure."""

import logging
import math
import re
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.streaming import StreamingQuery

RETRY_SECONDS = 1.0
_POLL_SECONDS = 0.2

_log = logging.getLogger(__name__)


class Follower:
    """Starts a query and, on each failure, reports the error and restarts it after a delay.

    ``report`` is called with the error message on failure, and with None once a read succeeds. If ``retry_seconds``
    is None, errors are reported and then re-raised. The query runs in the background, but is only supervised during
    calls to ``attend`` or ``catch_up``.
    """

    def __init__(
        self,
        start: Callable[[], StreamingQuery],
        report: Callable[[str | None], None],
        retry_seconds: float | None,
    ):
        self._start = start
        self._report = report
        self._retry_seconds = retry_seconds
        self._query: StreamingQuery | None = None
        self._has_read = False
        self._next_start = -math.inf

    def __enter__(self) -> "Follower":
        return self

    def __exit__(self, *_) -> None:
        self._stop()

    def attend(self, seconds: float = math.inf) -> bool:
        """Supervise the query for ``seconds``. Return False if it is stopped or completes before then."""
        deadline = time.monotonic() + seconds
        while time.monotonic() < deadline:
            with self._surviving_errors():
                has_terminated = self._running_query().awaitTermination(_POLL_SECONDS)
                if not self._has_read and (
                    has_terminated or self._query.lastProgress is not None
                ):
                    self._note_good_read()
                if has_terminated:
                    return False
        return True

    def catch_up(self) -> bool:
        """Block until all available source data is processed. Return False if the query fails."""
        with self._surviving_errors():
            self._running_query().processAllAvailable()
            self._note_good_read()
            return True
        return False

    def _running_query(self) -> StreamingQuery:
        if self._query is None:
            time.sleep(max(self._next_start - time.monotonic(), 0))
            self._query, self._has_read = self._start(), False
        return self._query

    def _note_good_read(self) -> None:
        self._has_read = True
        self._report(None)

    def _stop(self) -> None:
        query, self._query = self._query, None
        if query is not None:
            query.stop()

    @contextmanager
    def _surviving_errors(self) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            self._stop()
            error_message = _get_root_cause(error)
            self._report(error_message)
            if self._retry_seconds is None:
                raise
            _log.warning("the stream failed and will be restarted: %s", error_message)
            self._next_start = time.monotonic() + self._retry_seconds


def _get_root_cause(error: Exception) -> str:
    """Extract the innermost exception's message from the error text. Outer exceptions only report a generic failure."""
    causes = re.findall(
        r"^(?:Caused by: |: )?[\w.$]+(?:Exception|Error): (.+)",
        str(error),
        re.MULTILINE,
    )
    return causes[-1] if causes else str(error).strip().partition("\n")[0]
