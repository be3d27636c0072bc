"""Jobs that serve the latest readings for watchlist cities."""

from skyledger.plans.boards.history import board_history_hourly
from skyledger.plans.boards.newest import (
    latest_metric_series,
    latest_per_canonical_city,
    latest_per_city,
    newest_readings,
)
from skyledger.plans.boards.serving import (
    board_with_fallback,
    live_board,
    stored_board,
    stored_board_from_files,
)
from skyledger.plans.boards.watchlists import watched_readings, watchlist_boards

__all__ = [
    "board_history_hourly",
    "board_with_fallback",
    "latest_metric_series",
    "latest_per_canonical_city",
    "latest_per_city",
    "live_board",
    "newest_readings",
    "stored_board",
    "stored_board_from_files",
    "watched_readings",
    "watchlist_boards",
]
