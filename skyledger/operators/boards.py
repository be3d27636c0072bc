"""Build the board: one reading per watchlist city, in watchlist order."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit, when

from skyledger.functions.clock import date_or_time_prefix
from skyledger.functions.names import DEFAULT_RULES, NameRule
from skyledger.operators.latest import (
    READING_SORT_COLUMNS,
    greatest_per_key,
    get_latest_per_name,
)
from skyledger.operators.names import with_canonical_name

# The cities of the default board, in display order.
DEFAULT_CITIES = ("Rabat", "Casablanca", "Marrakesh")

BOARD_SCHEMA = "slot int, city_name string, creation_date string, creation_time string, humidity int, temperature double"


@dataclass(frozen=True)
class Watchlist:
    """Board configuration: canonical city names in display order, and the name normalisation rules.

    When a city reports under several spellings, ``alias_winner="spelling"`` uses the spelling that sorts last, even
    if its reading is stale, and ``"newest"`` uses the latest reading across all spellings.
    """

    cities: Sequence[str] = DEFAULT_CITIES
    rules: Sequence[NameRule] = DEFAULT_RULES
    alias_winner: Literal["spelling", "newest"] = "spelling"

    def __post_init__(self) -> None:
        if self.alias_winner not in ("spelling", "newest"):
            raise ValueError(
                f"alias_winner must be 'spelling' or 'newest', not {self.alias_winner!r}"
            )

    def with_slot(self, readings: DataFrame) -> DataFrame:
        """Add ``slot``, the city's 1-based watchlist position; null if the city is not listed or its name is null."""
        position = array_position(self._names(), col("canonical_name")).cast("int")
        slot = when(col("city_name").isNotNull() & (position > 0), position)
        return with_canonical_name(readings, rules=self.rules).select(
            *readings.columns, slot.alias("slot")
        )

    def watched(self, readings: DataFrame) -> DataFrame:
        """Return the readings for watchlist cities, with their ``slot``."""
        return self.with_slot(readings).filter(col("slot").isNotNull())

    def precedence(self, recency_cols: Sequence[str]) -> list[str]:
        """Return the sort columns that rank a city's readings. The reading that sorts last is displayed."""
        leading_cols = ["city_name"] if self.alias_winner == "spelling" else []
        return list(dict.fromkeys([*leading_cols, *recency_cols]))

    def display(self, readings: DataFrame, *leading_cols: str) -> DataFrame:
        """Project the selected readings onto the board's columns, using canonical city names."""
        return readings.select(
            *leading_cols,
            "slot",
            element_at(self._names(), col("slot")).alias("city_name"),
            date_or_time_prefix(col("creation_date"), col("creation_time")).alias(
                "creation_date"
            ),
            "creation_time",
            "humidity",
            "temperature",
        )

    def board(self, readings: DataFrame, recency_cols: Sequence[str]) -> DataFrame:
        """Build the board, using ``recency_cols`` to find the latest readings. Cities without a reading are omitted.

        A single aggregation both picks the latest reading per spelling and chooses between spellings, so this can
        run on a stream that never drops late rows.
        """
        return self.display(
            greatest_per_key(
                self.watched(readings), ["slot"], self.precedence(recency_cols)
            )
        )

    def stored_board(self, history: DataFrame) -> DataFrame:
        """Build the board from archived readings. Names are normalised once per spelling, not once per row."""
        return self.in_order(
            self.board(get_latest_per_name(history), READING_SORT_COLUMNS)
        )

    def in_order(self, board: DataFrame) -> DataFrame:
        """Sort a board by slot. Limiting it to its maximum size lets the sort skip a sampling pass and a shuffle."""
        return board.orderBy("slot").limit(len(self.cities))

    def _names(self) -> Column:
        return lit(list(self.cities)).cast("array<string>")


def unpivot_metrics(readings: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each reading into two ``metric``/``metric_value`` rows for a grouped bar chart. Nulls are preserved."""
    metric_cols = [
        col("temperature").alias("Temperature"),
        col("humidity").cast("double").alias("Humidity"),
    ]
    return readings.unpivot(list(keys), metric_cols, "metric", "metric_value")
