"""Resampled and smoothed time series from irregularly polled readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from skyledger.functions.clock import (
    DAY,
    HOUR,
    wall_clock_from_seconds,
    wall_clock_to_seconds,
)
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.readings import (
    filter_finite_readings,
    compute_hourly_means,
    filter_plausible_readings,
)
from skyledger.operators.shaping import get_shuffle_partitions
from skyledger.sources import tables

# After this many half-lives, a value's weight is far below double precision.
_HALF_LIVES_PER_BLOCK = 128
# One block per span is shuffled twice. Longer spans would save little shuffle and create larger tasks for hot keys.
_BLOCKS_PER_SPAN = 3
# Functions that merge per-second partial aggregates into window aggregates.
_MERGE_AGGREGATES = {"readings": F.sum, "total": F.sum, "low": F.min, "high": F.max}


def forward_fill_hourly(archive: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Forward-fill each city's latest reading onto an hourly grid while it is less than ``max_age_hours`` old.

    Readings are first reduced to the latest per grid hour, then repeated until they expire or are superseded.
    """
    seconds = col("seconds")
    hour_no = col("hour_no")
    readings = filter_finite_readings(archive).select(
        "city_name",
        wall_clock_to_seconds(col("event_time")).alias("seconds"),
        "temperature",
        "humidity",
    )
    latest_per_hour = greatest_per_key(
        readings.withColumn("hour_no", ceil(seconds / HOUR)),
        ["city_name", "hour_no"],
        ["seconds", "temperature", "humidity"],
    )
    next_hour_no = lead(hour_no).over(Window.partitionBy("city_name").orderBy(hour_no))
    fill_ranges = latest_per_hour.withColumn(
        "last_hour_no", least(next_hour_no, hour_no + max_age_hours) - 1
    )
    return fill_ranges.withColumn(
        "hour_no", explode(sequence(hour_no, "last_hour_no"))
    ).select(
        "city_name",
        wall_clock_from_seconds(hour_no * HOUR).alias("grid_time"),
        "temperature",
        "humidity",
        (hour_no * HOUR - seconds).cast("int").alias("age_seconds"),
    )


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to an hourly grid, forward-filling readings for up to six hours."""
    return forward_fill_hourly(tables.read_repartitioned_readings(spark, data_dir))


def compute_rolling_temperature(
    archive: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Compute the count and the min, max and mean temperature over a trailing window, per city and reading time.

    A sliding frame would be re-aggregated for every row, which is quadratic for a high-volume city. Instead, time is
    split into window-sized blocks. Each window is then a prefix of one block plus a suffix of the previous block,
    both cumulative aggregates. Each city is partitioned into spans of a few blocks, with at most one row per second.
    """
    block = col("block")
    is_current_block = col("blocks_ago") == 0
    per_second = (
        filter_plausible_readings(archive)
        .groupBy("city_name", wall_clock_to_seconds(col("event_time")).alias("seconds"))
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
    )
    cumulative = Window.partitionBy("city_name", "span", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = cumulative.orderBy("offset")
    suffix_window = cumulative.orderBy(desc("offset"), "blocks_ago")
    block_rows = (
        _repartition_by_span(per_second, window_seconds)
        .withColumns(
            {
                f"own_{name}": agg_fn(name).over(prefix_window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )
        .withColumn("blocks_ago", explode(lit([0, 1])))
        .withColumn("block", block + col("blocks_ago"))
        .filter(_span_index(block) == col("span"))
    )

    def get_partials(name: str) -> list[Column]:
        return [
            col(f"own_{name}"),
            _MERGE_AGGREGATES[name](when(~is_current_block, col(name))).over(
                suffix_window
            ),
        ]

    def sum_partials(name: str) -> Column:
        prefix, suffix = get_partials(name)
        return prefix + coalesce(suffix, lit(0))

    window_stats = block_rows.select(
        "city_name",
        "block",
        "offset",
        "blocks_ago",
        sum_partials("readings").alias("readings"),
        sum_partials("total").alias("total"),
        least(*get_partials("low")).alias("min_temperature"),
        greatest(*get_partials("high")).alias("max_temperature"),
    )
    return window_stats.filter(is_current_block).select(
        "city_name",
        wall_clock_from_seconds(block * window_seconds + col("offset")).alias(
            "event_time"
        ),
        "readings",
        "min_temperature",
        "max_temperature",
        (col("total") / col("readings")).alias("mean_temperature"),
    )


def _span_index(block: Column) -> Column:
    return floor(block / _BLOCKS_PER_SPAN)


def _repartition_by_span(per_second: DataFrame, block_seconds: int) -> DataFrame:
    """Co-locate each ``span`` of a city with the preceding block; ``block`` and ``offset`` encode a row's time.

    For a second with a single reading, the min, max and sum are equal, so only ``low`` is shuffled.
    """
    seconds = col("seconds")
    has_multiple_readings = col("readings") > 1
    block = floor(seconds / block_seconds)
    span_rows = per_second.select(
        "city_name",
        when(has_multiple_readings, col("total")).alias("total"),
        when(has_multiple_readings, col("high")).alias("high"),
        "readings",
        explode(sequence(_span_index(block), _span_index(block + 1))).alias("span"),
        "seconds",
        "low",
    )
    # Half-size partitions leave headroom for a hot key's span. Spark coalesces small partitions but splits none here.
    return span_rows.hint(
        "rebalance", 2 * get_shuffle_partitions(span_rows), "city_name", "span"
    ).select(
        "city_name",
        "span",
        block.alias("block"),
        pmod(seconds, block_seconds).alias("offset"),
        "readings",
        coalesce("total", "low").alias("total"),
        "low",
        coalesce("high", "low").alias("high"),
    )


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour min, max and mean temperature per city and reading time."""
    return compute_rolling_temperature(
        tables.read_repartitioned_readings(spark, data_dir)
    )


def smooth_hourly_means(archive: DataFrame, half_life_hours: float = 6.0) -> DataFrame:
    """Return each city's hourly mean temperature and its exponential moving average, allowing for irregular intervals.

    The recurrence is unrolled into a cumulative sum of exponentially decaying terms. Terms are scaled relative to the
    start of their time block so the powers of two do not overflow. The previous block's decayed total is then added.
    """
    half_lives = col("hour_no") / half_life_hours
    block = col("block")
    city_window = Window.partitionBy("city_name")
    gap_hours = col("hour_no") - lag("hour_no").over(
        city_window.orderBy(block, "hour_no")
    )
    alpha = coalesce(1 - F.pow(0.5, gap_hours / half_life_hours), lit(1.0))
    hours_into_block = col("hour_no") - block * _HALF_LIVES_PER_BLOCK * half_life_hours
    terms = (
        compute_hourly_means(archive)
        .withColumn("block", floor(half_lives / _HALF_LIVES_PER_BLOCK))
        .withColumn("growth", F.pow(2.0, hours_into_block / half_life_hours))
        .withColumn("term", alpha * col("mean_temperature") * col("growth"))
    )
    running_sum = F.sum("term").over(
        Window.partitionBy("city_name", block).orderBy("hour_no")
    )
    prev_block_sum = coalesce(
        F.sum("term").over(city_window.orderBy(block).rangeBetween(-1, -1)), lit(0.0)
    )
    return terms.select(
        "city_name",
        wall_clock_from_seconds(col("hour_no") * HOUR).alias("hour_start"),
        "mean_temperature",
        (
            (running_sum + prev_block_sum * 0.5**_HALF_LIVES_PER_BLOCK) / col("growth")
        ).alias("smoothed_temperature"),
    )


def smoothed_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly temperature, exponentially smoothed with a six-hour half-life."""
    return smooth_hourly_means(tables.stored_readings(spark, data_dir))
