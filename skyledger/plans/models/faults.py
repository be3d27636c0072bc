"""Score every reading for sensor and poller faults.

Each city's baseline is estimated from hourly aggregates: its daily cycle, the local level around each hour, the
typical residual, and the typical fraction of a day spent at a constant value. Medians and trimmed means make the
baseline robust to the faults themselves. All spellings of a city share one baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    last,
    least,
    lit,
    lower,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from skyledger.functions.clock import HOUR, wall_clock_bucket
from skyledger.functions.measures import (
    clamp,
    has_kelvin_temperature,
    has_plausible_humidity,
    has_plausible_temperature,
    is_placeholder,
)
from skyledger.operators.names import with_canonical_name
from skyledger.operators.readings import with_event_time
from skyledger.operators.shaping import evaluate_once
from skyledger.schemas import READING_COLUMNS
from skyledger.sources import tables

# Listed in priority order for breaking ties between equal scores.
FAULT_KINDS = ("unit", "invented", "stuck", "spike")
FAULT_SCORE_THRESHOLD = 0.5

# The local level is a rolling median over this many observed hours on each side.
NEIGHBOURS = 3
# Noise floor in degrees: how far a valid reading may deviate from its hourly baseline even in the most stable city.
MIN_NOISE = 1.0
# The spike score rises from 0 to 1 between these multiples of the city's noise.
SPIKE_NOISE_MULTIPLIERS = (2.0, 6.0)
# To count as Fahrenheit, the converted reading must be within this multiple of the noise from the expected value.
FAHRENHEIT_NOISE_MULTIPLIER = 3.0
# Minimum number of observed hours, and the minimum time they must span, for a day to be scored as stuck.
STUCK_OBSERVED_HOURS, STUCK_SPAN_HOURS = 3, 6
# The stuck score rises from 0 to 1 as the fraction of normally varying hours that stay constant crosses this range.
STUCK_FRACTION_RANGE = (0.2, 0.7)
# Temperatures within this tolerance are treated as equal.
EQUALITY_TOLERANCE = 0.005


def score_faults(archive: DataFrame) -> DataFrame:
    """Return each reading with its ``expected_temperature`` and a score from 0 to 1 for each kind of fault.

    * ``unit_score``: the temperature is plausible in Kelvin or Fahrenheit but not in Celsius.
    * ``invented_score``: the reading is the placeholder or contains an impossible value, such as -999.
    * ``stuck_score``: the temperature matches a constant value that its city reported for most of the day.
    * ``spike_score``: the temperature is far from the value expected from neighbouring hours and the time of day.

    ``fault_score`` is the highest score. ``likely_fault`` names its kind if it is at least ``FAULT_SCORE_THRESHOLD``.
    """
    timestamped = with_event_time(archive.select(*READING_COLUMNS))
    readings = timestamped.withColumn(
        "hour_no", wall_clock_bucket(col("event_time"), HOUR)
    )
    with_baselines = _with_station(readings).join(
        _compute_baselines(readings), ["station", "hour_no"], "left"
    )

    scores = {
        f"{kind}_score": coalesce(score, lit(0.0))
        for kind, score in _build_fault_scores().items()
    }
    max_score = greatest(*scores)
    likely_fault = coalesce(
        *(when(col(f"{kind}_score") == max_score, kind) for kind in FAULT_KINDS)
    )
    return with_baselines.withColumns(scores).select(
        *READING_COLUMNS,
        "expected_temperature",
        *scores,
        max_score.alias("fault_score"),
        when(max_score >= FAULT_SCORE_THRESHOLD, likely_fault).alias("likely_fault"),
    )


def reading_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived reading for wrong units, placeholder or impossible values, stuck sensors and spikes."""
    return score_faults(tables.read_repartitioned_readings(spark, data_dir))


def _with_station(df: DataFrame) -> DataFrame:
    station = when(col("city_name") != "", lower("canonical_name"))
    return evaluate_once(with_canonical_name(df), "station", station)


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute baseline statistics for each station and hour with at least one reading.

    An hour with no valid reading has a null ``centre``. It is excluded from the fit and gets its baseline from
    neighbouring hours.
    """
    valid_temperature = when(
        has_plausible_temperature() & ~is_placeholder(), col("temperature")
    )
    stats_by_raw_name = (
        readings.filter((col("city_name") != "") & col("event_time").isNotNull())
        .groupBy("city_name", "hour_no")
        .agg(
            *(
                agg_fn(valid_temperature).alias(agg_fn.__name__)
                for agg_fn in (F.count, F.sum, F.min, F.max)
            )
        )
    )
    count = F.sum("count")
    total = F.sum("sum")
    extremes = F.min("min") + F.max("max")
    trimmed_mean = when(count > 2, (total - extremes) / (count - 2)).when(
        count > 0, total / count
    )
    hourly_stats = (
        _with_station(stats_by_raw_name)
        .repartition("station")
        .groupBy("station", "hour_no")
        .agg(trimmed_mean.alias("centre"))
        .withColumns(
            {"hour_of_day": pmod("hour_no", 24), "day_no": floor(col("hour_no") / 24)}
        )
    )
    baselines = _with_flatline_score(_with_expected_temperature(hourly_stats))
    return baselines.select(
        "station", "hour_no", "expected_temperature", "noise", "day_median", "stillness"
    )


def _with_expected_temperature(hourly_stats: DataFrame) -> DataFrame:
    """Add ``expected_temperature`` (local level plus daily cycle) and the station's residual ``noise``."""
    hourly_mean = col("centre")
    station_window = Window.partitionBy("station")
    hour_of_day_window = Window.partitionBy("station", "hour_of_day")
    ordered = station_window.orderBy("day_no", "hour_no")
    rolling = ordered.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    cumulative = ordered.rowsBetween(Window.unboundedPreceding, 0)
    # Use a leave-one-out estimate of the daily cycle; otherwise it would absorb every spike in a rarely polled city.
    other_days_count = F.count(hourly_mean).over(
        hour_of_day_window
    ) - hourly_mean.isNotNull().cast("int")
    other_days_sum = zeroifnull(
        F.sum(hourly_mean).over(hour_of_day_window)
    ) - zeroifnull(hourly_mean)
    cycle = (
        other_days_sum - other_days_count * avg(hourly_mean).over(station_window)
    ) / (other_days_count + 1)
    median = get("levels", shiftright(size("levels"), 1))
    level = when(hourly_mean.isNull(), last(median, True).over(cumulative)).when(
        size("levels") > NEIGHBOURS, median
    )
    abs_residual = clamp(
        F.abs(hourly_mean - col("expected_temperature")),
        0.0,
        SPIKE_NOISE_MULTIPLIERS[1] * MIN_NOISE,
    )
    return (
        hourly_stats.withColumn("cycle", cycle)
        .withColumn(
            "levels", sort_array(collect_list(hourly_mean - col("cycle")).over(rolling))
        )
        .withColumn("expected_temperature", level + col("cycle"))
        .withColumn("noise", MIN_NOISE + avg(abs_residual).over(station_window))
    )


def _with_flatline_score(hourly_stats: DataFrame) -> DataFrame:
    """Add ``day_median`` and ``stillness``, a 0-to-1 score for an unusually high fraction of hours at that median."""
    day_window = Window.partitionBy("station", "day_no")
    hour_no = when(col("centre").isNotNull(), col("hour_no"))
    has_min_coverage = (F.count(hour_no).over(day_window) >= STUCK_OBSERVED_HOURS) & (
        F.max(hour_no).over(day_window) - F.min(hour_no).over(day_window)
        >= STUCK_SPAN_HOURS
    )
    matches_median = (
        F.abs(col("centre") - col("day_median")) < EQUALITY_TOLERANCE
    ).cast("int")
    # Real weather is never constant for half of every day, so cap the baseline to detect permanently stuck sensors.
    baseline_share = least(avg("share").over(Window.partitionBy("station")), lit(0.5))
    return (
        hourly_stats.withColumn("day_median", F.median("centre").over(day_window))
        .withColumn(
            "share", when(has_min_coverage, avg(matches_median).over(day_window))
        )
        .withColumn(
            "stillness",
            _ramp(
                (col("share") - baseline_share) / (1 - baseline_share),
                *STUCK_FRACTION_RANGE,
            ),
        )
    )


def _build_fault_scores() -> dict[str, Column]:
    temperature = col("temperature")

    def scaled_residual(celsius: Column) -> Column:
        return F.abs(celsius - col("expected_temperature")) / col("noise")

    is_kelvin = has_kelvin_temperature()
    fits_fahrenheit = (
        scaled_residual((temperature - 32) / 1.8) < FAHRENHEIT_NOISE_MULTIPLIER
    )
    is_fahrenheit = (
        fits_fahrenheit & (scaled_residual(temperature) > SPIKE_NOISE_MULTIPLIERS[1])
    ).eqNullSafe(True)
    is_impossible = ~has_plausible_humidity() | (
        ~has_plausible_temperature() & ~is_kelvin & ~is_fahrenheit
    )
    # A real reading can equal the placeholder, so score it lower when it is close to the expected temperature.
    deviation_score = coalesce(_ramp(scaled_residual(temperature), 0.0, 2.0), lit(1.0))
    placeholder_score = (
        FAULT_SCORE_THRESHOLD + (1 - FAULT_SCORE_THRESHOLD) * deviation_score
    )
    return {
        "unit": when(is_kelvin | is_fahrenheit, 1.0),
        "invented": when(is_impossible, 1.0).when(is_placeholder(), placeholder_score),
        "stuck": when(
            F.abs(temperature - col("day_median")) < EQUALITY_TOLERANCE,
            col("stillness"),
        ),
        "spike": when(
            has_plausible_temperature(),
            _ramp(scaled_residual(temperature), *SPIKE_NOISE_MULTIPLIERS),
        ),
    }


def _ramp(value: Column, start: float, end: float) -> Column:
    """Scale ``value`` linearly from 0 at ``start`` to 1 at ``end``, clamping outside that range."""
    return clamp((value - start) / (end - start), 0.0, 1.0)
