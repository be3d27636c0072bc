"""Jobs that compute weather statistics from the archive."""

from skyledger.plans.climate.days import (
    chart_downsample,
    city_period_summary,
    city_temperature_trend,
    daily_hottest_cities,
    heat_spells,
)
from skyledger.plans.climate.distributions import (
    approx_reporting_cities,
    approx_temperature_quantiles,
    clipped_city_baselines,
    diurnal_profile,
)
from skyledger.plans.climate.series import (
    hourly_series_filled,
    rolling_day_temperature,
    smoothed_hourly_temperature,
)

__all__ = [
    "approx_reporting_cities",
    "approx_temperature_quantiles",
    "chart_downsample",
    "city_period_summary",
    "city_temperature_trend",
    "clipped_city_baselines",
    "daily_hottest_cities",
    "diurnal_profile",
    "heat_spells",
    "hourly_series_filled",
    "rolling_day_temperature",
    "smoothed_hourly_temperature",
]
