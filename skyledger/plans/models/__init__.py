"""Jobs that fit models to the archived readings."""

from skyledger.plans.models.climate_types import climate_clusters
from skyledger.plans.models.faults import reading_fault_scores
from skyledger.plans.models.forecast import forecast_hourly_temperature
from skyledger.plans.models.imputation import impute_humidity

__all__ = [
    "climate_clusters",
    "forecast_hourly_temperature",
    "impute_humidity",
    "reading_fault_scores",
]
