"""Data quality jobs that detect missing, late, stale and invalid data."""

from skyledger.plans.quality.contents import (
    archive_quality_daily,
    placeholder_impact,
    stored_times_to_utc,
)
from skyledger.plans.quality.coverage import reading_gaps, stale_cities
from skyledger.plans.quality.delivery import (
    delivery_delay_hourly,
    late_arrival_report,
    topic_archive_reconciliation,
    topic_offset_audit,
)
from skyledger.plans.quality.schema_drift import message_schema_drift
from skyledger.plans.quality.spikes import temperature_spikes

__all__ = [
    "archive_quality_daily",
    "delivery_delay_hourly",
    "late_arrival_report",
    "message_schema_drift",
    "placeholder_impact",
    "reading_gaps",
    "stale_cities",
    "stored_times_to_utc",
    "temperature_spikes",
    "topic_archive_reconciliation",
    "topic_offset_audit",
]
