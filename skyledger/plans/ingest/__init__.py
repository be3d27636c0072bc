"""Ingestion jobs for API requests, responses and message publishing."""

from skyledger.plans.ingest.fetch_log import (
    fetch_failure_streaks,
    fetch_health_hourly,
    fetch_local_times,
)
from skyledger.plans.ingest.observations import observation_table_load
from skyledger.plans.ingest.poll_list import poll_list_audit, poll_request_urls
from skyledger.plans.ingest.publishing import (
    fetch_to_board,
    ingest_publish,
    ingest_without_placeholders,
    publish_as_fetched,
)
from skyledger.plans.ingest.stand_ins import failed_fetch_nearest_reading

__all__ = [
    "failed_fetch_nearest_reading",
    "fetch_failure_streaks",
    "fetch_health_hourly",
    "fetch_local_times",
    "fetch_to_board",
    "ingest_publish",
    "ingest_without_placeholders",
    "observation_table_load",
    "poll_list_audit",
    "poll_request_urls",
    "publish_as_fetched",
]
