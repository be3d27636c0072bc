"""Jobs that consume the topic, run here against its retained messages."""

from skyledger.plans.live.monitoring import (
    approx_frequent_cities,
    stream_heat_alerts,
    stream_history_anomalies,
    stream_hourly_city_stats,
    stream_reporting_sessions,
    stream_sliding_throughput,
)
from skyledger.plans.live.rows import (
    live_rows,
    message_quarantine,
    parse_messages,
    stream_deduplicate,
)
from skyledger.plans.live.state import (
    latest_table_upsert,
    live_recent_per_city,
    live_snapshot,
    live_stream_health,
    live_tail_latest,
)

__all__ = [
    "approx_frequent_cities",
    "latest_table_upsert",
    "live_recent_per_city",
    "live_rows",
    "live_snapshot",
    "live_stream_health",
    "live_tail_latest",
    "message_quarantine",
    "parse_messages",
    "stream_deduplicate",
    "stream_heat_alerts",
    "stream_history_anomalies",
    "stream_hourly_city_stats",
    "stream_reporting_sessions",
    "stream_sliding_throughput",
]
