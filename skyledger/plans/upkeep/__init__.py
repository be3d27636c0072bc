"""Maintenance jobs that keep the archive compact, complete and fast to query."""

from skyledger.plans.upkeep.cleaning import cleaned_readings
from skyledger.plans.upkeep.from_files import archive_compaction, daily_summary_refresh
from skyledger.plans.upkeep.managed_archive import (
    archive_backfill_merge,
    archive_retention_rollup,
)
from skyledger.plans.upkeep.repeats import archive_deduplicate, reading_change_history

__all__ = [
    "archive_backfill_merge",
    "archive_compaction",
    "archive_deduplicate",
    "archive_retention_rollup",
    "cleaned_readings",
    "daily_summary_refresh",
    "reading_change_history",
]
