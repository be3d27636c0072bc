"""Jobs that write, read and audit the file archive."""

from skyledger.plans.archive.audit import archive_file_audit
from skyledger.plans.archive.reading import (
    archive_files_scan,
    archive_newest_files,
    archive_preview,
    archive_table_register,
    history_source_fallback,
)
from skyledger.plans.archive.writing import (
    archive_stream,
    archive_stream_resume,
    stream_fanout_formats,
)

__all__ = [
    "archive_file_audit",
    "archive_files_scan",
    "archive_newest_files",
    "archive_preview",
    "archive_stream",
    "archive_stream_resume",
    "archive_table_register",
    "history_source_fallback",
    "stream_fanout_formats",
]
