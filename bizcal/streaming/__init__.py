"""Structured Streaming jobs over the visit feed and timesheet submissions.

Each job reads Parquet files as a stream with the declared schema (never an
inferred one), keeps its progress in a checkpoint under the session's shared
folder, and writes through an exactly-once sink: the file sink for appends, or
``foreachBatch`` into versioned tables keyed by the micro-batch id, so a batch
replayed after a restart rewrites the same version instead of adding rows.

Calendar columns on a stream are the closed-form projections; holidays come
from a static broadcast table over an explicit year range, since a stream
cannot be scanned for its years first.

The registered entry points process everything available (``availableNow``)
and return the resulting table as a batch DataFrame.
"""

from .jobs import (
    stream_late_visit_quarantine,
    stream_timesheet_upsert,
    stream_visit_enrichment,
    stream_weekly_office_counts,
    watermarked_daily_counts,
)

__all__ = [
    "stream_late_visit_quarantine",
    "stream_timesheet_upsert",
    "stream_visit_enrichment",
    "stream_weekly_office_counts",
    "watermarked_daily_counts",
]
