"""Streaming jobs over arriving captures, staging rows and exported lines.

Each job reads its source with ``readStream``, processes whatever arrived
with ``trigger(availableNow=True)`` and keeps its progress in a checkpoint,
so a restart neither skips nor repeats input. Sinks that are upserted keep
one folder per micro-batch epoch and a pointer to the last committed one: a
replayed epoch finds itself already committed and does nothing.
"""

from pricemart.streaming.captures import land_captures, overdue_pages
from pricemart.streaming.jobs import (
    incremental_refresh, stream_capture_counts, stream_drift_monitor, stream_fragments,
    stream_latest_price,
)

__all__ = ["incremental_refresh", "land_captures", "overdue_pages", "stream_capture_counts", "stream_drift_monitor",
           "stream_fragments", "stream_latest_price"]
