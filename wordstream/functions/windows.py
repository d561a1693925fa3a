"""Epoch-aligned event-time windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(n: int) -> str:
    """A duration string Spark's window and watermark functions accept."""
    return f"{int(n)} seconds"


def time_window(ts: Column, size: int, slide: int | None = None) -> Column:
    """Window struct ``(start, end)`` of ``size`` seconds, sliding by ``slide``.

    Windows are half open and aligned to the epoch.  With no slide (or a slide
    equal to the size) each row falls into exactly one window; otherwise into
    ``size / slide`` of them.
    """
    if slide is None or slide == size:
        return F.window(ts, seconds(size))
    return F.window(ts, seconds(size), seconds(slide))


def bucket_start(ts: Column, size: int) -> Column:
    """Start of the epoch-aligned ``size``-second interval holding ``ts``."""
    micros = F.lit(int(size) * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)
