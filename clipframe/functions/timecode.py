"""Frame numbers to seconds and clock strings, in integer milliseconds.

Truncating ``frames / fps`` in floating point is off by one millisecond for
some frames (e.g. 0.06666... * 1000), so the division is done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frames_to_millis(frames: Column, fps: int = 30) -> Column:
    """Whole milliseconds of ``frames / fps`` seconds, truncated toward zero."""
    ms = frames.cast("bigint") * F.lit(1000)
    # Integer division truncating toward zero, also for negative frames.
    return F.when(ms >= 0, F.floor(ms / F.lit(fps))).otherwise(-F.floor(-ms / F.lit(fps))).cast("bigint")


def millis_to_seconds(ms: Column) -> Column:
    return (ms.cast("double") / F.lit(1000.0)).cast("double")


def millis_to_clock(ms: Column) -> Column:
    """'HH:MM:SS.mmm' for a non-negative number of milliseconds."""
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (ms / F.lit(3_600_000)).cast("bigint"),
        ((ms % F.lit(3_600_000)) / F.lit(60_000)).cast("bigint"),
        ((ms % F.lit(60_000)) / F.lit(1000)).cast("bigint"),
        (ms % F.lit(1000)).cast("bigint"),
    )
