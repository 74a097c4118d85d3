"""Event-time arithmetic on epoch milliseconds.

Windows are computed from the ``ts_ms`` column with integer arithmetic, so they
are exact to the millisecond and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window length and watermark tolerance of the telemetry job, in milliseconds.
WINDOW_MS = 2000
LATENESS_MS = 500

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the aligned bucket of ``size_ms`` holding ``ts_ms`` (floor, also below 0)."""
    ts = _col(ts_ms)
    return ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))


def ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 UTC."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def window_columns(ts_ms: Column | str = "ts_ms", size_ms: int = WINDOW_MS,
                   prefix: str = "window") -> list[Column]:
    """``<prefix>_start`` and ``<prefix>_end`` timestamps of the tumbling window."""
    start = floor_to(ts_ms, size_ms)
    return [ms_to_timestamp(start).alias(f"{prefix}_start"),
            ms_to_timestamp(start + size_ms).alias(f"{prefix}_end")]


def hour_bucket(ms: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` of the UTC hour holding ``ms``, whatever the session zone."""
    m = _col(ms)
    day = F.floor(m / DAY_MS)
    hour = F.floor(F.pmod(m, F.lit(DAY_MS)) / HOUR_MS)
    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
                    F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def on_time(ts_ms: Column | str, arrival_ms: Column | str,
            size_ms: int = WINDOW_MS, lateness_ms: int = LATENESS_MS) -> Column:
    """True when a reading arrived before the wall-clock watermark closed its window.

    The live job's watermark trails the wall clock by ``lateness_ms`` and a
    window closes once the watermark reaches its last millisecond
    (``end - 1``), so a reading counts when ``arrival - lateness < end - 1``.
    """
    end = floor_to(ts_ms, size_ms) + size_ms
    return (_col(arrival_ms) - lateness_ms) < (end - 1)
