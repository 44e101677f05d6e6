"""Time keys shared by the feeds.

All keys are computed in UTC from arithmetic on epoch seconds or from the text
itself, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SLOT_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_time(epoch: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(epoch))


def epoch_utc_day(epoch: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def half_past_anchor(epoch: Column | str) -> Column:
    """Minute 30 of the UTC clock hour holding the epoch second.

    18:00:00 and 18:59:59 both map to 18:30; the day never changes.
    """
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(SECONDS_PER_HOUR)) + SECONDS_PER_HOUR // 2)


def parse_slot_time(text: Column | str) -> Column:
    """Weather slot text ``yyyy-MM-dd'T'HH:mm`` read as a UTC wall-clock instant."""
    return F.to_timestamp(F.concat(_col(text), F.lit("Z")), SLOT_FORMAT + "X")


def slot_day(text: Column | str) -> Column:
    """Calendar day written in the weather slot text."""
    return F.to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return epoch_utc_day(F.unix_seconds(_col(ts)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour of a timestamp."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 instant text (``...Z`` or with an offset); NULL when unparsable."""
    return F.try_to_timestamp(_col(text))
