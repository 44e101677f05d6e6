"""Column-level building blocks: time keys, category labels, rounding, geometry.

Every function returns a Spark ``Column`` built from built-in expressions, so
they stay inside whole-stage code generation and never call back into Python.
"""

from cityfeeds.functions.categories import decode_category, lookup_category
from cityfeeds.functions.geometry import representative_point
from cityfeeds.functions.numeric import round3
from cityfeeds.functions.time import (
    epoch_to_time,
    epoch_utc_day,
    half_past_anchor,
    hour_start,
    parse_instant,
    parse_slot_time,
    slot_day,
    utc_day,
)

__all__ = [
    "decode_category",
    "lookup_category",
    "representative_point",
    "round3",
    "epoch_to_time",
    "epoch_utc_day",
    "half_past_anchor",
    "hour_start",
    "parse_instant",
    "parse_slot_time",
    "slot_day",
    "utc_day",
]
