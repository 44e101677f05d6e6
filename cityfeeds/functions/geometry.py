"""Representative point of an incident geometry.

``geometry.coordinates`` is either a point ``[lon, lat]`` (extra numbers such
as an altitude are ignored) or a line ``[[lon, lat], ...]``, whose
representative point is its vertex at zero-based index ``n // 2`` - not a
centroid. Anything else (empty, too short, nested deeper, a vertex that is no
list of numbers, not JSON) gives no point. The outer array is parsed with raw
element texts; only the chosen one is parsed as numbers, the others are just
checked for their form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# An array of two numbers or more.
_VERTEX = rf"\[\s*{_NUMBER}\s*(?:,\s*{_NUMBER}\s*)+\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_items(coordinates_json: Column | str) -> Column:
    """The outer array of the coordinates as raw element texts."""
    return F.from_json(_col(coordinates_json), "array<string>")


def chosen_point(items: Column | str, coordinates_json: Column | str) -> Column:
    """The point's numbers: the middle vertex of a line, or the array itself."""
    it, whole = _col(items), _col(coordinates_json)
    middle = F.get(it, F.floor(F.size(it) / 2).cast("int"))
    # Without its vertices, nothing is left of a line but the outer brackets and commas.
    is_line = (F.size(it) >= 1) & F.regexp_replace(whole, _VERTEX, "").rlike(r"^\s*\[[\s,]*\]\s*$")
    text = F.when(whole.rlike(rf"^\s*{_VERTEX}\s*$"), whole).when(is_line, middle)
    return F.from_json(text, "array<double>")


def point_struct(numbers: Column | str) -> Column:
    """``struct(lon, lat)`` from the first two numbers, NULL unless both exist."""
    p = _col(numbers)
    lon, lat = F.get(p, 0), F.get(p, 1)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def representative_point(coordinates_json: Column | str) -> Column:
    """``struct(lon, lat)`` of the coordinates JSON text, or NULL."""
    return point_struct(chosen_point(coordinate_items(coordinates_json), coordinates_json))
