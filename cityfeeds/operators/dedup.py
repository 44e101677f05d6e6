"""One deterministic report per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.schemas import INCIDENT_COLUMNS

# Order that picks an incident's surviving report among its reports.
SURVIVOR_ORDER = ("start", "city", "iconCat", "magnitudeOfDelay", "end", "lon", "lat")


def first_report_per_incident(df: DataFrame, key: str = "id", order: tuple[str, ...] = SURVIVOR_ORDER) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``, ascending, nulls last.

    Implemented as a grouped ``min`` over a struct that sorts like the order
    (a null flag before each value puts nulls last). Unlike a window, ``min``
    aggregates partially before the shuffle, so an incident reported millions
    of times sends one row per map task, not all its reports, to one reducer.
    Rows with a NULL key form one group. Fully equal rows are interchangeable,
    so the result does not depend on input order or partitioning.
    """
    others = [c for c in df.columns if c != key and c not in order]
    parts = []
    for c in list(order) + others:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = F.min(F.struct(*parts)).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def incident_survivors(incidents: DataFrame) -> DataFrame:
    """The surviving report of each incident id, with the eight record columns."""
    return first_report_per_incident(incidents.select(*INCIDENT_COLUMNS))
