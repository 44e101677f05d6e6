"""How long incidents last, also those that the feed leaves without an end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.operators.dedup import incident_survivors

LEAST_KNOWN = 20


def estimated_durations(incidents: DataFrame, least_known: int = LEAST_KNOWN) -> DataFrame:
    """Per surviving incident with a start: ``id``, ``start``, known ``minutes`` and ``estimated_minutes``.

    Incidents fall into two halves by a hash of their id, and each half is estimated
    from the other, so none sees its own end. The estimate is the median of the same
    category and magnitude, else category, else all, whichever first has ``least_known``
    durations; failing that, the geometric mean of all other incidents.
    """
    kept = incident_survivors(incidents).where(F.col("start").isNotNull())
    minutes = (F.unix_micros("end") - F.unix_micros("start")) / 60_000_000
    kept = kept.select("id", "start", "iconCat", "magnitudeOfDelay", F.when(minutes > 0, minutes).alias("minutes"), F.pmod(F.xxhash64("id"), F.lit(2)).alias("half"))
    known = kept.where(F.col("minutes").isNotNull())
    levels = [("iconCat", "magnitudeOfDelay"), ("iconCat",), ()]
    joined = kept
    for k, keys in enumerate(levels):
        taught = known.groupBy("half", *keys).agg(F.percentile_approx("minutes", 0.5, 1000).alias(f"median{k}"), F.count(F.lit(1)).alias("n"))
        taught = taught.where(F.col("n") >= least_known).select((1 - F.col("half")).alias("to"), *[F.col(c).alias(f"of_{c}") for c in keys], f"median{k}")
        same = [F.col("half") == F.col("to"), *[F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in keys]]
        joined = joined.join(taught, reduce(lambda a, b: a & b, same), "left").drop("to", *[f"of_{c}" for c in keys])
    whole = known.agg(F.sum(F.ln("minutes")).alias("logs"), F.count(F.lit(1)).alias("n"))
    own = F.coalesce(F.ln("minutes"), F.lit(0.0))
    others = F.col("n") - F.when(F.col("minutes").isNotNull(), 1).otherwise(0)
    mean = F.when(others > 0, F.exp((F.coalesce("logs", F.lit(0.0)) - own) / others))
    # The totals are a single row.
    return joined.crossJoin(whole).select("id", "start", "minutes", F.coalesce("median0", "median1", "median2", mean).alias("estimated_minutes"))
