"""Roads on which incidents cost most time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.operators.projection import with_columns_once
from cityfeeds.plans.messages import classify_messages


def road_delays(messages: DataFrame) -> DataFrame:
    """Per city and road named in its messages: distinct ``incidents`` and their ``total_delay``.

    Counts accepted messages with an incident id. Only texts in ``properties.roadNumbers``
    name roads. An incident adds the greatest ``properties.delay`` of its messages that
    name the road; what is no number is ignored.
    """
    accepted = classify_messages(messages).where(F.col("reason").isNull() & F.col("id").isNotNull())
    parsed = with_columns_once(accepted.select("id", "city", "payload"), {"said": F.try_parse_json("payload")})
    roads = F.try_variant_get("said", '$["properties.roadNumbers"]', "array<variant>")
    names = F.transform(F.filter(roads, lambda r: F.schema_of_variant(r) == "STRING"), lambda r: F.try_variant_get(r, "$", "string"))
    number = F.schema_of_variant(F.try_variant_get("said", '$["properties.delay"]', "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    delay = F.when(number, F.try_variant_get("said", '$["properties.delay"]', "double"))
    named = parsed.select("id", "city", F.explode(names).alias("road"), delay.alias("delay"))
    per_incident = named.groupBy("city", "road", "id").agg(F.max("delay").alias("delay"))
    return per_incident.groupBy("city", "road").agg(
        F.count(F.lit(1)).alias("incidents"), F.coalesce(F.sum("delay"), F.lit(0.0)).alias("total_delay"))
