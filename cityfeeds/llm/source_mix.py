"""Mix sources to target weights by Pareto order sampling.

A source with target T and S words needs T/S copies of each document. The whole
part is certain; the fraction is drawn without replacement: every document gets
a rank, its random odds u/(1-u) divided by its inclusion odds p/(1-p), and the
lowest ranks are taken until the source has its words. Documents may have
unequal inclusion probabilities; their sum is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import stored

MOST_COPIES = 3


def word_count(text: Column | str) -> Column:
    """Runs of other characters than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Target words of each source; ``sizes`` has a row per source: ``source``, ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn. All
    targets add up to all words. A target stops at three times its source's
    size; the excess goes to the others by weight. With level x, a source gets
    min(3 size, weight x): sorted by 3 size / weight, running sums give the one
    x that uses up the total.
    """
    everything = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = F.row_number().over(everything) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    running = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        ranked.withColumn("total", F.sum("source_size").over(whole))
        .withColumn("full", F.coalesce(F.sum("most").over(running), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(running), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    )
    # levels rise until the first source that stays below its cap, then fall: the highest that fits is the answer
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    return level.select("source", "source_size", F.least("most", F.coalesce(fits, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. Longer documents are
    somewhat likelier to be drawn than fragments. Returns a row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (``copies`` * ``size``). Draws depend on doc_id and
    ``seed`` only, so reruns agree; rows repeated with their doc_id are drawn
    together. A document without words gets its whole copies only.

    The lowest ranks are found by histogram: each source has as many rank
    buckets as the root of its number of documents, and only the bucket where
    the words run out is sorted. No task sorts a whole source.
    """
    sized = stored(documents.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    favour = F.col("size") / (F.col("size") + 200.0)
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"),
        F.sum(favour * F.col("size")).alias("favoured"),
    )
    targets = source_targets(sources.select("source", "source_size"), weights).withColumnRenamed("source", "of").drop("source_size")
    plan = (
        sources.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("each") + 1e-12))
        .withColumn("part", F.greatest(F.col("each") - F.col("whole"), F.lit(0.0)))
        .withColumn("missing", F.col("part") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.sqrt("documents")))
        .withColumn("mean_favour", F.when(F.col("source_size") > 0, F.col("favoured") / F.col("source_size")).otherwise(0.0))
        .withColumnRenamed("source", "of")
    )
    plan = stored(plan.drop("documents", "favoured"), "source-plan")

    # u is the rank's random number, p the inclusion probability: part in the mean over the source's words
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    p = F.col("part") + F.col("part") * (1 - F.col("part")) * (favour - F.col("mean_favour"))
    odds = (u / (1 - u)) / (F.col("p") / (1 - F.col("p")))
    ranked = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("p", p)
        .withColumn("rank", F.when((F.col("part") > 0) & (F.col("size") > 0), odds / (1 + odds)))
        .withColumn("bucket", F.floor(F.col("rank") * F.col("buckets")))
    )
    drawn = ranked.where("rank is not null")
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("key")
    filled = drawn.groupBy(key, "bucket").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    upto = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        filled.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .where("before < missing and before + words >= missing").select("key", "bucket", "before", "missing")
    )
    inside = drawn.select(key, "bucket", "rank", "size").join(last, ["key", "bucket"])
    upto = Window.partitionBy("key").orderBy("rank")
    cut = (
        inside.groupBy("key", "rank", "before", "missing").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.col("before") + F.sum("words").over(upto))
        .where("reached >= missing")
        .groupBy("key").agg(F.min(F.struct("rank", "reached", "words", "missing")).alias("edge"))
        .select(
            F.when(~F.col("key.none"), F.col("key.name")).alias("of"), F.col("edge.rank").alias("edge"),
            # the document on the edge is taken if that comes nearer to the target
            (F.col("edge.reached") - F.col("edge.missing") <= F.col("edge.missing") - F.col("edge.reached") + F.col("edge.words")).alias("with_edge"),
        )
    )
    cut = stored(cut, "source-cuts")
    drawn_in = F.col("edge").isNull() | (F.col("rank") < F.col("edge")) | (F.col("with_edge") & (F.col("rank") == F.col("edge")))
    return (
        ranked.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", (F.col("whole") + F.when(F.col("rank").isNotNull() & drawn_in, 1).otherwise(0)).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
