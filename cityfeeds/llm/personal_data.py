"""Find personal data in texts: fixed patterns, then labels learned from what they find.

Emails, IP addresses, payment cards and phone numbers are found by patterns.
These finds are seeds. A label is one to three words right before or after a value,
such as ``member phone:``, ``call me on`` or ``is my number``, whatever stands
between them. Labels and values form a graph: a label is trusted as far as
its values are personal data, a value as far as its labels are trusted. After a
few rounds, values of well-trusted labels count as personal data too, whatever
their format. Everything runs as built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import stored, unused
from cityfeeds.operators.projection import with_columns_once

# Possessive quantifiers keep long runs linear; they match what greedy ones would.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A word with a digit or an at sign, from its start or from a colon or equals sign; it goes on over groups of digits.
VALUE = r"(?<![^\x20\x09-\x0D:=])[^\x20\x09-\x0D:=0-9@]*+[0-9@][^\x20\x09-\x0D]*+(?:\x20[0-9().-]++)*+"
LABEL_WORDS = 3
_PART = 256
_SPAN = "array<struct<start:long,end:long,value:string>>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used inside another lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join) -> Column:
    """The sums (or what ``join`` makes of two numbers, 0 changing nothing) up to each of an array's numbers.

    Every step of an aggregate copies what it has gathered. So the array is cut into
    parts, which are summed up alone and then raised by what lies before them: the time
    grows with the number of values, not with its square.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("out"))

    def of_part(part: Column) -> Column:
        step = lambda s, x: _once(join(s["at"], x), lambda at: F.struct(at.alias("at"), F.array_append(s["out"], at).alias("out")))
        return F.aggregate(part, start, step, lambda s: s["out"])

    def before(parts: Column) -> Column:
        step = lambda s, p: F.struct(join(s["at"], F.element_at(p, -1)).alias("at"), F.array_append(s["out"], s["at"]).alias("out"))
        return F.aggregate(parts, start, step, lambda s: s["out"])

    def cut(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / _PART).cast("int"))
        return F.transform(numbers, lambda k: of_part(F.slice(whole, k * _PART + 1, F.lit(_PART))))

    raised = lambda parts: F.flatten(F.zip_with(parts, before(parts), lambda p, b: F.transform(p, lambda x: join(b, x))))
    return _once(values, lambda v: F.when(F.size(v) > 0, _once(cut(v), raised)).otherwise(F.array().cast("array<long>")))


def spans(text: Column, pattern: str) -> Column:
    """All matches in order, with code point offsets (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))

    def placed(values: Column) -> Column:
        # There is one gap more than there are matches; it meets a null and is left out.
        steps = F.filter(F.zip_with(values, gaps, lambda v, g: F.length(v) + g), lambda x: x.isNotNull())
        span = lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value"))
        return F.zip_with(values, _running(steps, lambda a, b: a + b), span)

    return _once(found, placed)


def _labelled(text: Column) -> Column:
    """Values in order, each with the labels before (``<``) and after (``>``) it; no label reaches past another value."""
    words = F.transform(F.split(F.lower(text), VALUE, -1), lambda g: F.filter(F.split(g, r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    # Of the words between two values, the last belong to the next value, the first to the one before.
    near = F.transform(words, lambda w: F.struct(F.slice(w, -F.greatest(F.least(F.size(w), F.lit(LABEL_WORDS)), F.lit(1)), LABEL_WORDS).alias("last"), F.slice(w, 1, LABEL_WORDS).alias("first")))
    sides = F.zip_with(near, F.slice(near, F.lit(2), F.greatest(F.size(near) - 1, F.lit(0))), lambda b, a: F.struct(b["last"].alias("before"), a["first"].alias("after")))

    def labels(x: Column, side: Column) -> Column:
        before, after = side["before"], side["after"]
        some = []
        for n in range(1, LABEL_WORDS + 1):
            some.append(F.when(F.size(before) >= n, F.concat(F.lit("<"), F.array_join(F.slice(before, -n, n), " "))))
            some.append(F.when(F.size(after) >= n, F.concat(F.lit(">"), F.array_join(F.slice(after, 1, n), " "))))
        value = F.regexp_replace(x["value"], r"[.,;:!?)\x27\x22]++$", "")
        return F.struct(x["start"].alias("start"), (x["start"] + F.length(value)).alias("end"), value.alias("value"), F.array_compact(F.array(*some)).alias("labels"))

    return F.filter(F.zip_with(spans(text, VALUE), sides, labels), lambda x: x["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# For each kind: what a text must have to be searched, the pattern, and what a match must pass.
_RULES = {
    "email": (lambda t: F.contains(t, F.lit("@")), EMAIL, lambda v: F.lit(True)),
    "ip": (lambda t: t.rlike(r"[0-9]\.[0-9]"), IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (
        lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), CARD,
        lambda v: F.length(_digits(v)).between(16, 19) & F.coalesce(F.call_function("luhn_check", _digits(v)), F.lit(False)),
    ),
    "phone": (lambda t: F.contains(t, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
}


def _found(text: Column) -> dict[str, Column]:
    def of_kind(likely, pattern: str, test) -> Column:
        found = F.when(likely(text), spans(text, pattern)).otherwise(F.array().cast(_SPAN))
        return F.filter(found, lambda x: test(x["value"]))

    return {kind: of_kind(*rule) for kind, rule in _RULES.items()}


def _known(value: Column) -> Column:
    """Whether a value holds something that a pattern finds."""
    some = F.lit(False)
    for likely, pattern, test in _RULES.values():
        some |= likely(value) & F.exists(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), test)
    return some


def _named(kind: str) -> Column:
    return F.transform(kind, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")


def _written(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def trusted_labels(pairs: DataFrame, rounds: int = 3, trust: float = 0.6, seeds: int = 3) -> DataFrame:
    """Labels whose values are mostly personal data: ``label``, ``score``.

    ``pairs`` has ``label``, ``value`` and ``seed`` (whether a pattern knows the
    value). A label scores the mean of its distinct values, with one unknown
    value added so that few values prove little; a value that is no seed scores
    the mean of its labels. A label needs ``seeds`` distinct seeds.
    """
    edges = stored(pairs.groupBy("label", "value").agg(F.max("seed").alias("seed")), "label-values")
    values = edges.select("label", "value", "seed", F.col("seed").cast("double").alias("score"))
    for k in range(rounds):
        labels = values.groupBy("label").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("score"), F.sum(F.col("seed").cast("long")).alias("seeds"))
        labels = labels.where(F.col("seeds") >= seeds)
        if k == rounds - 1:
            break
        scored = edges.join(labels.select("label", "score"), "label", "left").groupBy("value").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        values = stored(
            edges.join(scored, "value").select("label", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("score")).alias("score")),
            "label-values",
        )
    return labels.where(F.col("score") >= trust).select("label", "score")


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``documents`` needs ``doc_id`` and ``text``. Returns a row per input row:
    ``doc_id``, ``text_id`` (tells apart repeated ids with other texts) and
    ``found``, an array of ``kind``, ``start``, ``end`` in code points: email,
    ip, card, phone and ``labelled`` (values of learned labels that no pattern
    covers), by kind in this order, then by start. Null and empty texts have an
    empty array. Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = _found(text)
    label = F.when(text.rlike("[0-9@]"), _labelled(text))
    known = stored(
        documents.select("doc_id", F.xxhash64(text).alias("text_id"), *(v.alias(k) for k, v in kinds.items()), label.alias("labels"))
        .select(
            "doc_id", "text_id",
            F.concat(*(_named(k) for k in KINDS)).alias("base"),
            "labels",
        ),
        "personal-data",
    )
    labelled = (
        known.where(F.size("labels") > 0).select("doc_id", "text_id", F.explode("labels").alias("at"))
        .withColumn("seed", _known(F.col("at.value")))
        .select("doc_id", "text_id", F.explode("at.labels").alias("label"), F.col("at.value").alias("value"), "at", "seed")
    )
    trusted = trusted_labels(labelled.select("label", "value", "seed"))
    more = (
        labelled.where(~F.col("seed") & F.col("value").rlike("[0-9@]") & (F.length("value") >= 4)).join(trusted, "label")
        .groupBy("doc_id", "text_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit("labelled").alias("kind"), F.col("at.start").alias("start"), F.col("at.end").alias("end")))).alias("more"))
        .withColumnsRenamed({"doc_id": "of_doc", "text_id": "of_text"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_id") == F.col("of_text"))
    return known.join(more, same, "left").select(
        "doc_id", "text_id", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("found")
    )


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the result of ``personal_data``."""
    base = F.filter("found", lambda x: x["kind"] != "labelled")
    return found.select(
        "doc_id", *(_count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"),
    )


def mask_personal_data(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with every find replaced by its kind in angle brackets; columns stay as they are.

    Finds that overlap are masked as one, named for the first.
    """
    finds = (
        found.where(F.size("found") > 0).dropDuplicates(["doc_id", "text_id"])
        .select(F.struct("doc_id", "text_id").alias(keys := unused("of", documents)), F.col("found").alias(finds_in := unused("found", documents)))
    )
    same = F.col("doc_id").eqNullSafe(F.col(f"{keys}.doc_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(f"{keys}.text_id"))
    # Cut into characters once: looking one up by its number in a string would start over for every find.
    chars, found_there = unused("chars", documents), F.col(finds_in)
    cut = with_columns_once(documents.join(finds, same, "left"), {chars: F.when(found_there.isNotNull(), F.split("text", ""))})
    between = lambda a, b: F.array_join(F.slice(chars, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int")), "")

    def joined(finds: Column) -> Column:
        covered = _running(F.transform(finds, lambda x: x["end"]), F.greatest)
        mask = lambda x, at: F.concat(between(at, x["start"]), F.when(x["start"] >= at, F.concat(F.lit("<"), x["kind"], F.lit(">"))).otherwise(""))
        # Each find is told how far the text is written already; the last number tells where the rest begins.
        pieces = lambda c: F.concat(
            F.zip_with(finds, F.concat(F.array(F.lit(0).cast("long")), F.slice(c, F.lit(1), F.size(finds) - 1)), mask),
            F.array(between(F.element_at(c, -1), F.size(chars).cast("long"))),
        )
        return F.array_join(_once(covered, pieces), "")

    ordered = F.array_sort(F.transform(found_there, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    masked = _once(ordered, joined)
    return cut.withColumn("text", F.when(found_there.isNull(), F.col("text")).otherwise(masked)).select(*documents.columns)
