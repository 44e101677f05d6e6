"""Licence of every file: from its own notice, or from the nearest licence file above it.

Headers of files and whole licence files become sparse TF-IDF vectors and are
compared by cosine with the standard headers and texts in ``license_texts``;
single sentences that speak of licences are compared with short notices. A
file's best match is its licence; reserved rights count only where none matches.
A file without one inherits from the closest ancestor directory that holds a
licence file. All steps are built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import stored

# Short notices as they stand in file headers, and first sentences of licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("proprietary", "All rights reserved"),
]
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[.-].*)?$"
TEXTS = Path(__file__).with_name("license_texts")
RESERVED = "proprietary"
_COMMENT = r"^\s*(?:#|//|/?\*|--|;|%|<!--)"
_SENTENCE_END = r"\n|(?<=[.!?])\x20+(?=\p{Lu})"


def _terms(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def standard_texts() -> list[tuple[str, str]]:
    """Licence and words of every standard header and text."""
    return [(file.name.removesuffix(".txt").removesuffix(".header"), file.read_text()) for file in sorted(TEXTS.glob("*.txt"))]


def _best() -> Column:
    """The best match of a group; reserved rights come last."""
    return F.min(F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("score")).alias("below"), "license")).alias("best")


def match_templates(sentences: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Best template of each ``key`` and its ``sentence``: ``key``, ``license``, ``score``. Ties go to the first name."""
    spark: SparkSession = sentences.sparkSession
    given = F.array(*(F.struct(F.lit(k).alias("template"), F.lit(name).alias("license"), F.lit(notice).alias("notice")) for k, (name, notice) in enumerate(templates)))
    known = spark.range(1).select(F.inline(given))
    words = known.select("template", "license", F.explode(_terms("notice")).alias("term")).groupBy("template", "license", "term").count()
    idf = F.log(F.lit(len(templates) + 1.0) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    spread = words.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = words.join(F.broadcast(spread), "term").withColumn("weight", F.col("count") * idf)  # bounded by the templates
    lengths = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    weights = weights.join(F.broadcast(lengths), "template").select("license", "template", "term", (F.col("weight") / F.col("template_length")).alias("part"))

    found = sentences.select("key", F.explode(_terms("sentence")).alias("term")).groupBy("key", "term").count()
    found = found.join(F.broadcast(spread), "term", "left").withColumn("weight", F.col("count") * idf)
    length = found.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = found.join(F.broadcast(weights), "term").groupBy("key", "license", "template").agg(F.sum(F.col("weight") * F.col("part")).alias("product"))
    score = F.round(F.col("product") / F.col("length"), 9)
    best = products.join(length, "key").groupBy("key").agg(F.min(F.struct((-score).alias("below"), "license")).alias("best"))
    return best.select("key", F.col("best.license").alias("license"), (-F.col("best.below")).alias("score")).where(F.col("score") >= least)


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.75,
                  header_lines: int = 100, header_words: int = 250) -> DataFrame:
    """Licence of every file.

    ``files`` needs ``path`` (parts joined by ``/``) and ``text``; other columns
    are ignored. Returns a row per distinct path: ``path``, ``license``,
    ``score`` and ``found_in`` (the path itself, or the licence file's
    directory with a final slash). A file with several notices has the one that
    matches best. Where nothing applies, also for null and empty texts outside
    a licensed directory, the three are null. Rows with a null path are left out.

    Sentences are compared wherever they stand. Besides, a licence file is compared as a
    whole, and of other files the header: the comments in the first ``header_lines``
    lines, and the first ``header_words`` words.
    """
    files = files.where("path is not null").select("path", "text")
    name = F.regexp_extract("path", "[^/]*$", 0)
    sentence = F.transform(F.filter(F.split("text", _SENTENCE_END), lambda x: x.rlike(NOTICE)), F.trim)
    first = F.slice(F.split("text", "\n", header_lines + 1), 1, header_lines)
    comments = F.array_join(F.filter(first, lambda x: x.rlike(_COMMENT)), "\n")
    opening = F.array_join(F.slice(F.split("text", r"\s+", header_words + 1), 1, header_words), " ")
    whole = F.when(name.rlike(LICENSE_FILE), F.array("text")).otherwise(F.filter(F.array(comments, opening), lambda x: x.rlike(NOTICE)))
    noted = stored(
        files.select("path", *(F.when(F.col("text").rlike(NOTICE), x).alias(k) for k, x in (("sentences", sentence), ("passages", whole)))),
        "license-notices",
    )

    def matched(column: str, known: list[tuple[str, str]]) -> DataFrame:
        each = noted.select("path", F.explode(column).alias("sentence")).withColumn("key", F.xxhash64("sentence"))
        found = stored(match_templates(each.select("key", "sentence").dropDuplicates(["key"]), known, least), "license-matches")
        return each.select("path", "key").join(found, "key").select("path", "license", "score")

    own = matched("sentences", templates or TEMPLATES)
    if not templates:
        own = own.union(matched("passages", standard_texts()))
    own = own.groupBy("path").agg(_best())
    folder = F.regexp_extract("path", "^(.*/)?[^/]*$", 1)
    named = stored(
        noted.select("path").distinct().join(own, "path", "left")
        .select("path", folder.alias("folder"), name.alias("name"), F.col("best.license").alias("license"), (-F.col("best.below")).alias("score")),
        "own-licenses",
    )
    ruling = (
        named.where(F.col("license").isNotNull() & F.col("name").rlike(LICENSE_FILE))
        .groupBy("folder").agg(_best())
    )
    # directories are far fewer than files: climb from each directory once
    parts = F.split(F.regexp_replace("folder", "/$", ""), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))
    climbed = named.where("license is null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("ancestor"))
    inherited = (
        climbed.join(ruling.withColumnRenamed("folder", "ancestor"), "ancestor")
        .groupBy("folder").agg(F.max_by(F.struct("ancestor", "best"), F.length("ancestor")).alias("nearest"))
    )
    return named.join(inherited, "folder", "left").select(
        "path", F.coalesce("license", "nearest.best.license").alias("license"), F.coalesce("score", -F.col("nearest.best.below")).alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("nearest.ancestor")).alias("found_in"),
    )
