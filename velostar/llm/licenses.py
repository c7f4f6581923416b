"""Licence phrases and notices in documents, found by diagonal voting.

Each text becomes words, and every two consecutive words one hash.  Spark joins all
these hashes to the places where they stand in the known phrases.  A hit votes for a
diagonal, the word offset between document and phrase; hits of one copy of a phrase
share it.  A short phrase counts where one diagonal holds all its word pairs.  Notices
may have words added or missing, which shifts the diagonal, so neighbouring diagonals
are merged first; a notice counts if most of its word pairs were found within a span of
about its own length.

Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.  Everything
runs as Spark expressions.

* Null and empty texts have no words, no labels and a score of 0.
* Rows that repeat both id and text give one row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short phrases and their labels; all words must stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices and their labels.  Whole licence texts can be given as well.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}

#: Diagonals this close belong to one copy of a notice.
GAP = 3

#: Share of a notice's word pairs that must be found.
COVERAGE = 0.7

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _pairs(found: Column) -> Column:
    """Each word with the next one; the last has none."""
    return F.arrays_zip(found.alias("a"), F.slice(found, 2, F.greatest(F.size(found), F.lit(1))).alias("b"))


def phrase_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Where each word pair stands in the phrases: one row per pair with a list of places."""
    rows = [(i, label, exact, text) for i, (text, label, exact) in enumerate(
        [*((t, x, True) for t, x in phrases.items()), *((t, x, False) for t, x in notices.items())])]
    known = spark.createDataFrame(rows, "phrase int, label string, exact boolean, text string")
    known = known.select("phrase", "label", "exact", words(F.col("text")).alias("words"))
    return (
        known.select("phrase", "label", "exact", (F.size("words") - 1).alias("pairs"),
                     F.posexplode(_pairs(F.col("words"))).alias("at", "w"))
        .where("w.b is not null")
        .groupBy(F.col("w.a").alias("pa"), F.col("w.b").alias("pb"))
        .agg(F.collect_list(F.struct("phrase", "label", "exact", "pairs", "at")).alias("places"))
        .withColumn("pair_hash", F.xxhash64("pa", "pb")))


def find(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with its words and the licence phrases and notices in it.

    Returns the id column, ``n_words``, ``n_base`` (places of short phrases), ``first_word``
    and ``last_word`` (where the first and the last of them begin), ``base_labels``,
    ``labels`` (those of notices too) and ``score`` (the best share found of any).
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    places = phrase_places(docs.sparkSession, phrases, notices)
    # Found places of a phrase are the bits of whole numbers, one for every 64 places.
    longest = max((len(re.split(_SEPARATORS, text)) for text in [*phrases, *notices]), default=0)
    votes = [f"votes_{k}" for k in range(longest // 64 + 1)]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("p.at") % 64)

    def found(count: Callable[[str], Column]) -> Column:
        return reduce(Column.__add__, (F.coalesce(F.bit_count(count(v)), F.lit(0)) for v in votes))

    pairs = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        F.posexplode_outer(_pairs(words(F.col(text_col)))).alias("word", "w"))
    pairs = pairs.select("id", "text_hash", "word", F.col("w.a").alias("a"), F.col("w.b").alias("b"),
                         F.xxhash64("w.a", "w.b").alias("hash"))
    # The phrases are a fixed list, so the broadcast has a known size.
    hits = pairs.join(F.broadcast(places), (F.col("hash") == F.col("pair_hash")) & (F.col("a") == F.col("pa"))
                      & (F.col("b") == F.col("pb")), "left")
    hits = hits.select("id", "text_hash", "word", F.posexplode_outer("places").alias("nth", "p"))
    once = F.coalesce(F.col("nth"), F.lit(0)) == 0  # a word with several places counts once
    diagonals = hits.groupBy(
        "id", "text_hash", F.col("p.phrase").alias("phrase"), F.col("p.label").alias("label"),
        F.col("p.exact").alias("exact"), F.col("p.pairs").alias("pairs"),
        (F.col("word") - F.col("p.at")).alias("diagonal"),
    ).agg(
        F.count_if(once & F.col("word").isNotNull()).alias("words"),
        F.count_if(once & (F.coalesce("word", F.lit(0)) == 0)).alias("copies"),
        *(F.bit_or(F.when(F.floor(F.col("p.at") / 64) == k, bit)).alias(v) for k, v in enumerate(votes)),
        F.min("word").alias("first"), F.max("word").alias("last"))
    # Single common word pairs say nothing about a longer notice.
    diagonals = diagonals.withColumn("counts", F.col("exact") | (found(F.col) >= F.least("pairs", F.lit(2))))
    by_phrase = Window.partitionBy("id", "text_hash", "phrase", "counts").orderBy("diagonal")
    new = F.col("exact") | F.col("diagonal").isNull() | (
        F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(by_phrase) > GAP)
    copies = (
        diagonals.withColumn("new", new.cast("int"))
        .withColumn("copy", F.sum("new").over(by_phrase))
        .groupBy("id", "text_hash", "phrase", "counts", "copy")
        .agg(F.sum("words").alias("words"), F.sum("copies").alias("copies"),
             (found(F.bit_or) / F.first("pairs")).alias("share"),
             F.first("exact").alias("exact"), F.first("label").alias("label"), F.min("diagonal").alias("start"),
             (F.max("last") - F.min("first") + 1 <= F.first("pairs") * 1.3 + 2).alias("compact")))
    base = F.col("exact") & (F.col("share") == 1)
    notice = ~F.col("exact") & F.col("counts") & F.col("compact") & (F.col("share") >= COVERAGE)

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (
        copies.groupBy("id", "text_hash")
        .agg(F.sum("copies").alias("copies"), F.sum("words").alias("words"),
             F.count_if(base).alias("n_base"),
             F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
             F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
             joined(base).alias("base_labels"), joined(base | notice).alias("labels"),
             F.coalesce(F.max(F.when(base | notice, F.col("share"))), F.lit(0.0)).alias("score"))
        .select(F.col("id").alias(id_col), (F.col("words") / F.col("copies")).cast("bigint").alias("n_words"),
                "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
