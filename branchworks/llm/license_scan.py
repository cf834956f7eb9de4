"""License scans in Spark expressions only: phrases by position, templates by exact set-similarity join.

A text block matches a template if it contains at least ``threshold`` of the template's distinct words. Blocks
are the lines and, as notices are often wrapped, overlapping runs of words across line breaks. Words are ordered from the rarest in the corpus to the most frequent. To reach the threshold, a block
must share one of the template's first few words in that order (prefix filter), have enough words at all
(length filter), and have enough words left after the shared one (positional filter). Only blocks that pass
are compared word by word, so every match is found and few other blocks are looked at.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchworks.session import cut_lineage

# Phrase to find word by word, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Openings of common license notices.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Words without which a notice is another license's, as most of its words are the same.
TELLING = {"apache-2.0": "apache", "cc-by-nc": "nc", "gpl": "gnu", "mpl-2.0": "mozilla"}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _blocks(text: Column) -> Column:
    """The words of each line, in lower case."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n")
    return F.transform(lines, lambda line: F.array_remove(F.split(line, SEPARATORS), ""))


def _across_lines(words: Column, longest: int) -> Column:
    """Runs of words, so that any ``2 * longest`` words in a row lie in one of them."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest))
    return F.transform(starts, lambda start: F.slice(words, start, 3 * longest))


def _words(text: str) -> list[str]:
    return list(dict.fromkeys(w for w in re.split(SEPARATORS, text.lower()) if w))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other."""
    wanted = phrase.split()

    def stands(i: Column) -> Column:
        hit = F.get(words, i) == wanted[0]
        for k, word in enumerate(wanted[1:], 1):
            hit = hit & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return hit

    none = F.array().cast("array<int>")
    some = F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands)
    return F.when(F.array_contains(words, max(wanted, key=len)) & F.array_contains(words, wanted[0]), some).otherwise(none)


def word_order(documents: DataFrame, words: list[str]) -> list[str]:
    """``words`` from the rarest to the most frequent, by the number of text blocks of the corpus with them."""
    found = F.flatten(F.transform(_blocks(F.col("text")), lambda b: F.array_intersect(b, _literals(words))))
    counts = documents.select(F.explode(found).alias("word")).groupBy("word").count().collect()  # at most len(words) rows
    known = {r["word"]: r["count"] for r in counts}
    return sorted(words, key=lambda w: (known.get(w, 0), w))


def _prefix_table(
    documents: DataFrame, order: list[str], templates: dict[str, str], telling: dict[str, str], threshold: float
) -> DataFrame:
    """Each template under each of its prefix words."""
    rows = []
    for label, text in templates.items():
        words = sorted(_words(text), key=order.index)
        need = math.ceil(threshold * len(words))
        rows += [(words[i], label, i + 1, need, words, _words(telling.get(label, ""))) for i in range(len(words) - need + 1)]
    return documents.sparkSession.createDataFrame(rows, "word string, label string, place int, need int, words array<string>, telling array<string>")


def license_labels(
    documents: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.8,
    telling: dict[str, str] = TELLING,
) -> DataFrame:
    """Per document row: words, phrase places, labels and a score.

    ``n_base``, ``first_word`` and ``last_word`` tell how many phrases stand in the text and where the first
    and last start; ``labels`` adds those of the templates found; ``score`` is 1 with a phrase, else the best
    containment of a matched template, else 0. A template also needs its ``telling`` words. Null texts are empty, repeated rows are each labelled, and
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    order = word_order(texts, sorted({w for t in templates.values() for w in _words(t)}))
    index = _prefix_table(documents, order, templates, telling, threshold)
    prefixes = _literals(sorted({r["word"] for r in index.select("word").collect()}))

    longest = max((len(re.split(SEPARATORS, t)) for t in templates.values()), default=1)
    rows = texts.select("doc_id", _blocks(F.col("text")).alias("blocks"))
    rows = rows.select("doc_id", F.flatten("blocks").alias("words"), F.filter("blocks", lambda b: F.arrays_overlap(b, prefixes)).alias("blocks"))
    # A run has a prefix word only if one of the lines has.
    runs = F.filter(_across_lines(F.col("words"), longest), lambda b: F.arrays_overlap(b, prefixes))
    rows = rows.withColumn("blocks", F.when(F.size("blocks") > 0, F.concat("blocks", runs)).otherwise(F.col("blocks")))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), "blocks", *(_places(F.col("words"), p).alias(f"phrase{i}") for i, p in enumerate(phrases)))
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))

    blocks = rows.select("row", F.explode("blocks").alias("block"))
    known = blocks.select("row", F.array_intersect(_literals(order), "block").alias("known"))
    shared = known.select("row", "known", F.explode(F.array_intersect("known", prefixes)).alias("word"))
    rest = 1 + F.least(F.size("words") - F.col("place"), F.size("known") - F.array_position("known", F.col("word")))
    close = shared.join(F.broadcast(index), "word").where((F.size("known") >= F.col("need")) & (rest >= F.col("need")))
    overlap = F.size(F.array_intersect("known", "words"))
    told = F.size(F.array_except("telling", "known")) == 0
    matched = close.where((overlap >= F.col("need")) & told).groupBy("row").agg(
        F.collect_set("label").alias("matched"), F.max(overlap / F.size("words")).alias("containment")
    )

    names = [f"phrase{i}" for i in range(len(phrases))]
    places = F.concat(*names)
    found = F.concat(*(F.when(F.size(n) > 0, F.array(F.lit(label))).otherwise(F.array().cast("array<string>")) for n, label in zip(names, phrases.values(), strict=True)))
    base = F.array_sort(F.array_distinct(found))
    out = rows.drop("blocks").join(matched, "row", "left")
    return out.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("matched", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
