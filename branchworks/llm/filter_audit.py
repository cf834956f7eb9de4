"""What each text filter removes in every possible order of the filters.

A document's failures decide which subsets of the filters it would survive: its truth table, one bit for each
of up to 32 subsets, in one word. Counting every bit over all words of a part gives the survivors of every
subset, and these give what any filter removes at any step of any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchworks.session import cut_lineage

MIN_WORDS = 100
MIN_DISTINCT = 80  # per cent of the words
MAX_CAPITALS = 10  # per cent of the characters
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
FILTERS = "ABCDE"  # short, repetitive, capitals, marks, copy
COPY = 1 << FILTERS.index("E")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: str) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``."""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space only
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS * len(text)) << 2
        | (len(raw.translate(None, MARKS)) < len(raw)) << 3
    )


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``fails`` (bits in the order of ``FILTERS``), ``good`` and ``toxic`` of each document row.

    The part is the language, empty if null. Null texts are empty texts. A document is a copy if a smaller id
    has the same text; rows without an id are no copies and have none. Of several labels of one id, any that
    says good or toxic counts.
    """

    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = rows.pop("text").fillna("")
            rows["fails"] = texts.map(text_failures).astype("int32")
            rows["digest"] = texts.map(lambda text: hashlib.blake2b(text.encode(), digest_size=16).digest())
            yield rows

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    facts = cut_lineage(rows.mapInPandas(examine, "doc_id long, part string, fails int, digest binary"))
    # Joined by digest and id together, so that a text with many copies is spread over all tasks.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return facts.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.col("fails").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("fails"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """For each bit place, how many of the 32-bit ``words`` have it set.

    Carry-save adders turn three words of one weight into one of that weight and one of twice the weight,
    for all places at once, until at most two words of each weight are left.
    """
    places = np.arange(32, dtype=np.uint32)
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> places) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(failures: DataFrame, filters: int) -> DataFrame:
    """Per ``part`` and ``subset`` of the filters: documents that pass all of it, and the good and toxic ones."""
    subsets = range(1 << filters)
    survives = np.array([sum(1 << s for s in subsets if not s & fails) for fails in subsets], np.uint32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part, own in rows.groupby("part"):
                words = survives[own["fails"].to_numpy()]
                found = {"part": part, "subset": subsets, "passed": positional_popcounts(words)[: len(subsets)]}
                for label in ("good", "toxic"):
                    found[label] = positional_popcounts(words[own[label].to_numpy(bool)])[: len(subsets)]
                yield pd.DataFrame(found)

    counts = failures.mapInPandas(count, "part string, subset int, passed long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("passed", "good", "toxic")))


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``failures`` is laid out as by ``failed_filters``; bit *i* of ``fails`` belongs to character *i* of
    ``filters``, of which there are at most five. Per part, order and step: documents ``kept`` after the step
    and ``removed`` by it, ``redundant`` ones that its filter would remove but earlier ones did, those that fail
    it only (``unique_fails``), good and toxic ones removed, and what its filter removes in all orders together
    (``shapley``). An empty table gives no rows.
    """
    everything = (1 << len(filters)) - 1
    orders = list(permutations(range(len(filters))))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part, found in zip(rows["part"], rows["subsets"], strict=True):
                passed, good, toxic = ({s["subset"]: s[c] for s in found} for c in ("passed", "good", "toxic"))
                out, total = [], dict.fromkeys(range(len(filters)), 0)
                for order in orders:
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        removed = passed[before] - passed[after]
                        total[i] += removed
                        out.append((
                            part, "".join(filters[k] for k in order), step, passed[after], removed,
                            passed[0] - passed[1 << i] - removed, passed[everything & ~(1 << i)] - passed[everything],
                            good[before] - good[after], toxic[before] - toxic[after], i,
                        ))
                        before = after
                table = pd.DataFrame(out, columns=["part", "filter_order", "step", *COUNTS])
                table["shapley"] = table["shapley"].map(total)
                yield table

    parts = subset_survivors(failures, len(filters)).groupBy("part").agg(
        F.collect_list(F.struct("subset", "passed", "good", "toxic")).alias("subsets")
    )
    return parts.mapInPandas(steps, AUDIT)
