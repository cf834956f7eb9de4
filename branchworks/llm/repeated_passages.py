"""Substring deduplication by seed and extend: remove passages whose words stand earlier in the corpus.

Of the word 5-grams in each ``window``-word window, the one with the smallest hash is its anchor, so equal
windows have equal anchors wherever they stand. Documents are joined on anchors, and only around anchors
that occur twice is text looked at again: there each anchor is extended both ways to the stretch of all
windows that it anchors. Of equal stretches all but the first are repeats as a whole; where stretches
differ, their windows are compared one by one. What touches or overlaps is merged to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from branchworks.plans.output import write_and_reload
from branchworks.session import cut_lineage

GRAM = 5  # words of an anchor
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the rolling hash
NO_ID = -(2**63)  # stands for a null document id
DOCUMENT = ["doc_id", "version"]  # what tells documents apart: texts under one id are versions


def _joined(left: np.ndarray, n_left: int, right: np.ndarray, n_right: int) -> np.ndarray:
    """Hashes of runs of ``n_left + n_right`` words from those of their parts."""
    size = max(0, len(left) - n_right)
    return left[:size] * BASE**np.uint64(n_right) + right[n_left : n_left + size]


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words."""
    if n == 1:
        return words
    half = n // 2
    left = _run_hashes(words, half)
    return _joined(left, half, left if n == 2 * half else _run_hashes(words, n - half), n - half)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * BASE
    return hashes ^ hashes >> np.uint64(29)


def anchored(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows) of each stretch of windows with one anchor, and all window hashes."""
    words = (text or b"").split()
    if len(words) < window:
        none = np.array([], np.uint64)
        return none, none.astype(int), none.astype(int), none
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    grams = _mixed(_run_hashes(hashes, GRAM))
    span = window - GRAM + 1
    lowest = np.arange(len(grams) - span + 1) + sliding_window_view(grams, span).argmin(1)
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    return grams[lowest[starts]], starts, np.diff(starts, append=len(lowest)), _mixed(_run_hashes(hashes, window))


def _stretches(documents: DataFrame, window: int) -> DataFrame:
    """All stretches of all documents: their anchor, a hash of all their words, and where they stand."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [anchored(text, window) for text in rows["text"]]
            # A stretch has at most as many windows as a window has words: its ends tell all its words.
            ends = [_mixed(w[s] * BASE + w[s + n - 1] + n.astype(np.uint64)) for _, s, n, w in found]
            yield pd.DataFrame({
                "anchor": np.concatenate([a for a, _, _, _ in found]).view(np.int64),
                "stretch": np.concatenate(ends).view(np.int64),
                **{c: np.repeat(rows[c].to_numpy(), [len(e) for e in ends]) for c in DOCUMENT},
                "start": np.concatenate([s for _, s, _, _ in found]), "n": np.concatenate([n for _, _, n, _ in found]),
            })

    return documents.mapInPandas(read, "anchor long, stretch long, doc_id long, version long, start int, n int")


def _windows(documents: DataFrame, window: int) -> DataFrame:
    """The windows of the stretches that column ``places`` lists, by hash and place."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            hashes, starts = [], []
            for text, places in zip(rows["packed"], rows["places"], strict=True):
                own = anchored(_unpacked(text), window)[3]
                at = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in places])
                starts.append(at[at < len(own)])
                hashes.append(own[starts[-1]])
            ids = {c: np.repeat(rows[c].to_numpy(), [len(s) for s in starts]) for c in DOCUMENT}
            yield pd.DataFrame({"window": np.concatenate(hashes).view(np.int64), **ids, "start": np.concatenate(starts)})

    return documents.mapInPandas(read, "window long, doc_id long, version long, start int")


def _packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``packed``, the compressed text: half the size when whole texts must be shuffled."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor(level=1)
        for rows in batches:
            yield pd.DataFrame({**{c: rows[c] for c in DOCUMENT}, "packed": [writer.compress(text or b"") for text in rows["text"]]})

    return documents.mapInPandas(pack, "doc_id long, version long, packed binary")


def _unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``version`` and ``spans``: stretches of windows (``start``, ``n``) that also stand earlier.

    ``documents`` has columns ``doc_id``, ``version`` (not null) and ``text`` (bytes); documents without repeats are left out.
    Every step is a partial aggregate or a join, so a passage that very many documents share is split.
    """
    place = F.struct(*DOCUMENT, "start")
    every = _stretches(documents, window)
    twice = every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    again = write_and_reload(documents.sparkSession, every.join(twice, "anchor"), "repeated-stretches")

    first = again.groupBy("anchor", "stretch").agg(F.min(F.struct(*DOCUMENT, "start", "n")).alias("first"))
    first = cut_lineage(first)
    copies = again.join(first, ["anchor", "stretch"]).where(place != F.struct(*(F.col(f"first.{c}") for c in [*DOCUMENT, "start"])))

    mixed = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = first.join(mixed, "anchor").select("first.*").groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n")).alias("places"))
    each = write_and_reload(documents.sparkSession, _windows(_packed(documents).join(places, DOCUMENT), window), "compared-windows")
    earliest = each.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    late = each.join(earliest, "window").where(place != F.col("first"))

    spans = copies.select(*DOCUMENT, "start", "n").unionByName(late.select(*DOCUMENT, "start", F.lit(1).alias("n")))
    return spans.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def _versions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``text`` as bytes: the version is the text's hash, or a stored row number without an id."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    others = texts.where("doc_id is null").select(F.lit(NO_ID).alias("doc_id"), F.monotonically_increasing_id().alias("version"), "text")
    return known.unionByName(write_and_reload(documents.sparkSession, others, "texts-without-id"))


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``repeats`` (maximal, in words) and ``kept_text``.

    A word goes if it lies in ``window`` consecutive words that also start earlier: in a document with a
    smaller id, or before in the same one. ``kept_text`` has the other words, joined by one space. Windows are
    judged on the texts as given. Null texts have no words; rows with a null id come first, each as a
    document of its own; rows that repeat an id and its text are one document and keep and lose the same words,
    while different texts under one id are different documents. Other columns are ignored.
    """
    texts = _versions(documents)
    rows = _packed(texts).join(repeated_spans(texts, window), DOCUMENT, "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["packed"], batch["spans"], strict=True):
                words = _unpacked(text).split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans if spans is not None else ():
                    edges[min(span["start"], len(words))] += 1
                    edges[min(span["start"] + span["n"] + window - 1, len(words))] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]) if turns else b" ".join(words)
                repeats = [{"start": a, "end": b} for a, b in turns]
                out.append((None if doc_id == NO_ID else doc_id, len(words), repeats, kept.decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "repeats", "kept_text"]).astype({"doc_id": "Int64"})

    return rows.mapInPandas(remove, "doc_id long, n_words long, repeats array<struct<start: bigint, end: bigint>>, kept_text string")


def repeated_passage_report(documents: DataFrame, window: int = 20) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the kept text."""
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeated_passages(documents, window).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )
