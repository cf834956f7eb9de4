"""Benchmark decontamination: find passages of benchmark items in documents with Wu-Manber search.

Texts are compared by words. A window is ``window`` consecutive words of an item (or the whole of a
shorter item). The search looks at the last two words of the position it stands at: a shift table
says how far the next possible match is, so most words are never looked at; where the shift is zero,
the bucket of that word pair holds the windows to compare directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case, without punctuation; none for null."""
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Finds every occurrence of many word windows in a word list."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = 13):
        """``items``: pairs of an item id and the item's words."""
        windows: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                windows[size][tuple(words[i : i + size])].add(item)
        self.single = {words[0]: found for words, found in windows.pop(1, {}).items()}
        self.tables = []
        for size, found in sorted(windows.items()):
            shift: dict[tuple, int] = {}
            buckets: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)
            for words, ids in found.items():
                for i in range(1, size):
                    pair = words[i - 1 : i + 1]
                    shift[pair] = min(shift.get(pair, size - 1), size - 1 - i)
                buckets[words[-2:]][words] = ids
            self.tables.append((size, shift, dict(buckets)))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Each occurrence as (first word, one past the last word, ids of its items)."""
        if self.single and not self.single.keys().isdisjoint(words):
            yield from ((i, i + 1, self.single[w]) for i, w in enumerate(words) if w in self.single)
        for size, shift, buckets in self.tables:
            at, end = size - 1, len(words)
            while at < end:
                pair = (words[at - 1], words[at])
                step = shift.get(pair, size - 1)
                if not step:
                    start = at - size + 1
                    items = buckets[pair].get(tuple(words[start : at + 1]))
                    if items:
                        yield start, at + 1, items
                at += step or 1


def _spans(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, merged spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _benchmark_parts(benchmark: DataFrame, part_chars: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items in parts of about ``part_chars`` characters, one after the other."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    items = items.where("id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = int(total) // part_chars + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect() if total else []
        yield [(r.id, plain_words(bytes(r.text))) for r in rows]


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, part_chars: int = 20_000_000
) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``hits`` (merged spans of words) and ``items`` (ids found).

    Every window of every benchmark item is searched in every whole text. The benchmark is sent to the
    tasks in parts of bounded size, each searched in turn on the same rows, so documents are never
    shuffled. Null texts have no words, null items are skipped, repeated rows are searched alike, and
    columns besides ``doc_id`` and ``text`` are ignored. An empty benchmark finds nothing.
    """
    out = documents.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = out.schema
    for items in _benchmark_parts(benchmark, part_chars):

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            windows = WindowSearch(items, window)
            for rows in batches:
                counts, hits, names = [], [], []
                for text, old, known in zip(rows["text"], rows["hits"], rows["items"], strict=True):
                    words = plain_words(text)
                    found = list(windows.find(words))
                    spans = [(s, e) for s, e, _ in found] + [(h["start"], h["end"]) for h in old]
                    counts.append(len(words))
                    hits.append([{"start": s, "end": e} for s, e in _spans(spans)])
                    names.append(sorted(set(known).union(*(ids for _, _, ids in found))))
                yield rows.assign(n_words=counts, hits=hits, items=names)

        out = out.mapInPandas(search, schema)
    return out.drop("text")


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """True if at least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words(hits: Column) -> Column:
    """Number of words in merged spans."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found and the verdict."""
    found = benchmark_overlap(documents, benchmark).withColumn("n_hit", hit_words(F.col("hits")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )
