"""SimHash near-duplicates by a segment-popcount embedding.

A document's 64-bit fingerprint is cut into 32 segments of two bits, and the number of set bits of each
segment is one coordinate. Two fingerprints that differ in at most ``max_bits`` bits lie within that
Manhattan distance of each other. With the coordinates dealt to ``max_bits + 3`` slabs, such a pair agrees
on all coordinates of some three slabs, so a grid with one layer for each choice of three slabs has both in
one cell. Within cells, the Manhattan distance and then the bits themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from branchworks.functions.components import connected_components
from branchworks.session import cut_lineage

LOW_BITS = 0x5555555555555555  # the lower bit of each segment
SEGMENTS = 32
TILE = 2000  # fingerprints of one cell that a task compares at once
_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, runs), ">u8")
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document row, from its whole text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([fingerprint(text, shingle) for text in rows["text"]], np.int64)
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "fingerprint": found})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(read, "doc_id long, fingerprint long")


def _cells(max_bits: int) -> Column:
    """The grid cells of a fingerprint: for each choice of three slabs, the set bits of their segments."""
    code = F.col("code")
    low, upper = F.lit(LOW_BITS), F.shiftrightunsigned(code, 1)
    # Two-bit counts, packed: one where the bits of a segment differ, two where both are set.
    twos = F.shiftleft(code.bitwiseAND(upper).bitwiseAND(low), 1)
    counts = code.bitwiseXOR(upper).bitwiseAND(low).bitwiseOR(twos)
    slabs = max_bits + 3
    masks = [0] * slabs
    for segment in range(SEGMENTS):
        masks[segment * slabs // SEGMENTS] |= 3 << 2 * segment
    cells = []
    for number, chosen in enumerate(combinations(masks, 3)):
        mask = int(np.uint64(sum(chosen)).astype(np.int64))
        cells.append(F.xxhash64(F.lit(number), counts.bitwiseAND(F.lit(mask))))
    return F.array(*cells)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits; the embedding's distance rules most out first."""
    low = np.uint64(LOW_BITS)
    one = np.uint64(1)
    apart = ((a & low) + (a >> one & low)) ^ ((b & low) + (b >> one & low))
    odd, two = apart & low, apart >> one & low
    near = np.bitwise_count(odd).astype(int) + 2 * np.bitwise_count(two & ~odd) <= max_bits
    near[near] = np.bitwise_count(a[near] ^ b[near]) <= max_bits
    return near


def _tree(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each end to the smallest one it is connected to, in place of all pairs."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_fingerprints(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``codes`` has the distinct fingerprints in column ``code``. A cell's members are compared in tiles of
    bounded size: a large cell is dealt to many tasks, and each gives back a spanning forest, not pairs.
    """
    placed = codes.select("code", F.explode(_cells(max_bits)).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("long")
    own = F.pmod(F.xxhash64("code", "cell"), tiles)
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    dealt = placed.join(shared, "cell").select("code", "cell", own.alias("own"), other.alias("other"))
    dealt = dealt.select("code", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, code = np.array([], np.int64), np.array([], np.uint64)
        for rows in _with_end(batches):
            last = rows is None
            if not last:
                tile = np.concatenate([tile, rows["tile"].to_numpy()])
                code = np.concatenate([code, rows["code"].to_numpy().view(np.uint64)])
            done = len(tile) if last else int(np.searchsorted(tile, tile[-1]))
            found, apart = [], 1
            while apart < done:
                same = np.flatnonzero(tile[apart:done] == tile[: done - apart])
                if not len(same):
                    break
                near = same[_close(code[same], code[same + apart], max_bits)]
                found.append((code[near], code[near + apart]))
                apart += 1
            if found:
                a, b = _tree(*(np.concatenate(side) for side in zip(*found, strict=True)))
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            tile, code = tile[done:], code[done:]

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches that have rows, then None if there were any."""
    some = False
    for rows in batches:
        if len(rows):
            some = True
            yield rows
    if some:
        yield None


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links lead to. Texts without words (null ones too) have fingerprint zero and are
    linked like others. A null id stays null and never names a group that has other ids. Repeated rows
    give repeated rows, and other columns are ignored.
    """
    prints = cut_lineage(fingerprints(documents, shingle))
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(codes.select("code"), max_bits))
    tied = codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
    tied = tied.withColumn("root", F.coalesce("root", "code"))
    groups = tied.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = tied.join(groups, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
