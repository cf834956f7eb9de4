"""Packing documents into training sequences by order-preserving dynamic programming.

The tokens of consecutive documents form one stream. It is cut into sequences of at most ``window``
tokens so that padding plus the penalties of the cuts is smallest: a cut between documents is free, one
between sentences costs a little, and one inside a sentence, offered only where sentences are very long,
costs most. The best earlier cut for each position comes from a monotone queue over the last ``window``
tokens, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchworks.llm.encoding import encoder

SENTENCE_CUT = 4.0
HARD_CUT = 64.0
SEQUENCE_COST = 16.0
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each token id, whether a sentence or line ends with it."""
    names = encoder(path).tokenizer.get_vocab(with_added_tokens=True)
    out = np.zeros(max(names.values()) + 1, bool)
    # Byte-level vocabularies write a line feed as code point 266.
    out[[i for name, i in names.items() if name.endswith((".", "!", "?")) or chr(266) in name]] = True
    return out


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indices of the cheapest cuts among ``places``, from the first place to the last.

    ``places`` ascend by steps of at most ``window``. A sequence is padded to ``window`` unless its
    length is a power of two.
    """
    n = len(places)
    exact: dict[int, list[int]] = {}
    size = window
    while size >= 64:
        if size & (size - 1) == 0:
            before = np.searchsorted(places, places - size)
            for j in np.flatnonzero(places[before] == places - size).tolist():
                exact.setdefault(j, []).append(int(before[j]))
        size = 1 << (size - 1).bit_length() - 1
    at, extra = places.tolist(), penalties.tolist()
    cost, back = [0.0] * n, [0] * n
    queue = deque([0])  # cost + place ascends from left to right
    keys = [float(at[0])] + [0.0] * (n - 1)
    for j in range(1, n):
        here = at[j]
        while at[queue[0]] < here - window:
            queue.popleft()
        i = queue[0]
        best = keys[i] + window - here
        for k in exact.get(j, ()):
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + extra[j] + SEQUENCE_COST, i
        keys[j] = key = cost[j] + here
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    out = [n - 1]
    while out[-1]:
        out.append(back[out[-1]])
    return out[::-1]


class Packer:
    """Packs a stream of documents; memory is bounded by ``hold`` tokens and one document."""

    def __init__(self, ends: np.ndarray, window: int, hold: int, first_sequence: int):
        self.ends, self.window, self.hold, self.sequence = ends, window, hold, first_sequence
        self.parts: list[tuple] = []  # (doc_id, tokens before this part, its ids, tokens of the document)
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.parts.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)
        if self.held >= self.hold:
            yield from self.flush(last=False)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Sequences of what is held; unless ``last``, the final one waits for more documents."""
        if not self.parts:
            return
        ids = np.concatenate([p[2] for p in self.parts])
        edges = np.cumsum([0] + [len(p[2]) for p in self.parts])
        penalties = np.full(len(ids) + 1, np.inf)
        penalties[1:][self.ends[ids]] = SENTENCE_CUT
        penalties[edges] = 0.0
        places = np.flatnonzero(penalties < np.inf)
        gaps, step = np.diff(places), max(1, self.window // 8)
        hard = [np.arange(places[g] + step, places[g + 1], step) for g in np.flatnonzero(gaps > step)]
        if hard:
            hard = np.concatenate(hard)
            penalties[hard] = HARD_CUT
            places = np.union1d(places, hard)
        cuts = places[choose_cuts(places, penalties[places], self.window)].tolist()
        if not last and len(cuts) > 2:
            cuts.pop()
        part = 0
        for start, end in zip(cuts, cuts[1:], strict=False):
            at = start
            while at < end:
                while edges[part + 1] <= at:
                    part += 1
                doc_id, before, _, tokens = self.parts[part]
                to = min(end, int(edges[part + 1]))
                yield doc_id, before + at - int(edges[part]), to - at, ids[at:to].tobytes(), tokens, self.sequence, at - start
                at = to
            self.sequence += 1
        rest = []
        for (doc_id, before, own, tokens), edge in zip(self.parts, edges[:-1].tolist(), strict=True):
            if edge + len(own) > cuts[-1]:
                skip = max(0, cuts[-1] - edge)
                rest.append((doc_id, before + skip, own[skip:], tokens))
        self.parts, self.held = rest, sum(len(p[2]) for p in rest)


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, window: int = 2048, hold: int = 2_000_000
) -> DataFrame:
    """The pieces of all documents in their sequences, with each piece's ids.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` follows each document. Per piece: its
    document, where it starts there, its length and ids (little-endian unsigned 32-bit), the document's
    tokens, its sequence and where it starts in that. Documents keep the order in which Spark reads them,
    each partition is packed by its own task and nothing is shuffled; at most one sequence per partition
    is short of documents. Null and empty texts are the end id alone, repeated rows are packed each,
    a long text runs on over several sequences, and other columns are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, ends = encoder(tokenizer), sentence_ends(tokenizer)
        packer = Packer(ends, window, hold, TaskContext.get().partitionId() << 40)
        last = np.array([end_id], "<u4")

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = np.concatenate([np.frombuffer(words.encode(text or ""), "<u4"), last])
                if found := list(packer.add(None if pd.isna(doc_id) else int(doc_id), ids)):
                    yield table(found)
        if found := list(packer.flush(last=True)):
            yield table(found)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, SCHEMA)


def packed_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their ids."""
    pieces = pack_documents(documents, tokenizer, end_id, window)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
