"""Which tokens of two tokenizers stand for the same bytes, and which partners each token usually has.

The tokens of both tokenizers are intervals of a text's bytes. Sorted by start, they fall into groups wherever
a start reaches the furthest end so far: no token lies across such a place. All tokens of one tokenizer in a
group are linked with all of the other in it.

Documents are aligned in blocks of some megabytes. A block keeps its distinct links once, with the number of
its documents that hold each, and its documents refer to them. So the counts over the whole corpus are summed
and looked up per block, not per document, and every text is tokenized once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchworks.plans.output import write_and_reload

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{100000}")  # more white space than the fast encoder can split
BLOCK = 8_000_000  # characters of a block; an eighth of them are aligned at once
A_ID = 1 << 32  # a link is the id of one tokenizer times this, plus the other's id
FACTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = (
    "block long, doc_ids array<long>, facts array<long>, digests array<string>, "
    "links array<long>, held array<int>, uses binary"
)
REPORT = "doc_id long, " + ", ".join(f"{c} long" for c in FACTS) + ", n_best long, count_sum long, groups_sha256 string"


class BytePieces:
    """A byte-level BPE tokenizer file: ids of a text, and the bytes of each id. Control tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        control = {token["content"] for token in content["added_tokens"]}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        # Byte-level vocabularies write bytes without a glyph as code points from 256 on.
        glyphs = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = content["model"]["vocab"]
        ranks = {bytes(glyphs[c] for c in name): i for name, i in vocabulary.items() if name not in control}
        self.content = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in ranks.items():
            self.content[i] = piece
        self.fast = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_GAP.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int64)
        return np.array(self.fast.encode_ordinary(text), np.int64)


class SpacePieces:
    """A sentencepiece model that puts a space before each text: ids of a text, and the bytes of each id."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.content = []
        for i in range(self.model.vocab_size()):
            name = self.model.id_to_piece(i)
            self.content.append(bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode())

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


class Aligner:
    """Aligns the tokens of a byte-level and a space-marking tokenizer on the bytes of a space and each text."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = BytePieces(a_path), SpacePieces(b_path)
        self.lengths = [np.array([len(piece) for piece in t.content], np.int64) for t in (self.a, self.b)]
        names = [str(i).encode() for i in range(max(map(len, self.lengths)))]
        self.width = len(names)
        # Each id with the mark that may follow it: none, same side, other side, next group.
        self.names = [name + mark for mark in (b"", b",", b"|", b";") for name in names]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both; none if the text is empty or a tokenizer does not keep its bytes."""
        a, b = self.a.encode(f" {text}"), self.b.encode(text)
        whole = f" {text}".encode()
        # Tokens of a byte-level vocabulary always add up to the text.
        if text and b"".join(map(self.b.content.__getitem__, b.tolist())) == whole:
            return a, b
        return a[:0], b[:0]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts (``FACTS``) and group digest of each text; and its links: text, link, times it occurs."""
        ids = [self.encode(text) for text in texts]
        sides = [np.concatenate([own[side] for own in ids] or [np.empty(0, np.int64)]) for side in (0, 1)]
        counts = [np.array([len(own[side]) for own in ids], np.int64) for side in (0, 1)]
        texts_of = [np.repeat(np.arange(len(ids)), n) for n in counts]
        lengths = [table[own] for table, own in zip(self.lengths, sides, strict=True)]
        # One text follows another, and both sides of it have equally many bytes, so no group reaches into the next.
        groups = coalesce(*lengths)
        n_groups = int(groups[0][-1]) + 1 if len(sides[0]) else 0
        in_group = [np.bincount(own, minlength=n_groups) for own in groups]
        group_text = np.empty(n_groups, np.int64)
        group_text[groups[0]] = texts_of[0]
        facts = np.stack([
            *counts, np.bincount(group_text, minlength=len(ids)),
            np.bincount(group_text, in_group[0] * in_group[1], len(ids)).astype(np.int64),
        ], axis=1)
        digests = self.digests(sides, groups, in_group, [a + b for a, b in zip(*counts, strict=True)])

        # Equal ids in one group are counted before they are paired, so a long run of one sign stays small.
        (group_a, id_a, times_a), (group_b, id_b, times_b) = (distinct(g, i, self.width) for g, i in zip(groups, sides, strict=True))
        partners = np.bincount(group_b, minlength=n_groups)
        first = np.cumsum(partners) - partners
        repeat = partners[group_a]
        left = np.repeat(np.arange(len(id_a)), repeat)
        right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first[group_a[left]]
        link = id_a[left] * A_ID + id_b[right]
        return facts, digests, group_text[group_a[left]], link, times_a[left] * times_b[right]

    def digests(self, sides: list, groups: list, in_group: list, tokens: list[int]) -> list[str]:
        """SHA-256 of each text's groups, ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        before = [np.cumsum(n) - n for n in in_group]
        flat = np.empty(len(sides[0]) + len(sides[1]), np.int64)
        at = [np.arange(len(sides[0])) + before[1][groups[0]], np.arange(len(sides[1])) + before[0][groups[1]] + in_group[0][groups[1]]]
        for own, places, group, mark in zip(sides, at, groups, (2, 3), strict=True):
            last = np.append(group[1:] != group[:-1], True) if len(group) else np.empty(0, bool)
            flat[places] = own + self.width * np.where(last, mark, 1)
        out, start = [], 0
        for n in tokens:
            names = flat[start : start + n].tolist()
            if names:
                names[-1] %= self.width
            out.append(hashlib.sha256(b"".join(map(self.names.__getitem__, names))).hexdigest() if n else "")
            start += n
        return out


def coalesce(*lengths: np.ndarray) -> list[np.ndarray]:
    """The group of every interval on each side; a side's intervals lie end to end, with these lengths."""
    ends = np.concatenate([np.cumsum(own) for own in lengths])
    starts = ends - np.concatenate(lengths)
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])) if len(ends) else 0
    return np.split(groups, np.cumsum([len(own) for own in lengths])[:-1])


def distinct(major: np.ndarray, minor: np.ndarray, width: int, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The distinct pairs (``minor`` below ``width``), ascending, and how often each occurs, or the sum of its ``times``."""
    pairs = major * width + minor
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(pairs))) if times is None else np.add.reduceat(times[order], first) if len(first) else times
    return pairs[first] // width, pairs[first] % width, times


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def squeeze(columns: np.ndarray) -> bytes:
    """Rows of integers as the differences of neighbours, sorted by byte so that the empty ones compress away."""
    steps = np.diff(columns, prepend=0, axis=1).astype("<i8")
    return zstandard.compress(steps.view("u1").reshape(*steps.shape, 8).transpose(0, 2, 1).tobytes(), 1)


def unsqueeze(content: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), "u1").reshape(rows, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0].cumsum(axis=1)


def aligned_blocks(documents: DataFrame, a_path: str, b_path: str, size: int = BLOCK) -> DataFrame:
    """One row per block of documents: its documents' facts, its distinct links and which document uses which."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = aligner(a_path, b_path).align
        number = TaskContext.get().partitionId() << 33
        doc_ids: list[int | None] = []
        texts: list[str] = []
        found: list[tuple] = []
        waiting = held = aligned = 0

        def slice_done() -> None:
            nonlocal texts, waiting, aligned
            facts, digests, text, link, times = align(texts)
            found.append((facts, digests, text + aligned, link, times))
            aligned += len(texts)
            texts, waiting = [], 0

        def block() -> pd.DataFrame:
            facts, digests, text, link, times = zip(*found, strict=True)
            links, index = np.unique(np.concatenate(link), return_inverse=True)
            text, index, times = distinct(np.concatenate(text), index, max(1, len(links)), np.concatenate(times))
            row = (number, doc_ids, np.concatenate(facts).ravel(), sum(digests, []), links,
                   np.bincount(index, minlength=len(links)).astype(np.int32), squeeze(np.stack([text, index, times])))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text or "")
                waiting += len(texts[-1])
                held += len(texts[-1])
                if waiting >= size // 8 or len(texts) >= size // 800:
                    slice_done()
                if held >= size or len(doc_ids) >= size // 100:
                    if texts:
                        slice_done()
                    yield block()
                    number, doc_ids, found, held, aligned = number + 1, [], [], 0, 0
        if texts:
            slice_done()
        if found:
            yield block()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(blocks, BLOCKS)


def link_counts(blocks: DataFrame) -> DataFrame:
    """Per ``link`` the ``documents`` that hold it, and whether no other partner of its first id is in more (``best``)."""
    held = blocks.select(F.explode(F.arrays_zip("links", "held")).alias("use")).select("use.*")
    counts = held.groupBy(F.col("links").alias("link")).agg(F.sum("held").alias("documents"))
    # One first id has at most as many partners as the other vocabulary has ids.
    own = Window.partitionBy(F.floor(F.col("link") / A_ID))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(own))


def align_tokens(documents: DataFrame, a_path: str, b_path: str, block: int = BLOCK) -> DataFrame:
    """How the tokens of each text by a byte-level tokenizer file (A) match those by a sentencepiece model (B).

    Per document row: ``doc_id``, tokens of both (``n_a``, ``n_b``), groups of tokens that cover the same bytes,
    links (pairs of an A and a B token in one group), links with the partner that their A id has in most
    documents (``n_best``, ties included), the documents that hold each link's pair of ids, summed over the links
    (``count_sum``), and the SHA-256 of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or not kept byte for byte by B have zeros and an empty digest. Repeated rows and
    rows without an id each count as a document; an empty table gives no rows. Other columns are ignored.
    ``block`` is the size of a block in characters and bounds the memory of a task, together with the longest text.
    """
    blocks = write_and_reload(documents.sparkSession, aligned_blocks(documents, a_path, b_path, block), "aligned-blocks")
    uses = blocks.select("block", F.explode("links").alias("link"))
    known = uses.join(link_counts(blocks), "link").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("link", "documents", "best"))).alias("known")
    )
    known = known.select("block", F.col("known.documents").alias("documents"), F.col("known.best").alias("best"))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                out = pd.DataFrame(np.reshape(row.facts, (-1, len(FACTS))), columns=FACTS)
                out.insert(0, "doc_id", pd.array(row.doc_ids, "Int64"))
                sums = np.zeros((2, len(out)), np.int64)
                if row.documents is not None:
                    text, index, times = unsqueeze(row.uses, 3)
                    np.add.at(sums[0], text, times * np.asarray(row.best, np.int64)[index])
                    np.add.at(sums[1], text, times * np.asarray(row.documents, np.int64)[index])
                out["n_best"], out["count_sum"] = sums
                out["groups_sha256"] = row.digests
                yield out

    columns = ["doc_ids", "facts", "digests", "uses", "documents", "best"]
    return blocks.join(known, "block", "left").select(*columns).mapInPandas(report, REPORT)
