"""Token files: each document's ids in a zstandard frame of its own, with one shared dictionary.

A store is a folder of two Parquet tables, so Spark commits, moves and prunes them:

- ``dictionary``: one row with the dictionary, its SHA-256, the tokenizer's end id and the id width.
- ``blocks``: in document order, blocks of some megabytes. A block is the dictionary's SHA-256, an index
  (document id, ids and end of frame for each document) and the frames. Reading one document needs the
  one block that covers its id, the index, and that document's frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.llm.encoding import encoder
from branchworks.llm.samples import hash_sample

HEAD = struct.Struct("<32sBI")  # dictionary hash, bytes per id, documents
NO_ID = -(2**63)  # stands for a null document id
BLOCKS = "part int, block int, first_id long, last_id long, tokens_before long, n_tokens long, payload binary"
DOCUMENTS = "part int, doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary for the samples; with too few to train on, their own bytes serve."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict((b"".join(samples) or bytes(8))[-size:])


def pack_block(doc_ids: list[int], counts: list[int], frames: list[bytes], digest: bytes, width: int) -> bytes:
    """One block: head, index and frames."""
    index = [np.array(doc_ids, "<i8"), np.array(counts, "<u4"), np.cumsum([len(f) for f in frames]).astype("<u8")]
    return b"".join([HEAD.pack(digest, width, len(frames)), *(a.tobytes() for a in index), *frames])


def unpack_block(block: bytes, dictionary: zstandard.ZstdCompressionDict, only: set[int] | None = None) -> Iterator[tuple]:
    """(document id, ids before it in the block, ids) of each document, or of those in ``only``."""
    digest, width, n = HEAD.unpack_from(block)
    if digest != hashlib.sha256(dictionary.as_bytes()).digest():
        raise ValueError("the block was written with another dictionary")
    at = HEAD.size
    doc_ids = np.frombuffer(block, "<i8", n, at)
    counts = np.frombuffer(block, "<u4", n, at + 8 * n)
    ends = [0, *np.frombuffer(block, "<u8", n, at + 12 * n).tolist()]
    starts = np.cumsum(counts, dtype=np.int64) - counts
    reader, frames = zstandard.ZstdDecompressor(dict_data=dictionary), at + 20 * n
    for doc_id, start, (a, b) in zip(doc_ids.tolist(), starts.tolist(), pairwise(ends), strict=True):
        if only is None or doc_id in only:
            yield doc_id, start, np.frombuffer(reader.decompress(block[frames + a : frames + b]), f"<u{width}")


def write_token_store(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int,
    sample_rows: int = 1000, dictionary_bytes: int = 65_536, block_tokens: int = 1_000_000,
) -> None:
    """Tokenize all documents and write them to ``folder`` (new) in ascending order of ``doc_id``.

    The dictionary is trained on about ``sample_rows`` documents, picked by a hash; every document is
    written. Null texts are the end id alone, documents with a null id come first, repeated rows are all
    written, and an empty table gives an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    words = encoder(tokenizer)
    width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def stored(text: str | None) -> bytes:
        ids = np.frombuffer(encoder(tokenizer).encode(text or ""), "<u4")
        return np.append(ids, end_id).astype(f"<u{width}").tobytes()

    sample = hash_sample(rows, "doc_id", sample_rows).collect()
    dictionary = train_dictionary([stored(r.text) for r in sample], dictionary_bytes)
    content = dictionary.as_bytes()
    digest = hashlib.sha256(content).digest()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
        doc_ids: list[int] = []
        counts: list[int] = []
        frames: list[bytes] = []
        block = before = held = 0

        def table() -> pd.DataFrame:
            payload = pack_block(doc_ids, counts, frames, digest, width)
            row = (part, block, doc_ids[0], doc_ids[-1], before, held, payload)
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = stored(text)
                doc_ids.append(int(doc_id))
                counts.append(len(ids) // width)
                frames.append(writer.compress(ids))
                held += counts[-1]
                if held >= block_tokens:
                    yield table()
                    before, block, held = before + held, block + 1, 0
                    doc_ids, counts, frames = [], [], []
        if frames:
            yield table()

    blocks = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    kept = spark.createDataFrame([(bytearray(content), digest.hex(), end_id, width)], "content binary, sha256 string, end_id long, width int")
    kept.write.parquet(f"{folder}/dictionary")


def read_token_store(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    With ``doc_ids``, only the blocks that may hold those are read, and only their frames unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    content = bytes(spark.read.parquet(f"{folder}/dictionary").first()["content"])
    # One row for each partition of the writing job.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens")).collect()
    before, offsets = 0, {}
    for part, n in sorted(map(tuple, totals)):
        offsets[part], before = before, before + n
    only = None if doc_ids is None else set(doc_ids)
    if only is not None:
        covers = [(F.col("first_id") <= d) & (F.col("last_id") >= d) for d in sorted(only)]
        blocks = blocks.where(reduce(or_, covers, F.lit(False)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionary = zstandard.ZstdCompressionDict(content)
        for batch in batches:
            for part, first, payload in zip(batch["part"], batch["tokens_before"], batch["payload"], strict=True):
                rows = [
                    (part, None if d == NO_ID else d, offsets[part] + first + s, len(ids), ids.astype("<u4").tobytes())
                    for d, s, ids in unpack_block(payload, dictionary, only)
                ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in DOCUMENTS.split(", ")]).astype({"doc_id": "Int64"})

    return blocks.select("part", "tokens_before", "payload").mapInPandas(read, DOCUMENTS).drop("part")
