"""Tokens, packing and token files against the tokenizer itself."""

import random
import zlib

import numpy as np
import pytest

from branchworks.llm import packing, token_store
from branchworks.llm.encoding import TextEncoder, tokenizer_path

ODD = ["", " ", "a  b", " a", "a ", "\n a \n\n b", "it's we'll 's", "<|endoftext|> x", "é É ß İ Σας ΟΔΟΣ", "x\x1c y", "1234 5.5,", "tab\t x"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    encoder, rnd = TextEncoder(tokenizer_path(name), limit=500), random.Random(1)
    signs = " aB.,\n\té'1s#Σ　<"
    texts = ODD + ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 30))) for _ in range(3000)]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def _texts(spark):
    rows = [(i, f"Word {i} is here. " * (i * 7 % 90)) for i in range(60)]
    rows += [(60, None), (61, ""), (None, "No id."), (5, "Word again."), (5, "Word again."), (62, "endless" * 9000)]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length long"), rows


@pytest.mark.parametrize("hold", [3000, 2_000_000])
def test_packing_covers_every_token_once(spark, hold):
    documents, rows = _texts(spark)
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(documents.coalesce(1), path, end_id=1, window=256, hold=hold).collect()
    encoder = TextEncoder(path)
    stream = b"".join(encoder.encode(t or "") + np.uint32(1).tobytes() for _, t in rows)
    assert b"".join(bytes(p.ids) for p in pieces) == stream
    used = {}
    for p in pieces:
        assert p.offset == used.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length > 0
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 256
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in used.values())
    assert padding < 0.05 * len(stream) / 4
    for doc_id in range(6, 60):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}


def test_cuts_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(40):
        steps = [rnd.randint(1, 60) for _ in range(14)]
        places = np.cumsum([0] + steps)
        penalties = np.array([0.0] + [rnd.choice([0.0, 4.0, 64.0]) for _ in steps])

        def cost(cuts, places=places, penalties=penalties):
            sizes = np.diff(places[cuts])
            pads = [0 if n & (n - 1) == 0 and n >= 64 else 128 - n for n in sizes.tolist()]
            return sum(pads) + penalties[cuts[1:]].sum() + packing.SEQUENCE_COST * len(sizes)

        best = {0: 0.0}
        for j in range(1, len(places)):
            best[j] = min(best[i] + cost([i, j]) for i in range(j) if places[j] - places[i] <= 128)
        assert cost(packing.choose_cuts(places, penalties, 128)) == pytest.approx(best[len(places) - 1])


def test_token_store_round_trip(spark, tmp_path):
    documents, rows = _texts(spark)
    path, store = tokenizer_path("word_bpe_49k.json"), str(tmp_path / "store")
    token_store.write_token_store(documents, store, path, end_id=2, block_tokens=2000)
    found = token_store.read_token_store(spark, store).orderBy("start").collect()
    encoder, start = TextEncoder(path), 0
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(zlib.crc32(encoder.encode(text or "") + np.uint32(2).tobytes()))
    for r in found:
        assert r.start == start and zlib.crc32(bytes(r.ids)) in texts[r.doc_id]
        start += r.n_tokens
    few = token_store.read_token_store(spark, store, [3, 62]).collect()
    assert {r.doc_id: r.ids for r in few} == {r.doc_id: r.ids for r in found if r.doc_id in (3, 62)}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_pieces(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    token_store.write_token_store(none, str(tmp_path / "none"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert token_store.read_token_store(spark, str(tmp_path / "none")).count() == 0
