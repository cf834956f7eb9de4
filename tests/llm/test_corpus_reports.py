"""Filter audit, source mixing and token alignment against plain Python versions, on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchworks.llm import filter_audit, source_mixing, token_alignment
from branchworks.llm.encoding import tokenizer_path

SPACES = " \t\n\x0b\f\r"


def words_of(text):
    return "".join(" " if c in SPACES else c for c in text or "").split(" ")


def some_texts(n, seed=5):
    rnd = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rnd.choice(["Word", "and", "é b", "x", "ALL", f"w{rnd.randint(0, 400)}"]) for _ in range(rnd.choice([3, 90, 110, 150]))]
        if rnd.random() < 0.5:
            words = [f"w{i}" for i in range(len(words))]
        texts.append(rnd.choice([" ", "\n", "\x1c ", "  "]).join(words) + rnd.choice(["", "", " 5%", " #"]))
    return texts + texts[: n // 3] + [None, "", "   \n", None]


def test_audit_equals_filtering_in_every_order(spark):
    texts = some_texts(60)
    rows = [(i, t, ["en", "de", None, ""][i % 4], "x") for i, t in enumerate(texts)]
    rows += [(None, texts[0], "en", "x"), rows[3]]
    labels = [(i, i % 3 and 1, i % 5 == 0 and 1 or 0) for i in range(0, len(texts), 2)] + [(1, None, 1), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    found = filter_audit.audit_filters(filter_audit.failed_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, t, *_ in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    docs = defaultdict(list)
    for i, t, lang, _ in rows:
        text = t or ""
        words = [w for w in words_of(text) if w]
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and first[text] < i,
        }
        docs[lang or ""].append((fails, *marks.get(i, (False, False))))
    want = {}
    for part, own in docs.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                total[f] += len(out)
                want[part, "".join(order), step] = [
                    len(left), len(out), sum(d[0][f] for d in own) - len(out),
                    sum(d[0][f] and sum(d[0].values()) == 1 for d in own), sum(d[1] for d in out), sum(d[2] for d in out),
                ]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == want


def test_positional_popcounts():
    rnd = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rnd.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.positional_popcounts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]


def targets_of(sizes, weights=(5, 2, 1), share=1.5, limit=2):
    """Deal the words by weight, and what is above a source's limit again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        rate = left / max(1, sum(weight[s] for s in rest))
        above = [s for s in rest if weight[s] * rate > limit * sizes[s]]
        if not above:
            return full | {s: weight[s] * rate for s in rest}
        for s in above:
            full[s] = limit * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, seed):
    rnd = random.Random(seed)
    names = ["a", "b", "é", "Z", "", None, "empty", "one"]
    rows = [(i, "w " * rnd.randint(0, 60), rnd.choice(names[:6]) if i % 3 else "a", 1) for i in range(3000)]
    rows += [(9000, None, "empty", 1), (9001, " \n", "empty", 1), (9002, "x y z\x1cq", "one", 1), (None, "a b", "b", 1), (None, "a b", "b", 1), rows[7]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = source_mixing.mix_sources(documents).collect()
    assert len(found) == len(rows)
    source = {i: s for i, _, s, _ in rows if i is not None} | {None: "b"}
    sizes, taken, largest = Counter(dict.fromkeys(names, 0)), Counter(), Counter()
    for _, text, s, _ in rows:
        sizes[s] += sum(map(bool, words_of(text)))
    want = targets_of(sizes)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken in (0, r.size, 2 * r.size)
        assert r.taken >= r.size * int(r.target / max(1, r.source_size) + 1e-9)
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
    for s in names:
        assert abs(taken[s] - want[s]) <= largest[s], s
    again = source_mixing.mix_sources(documents.where("doc_id is not null").repartition(3)).collect()
    assert {r.doc_id: r.taken for r in again if r.doc_id % 3 == 0} == {r.doc_id: r.taken for r in found if r.doc_id is not None and r.doc_id % 3 == 0}


def test_preferred_texts_are_repeated_more_often(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    found = source_mixing.mix_sources(documents, preference=F.when(F.col("doc_id") < 2000, 4.0).otherwise(1.0))
    twice = found.where("taken = 6").groupBy(F.col("doc_id") < 2000).count().collect()
    counts = {r[0]: r[1] for r in twice}
    assert sum(counts.values()) == 2000 and counts[True] > 1.7 * counts[False] and found.where("taken = 0").isEmpty()


def test_byte_tokenizer_equals_its_library():
    pieces, rnd = token_alignment.BytePieces(tokenizer_path("byte_bpe_50k.json")), random.Random(4)
    texts = ["<|endoftext|> x", "a" * 5000, " " * 120_000 + "x", "it's 'LL we'll", "中文 ½ é́ \U0001f600", "\x00\x1c  ."]
    texts += ["".join(rnd.choice(" aB.,\n\té'1s#Σ　<中") for _ in range(rnd.randint(0, 40))) for _ in range(2000)]
    for text in texts:
        ids = pieces.encode(text).tolist()
        assert ids == pieces.plain.encode(text, add_special_tokens=False).ids
        assert b"".join(pieces.content[i] for i in ids) == text.encode()


@pytest.mark.parametrize("block", [1600, 8_000_000])
def test_alignment_equals_comparing_all_tokens(spark, block):
    texts = some_texts(25, seed=8) + ["中文字 \U0001f600 é́ <s> </s> <|endoftext|>", "a" * 700, "▁ is kept by neither", "tab\t x\x00y"]
    rows = [(i if i != 4 else None, t, 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, n_a long").repartition(3)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    found = token_alignment.align_tokens(documents, *paths, block=block).collect()
    a, b = token_alignment.BytePieces(paths[0]), token_alignment.SpacePieces(paths[1])

    def groups(text):
        whole, spans = f" {text}".encode(), []
        for tokenizer, ids in ((a, a.encode(f" {text}").tolist()), (b, b.encode(text).tolist())):
            if not text or b"".join(tokenizer.content[i] for i in ids) != whole:
                return []
            ends = np.cumsum([len(tokenizer.content[i]) for i in ids]).tolist()
            spans.append(list(zip(ids, ends, strict=True)))
        out, before = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            out.append(tuple([i for i, e in side if before < e <= end] for side in spans))
            before = end
        return out

    known = [(r[0], groups(r[1] or "")) for r in [*rows, rows[2]]]
    links = [(doc_id, own, [(x, y) for g in own for x in g[0] for y in g[1]]) for doc_id, own in known]
    documents_of = Counter(pair for *_, pairs in links for pair in set(pairs))
    most = Counter()
    for (x, _), n in documents_of.items():
        most[x] = max(most[x], n)
    want = []
    for doc_id, own, pairs in links:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        want.append((
            doc_id, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(pairs),
            sum(documents_of[p] == most[p[0]] for p in pairs), sum(documents_of[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        ))
    assert Counter(map(tuple, found)) == Counter(want)


def test_long_runs_that_never_meet():
    aligner = token_alignment.aligner(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    facts, _, _, link, times = aligner.align(["#" * 300_000])
    assert facts[0][3] == times.sum() and len(link) < 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failed_filters(none, labels)).isEmpty()
    assert source_mixing.mix_sources(none).isEmpty()
    assert token_alignment.align_tokens(none, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).isEmpty()
