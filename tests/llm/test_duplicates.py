"""Near duplicates, repeated passages and components against brute force."""

import hashlib
import random

import numpy as np
import xxhash

from branchworks.functions.components import connected_components
from branchworks.llm.near_duplicates import close_fingerprints, near_duplicate_groups
from branchworks.llm.repeated_passages import repeated_passage_report, remove_repeated_passages


def groups_of(links, nodes):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def close_pairs(codes):
    codes = np.array(codes, np.uint64)
    return [(i, i + 1 + int(j)) for i in range(len(codes)) for j in np.flatnonzero(np.bitwise_count(codes[i] ^ codes[i + 1 :]) <= 3)]


def texts(seed=5):
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = rnd.choices(words, k=60)
    out = []
    for _ in range(40):
        own = rnd.choices(words, k=rnd.choice([0, 2, 19, 20, 45, 300]))
        out.append(own)
        if rnd.random() < 0.4:
            near = list(own)
            near[len(near) // 2 : len(near) // 2 + 1] = ["changed"]
            out += [own, near]
        if rnd.random() < 0.4:
            out.append(own[:30] + shared[rnd.randint(0, 10) :] + own[30:])
    out += [["a", "b", "c"] * 30, ["ü"] * 70]
    return [(i, "  \n".join(" ".join(t[k : k + 9]) for k in range(0, len(t), 9)).replace("w1", "W1")) for i, t in enumerate(out)]


def simhash(text):
    """The fingerprint by its definition, in plain Python."""
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rows = [*texts(), (900, None), (901, " \t ")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicate_groups(documents.repartition(5)).collect()
    codes = [simhash(t or "") for _, t in rows]
    root = groups_of([(rows[a][0], rows[b][0]) for a, b in close_pairs(codes)], [i for i, _ in rows])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{c:016x}", root[i]) for (i, _), c in zip(rows, codes, strict=True)}
    assert len(found) == len(rows) > len(set(root.values()))


def test_dense_clouds_of_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("branchworks.llm.near_duplicates.TILE", 30)
    rng = np.random.default_rng(0)
    codes = {int(c) for c in rng.integers(0, 2**64, 12, np.uint64)}
    codes |= {c ^ (1 << int(a)) ^ (1 << int(b)) for c in list(codes) for a, b in rng.integers(0, 64, (80, 2))}
    codes = sorted(codes)
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    edges = close_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    root = groups_of([(signed[a], signed[b]) for a, b in close_pairs(codes)], signed)
    assert {c: found.get(c, c) for c in signed} == root


def test_components_of_chains_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 150), (150, 200), (7, 7), (300, 301), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 101)}, 200: 150, 301: 300}


def without_repeats(rows, window=20):
    """Kept words by the rule, in plain Python."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages(spark):
    rows = [*texts(8), (900, None), (901, "")]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, anchor int").repartition(4)
    found = repeated_passage_report(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_repeats(rows)
    assert len(found) == len(rows) and sum(r.n_removed for r in found) > 500


def test_repeats_are_maximal(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(None, passage), (1, f"x {passage} y"), (1, f"x {passage} y"), (2, "short")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.repeats]) for r in found) == [(0, []), (1, [(1, 51)]), (1, [(1, 51)]), (2, [])]


def test_rows_lose_only_their_own_repeats(spark):
    passage, *own = (" ".join(f"{name}{i}" for i in range(40)) for name in "pabcd")
    rows = [(None, f"{passage} {own[0]}"), (None, f"{passage} {own[1]}"), (None, own[2]), (5, f"{passage} {own[3]}"), (5, " ".join(f"e{i}" for i in range(90)))]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(r.kept_text for r in found)
    assert sum(passage in text for text in kept) == 1
    assert sorted(text.removeprefix(f"{passage} ") for text in kept) == sorted([*own, rows[4][1]])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert repeated_passage_report(none).count() == 0
