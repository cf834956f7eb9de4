"""Quality, license, benchmark, secret and chat operators on small rows made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import io
import random
import re
import tarfile
import textwrap
import time
import tracemalloc
from collections import Counter
from urllib.parse import quote

import numpy as np
import zstandard
from pyspark.sql import functions as F

from branchworks.llm import chat_format, decontamination, line_rules, quality_model, secret_scan
from branchworks.llm.license_scan import TEMPLATES, license_labels

SECRET = "password=hunter2secret"  # made up


def test_line_counts_and_boilerplate(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    rows = [(i, " ".join(rnd.choices(words, k=60)) + "\nHome | About | 2024\n" + " ".join(rnd.choices(words, k=9)), "a") for i in range(40)]
    mirrored = " ".join(rnd.choices(words, k=70))
    rows += [(100 + i, f"{mirrored}\nown line {i}", "a") for i in range(200)]
    rows += [(400 + i, "x y z " + "Buy now and save. " * 3 + f"\nThis long notice stands on all pages {'very ' * 60}\nw{i} w{i}", "b") for i in range(25)]
    rows += [(500, None, "a"), (501, "", None), (502, "a b c " * 30, None), (503, " \n \n#$ <x>\n#$ <x>", "a"), (None, rows[0][1], "a")]
    found = line_rules.line_verdicts(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, kept int")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            own = (text or "").split()
            windows = list(zip(own, own[1:], own[2:], strict=False))
            often = Counter(windows)
            covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
            r = by_id[doc_id]
            assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
    assert (by_id[503].n_symbols, by_id[503].n_dup_lines) == (8, 1)
    assert all(by_id[i].kept and len(by_id[i].boilerplate) == 1 for i in range(40))
    assert all(by_id[100 + i].kept and not by_id[100 + i].boilerplate for i in range(200))
    assert by_id[502].base_failed and by_id[500].base_failed and by_id[501].base_failed


def test_depleted_documents_are_rejected(spark):
    rnd = random.Random(4)
    line = "This notice stands on every page of the host " + " ".join(f"n{i}" for i in range(50))
    rows = [(i, " ".join(f"{rnd.random()}x" for _ in range(90)) + "\n" + line, "a") for i in range(60)]
    rows += [(100, line + "\nonly four words here", "a"), (101, line + "\nonly four words here", "other")]
    found = {r.doc_id: r for r in line_rules.line_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[100].kept and not found[100].base_failed and found[100].n_left == 4
    assert found[101].kept and all(found[i].kept for i in range(60))


def test_notices_are_found_on_depleted_and_on_copied_pages(spark):
    rnd = random.Random(8)

    def own(n):
        return " ".join(f"{rnd.random()}x" for _ in range(n))

    rows = []
    for host in range(8):
        notice = own(120)
        rows += [(f"depleted{host}", f"{own(25)}\n{notice}") for _ in range(60)]
    copied, footer = own(80), own(12)
    rows += [("copied", f"{own(80)}\n{footer}") for _ in range(100)] + [("copied", f"{copied}\n{footer}") for _ in range(1000)]
    edited = own(200).split()
    for i in range(600):
        at = rnd.randrange(200)
        rows.append(("mirrored", " ".join([*edited[:at], f"edit{i}", *edited[at + 1 :]]) + f"\n{copied}"))
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    for r in line_rules.line_verdicts(documents).collect():
        host = rows[r.doc_id][0]
        assert (r.kept, len(r.boilerplate)) == {"copied": (True, 1), "mirrored": (True, 0)}.get(host, (False, 1)), host


def test_lines_of_a_much_copied_page_stay(spark):
    rnd = random.Random(12)
    rows = []
    for group in range(4):
        page = [f"{rnd.random()}x" for _ in range(400)]
        for _ in range(500):
            edited = list(page)
            for at in rnd.sample(range(360), 8):
                edited[at] = f"{rnd.random()}y"
            rows.append((f"h{group}", "\n".join(" ".join(edited[i : i + 40]) for i in range(0, 400, 40))))
    rows += [("h0", None), (None, "")] * 30
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    found = line_rules.line_verdicts(documents).collect()
    assert all(r.kept and not r.boilerplate for r in found if r.doc_id < 2000)
    facts = line_rules.document_facts(documents.where("doc_id < 2000")).checkpoint()
    assert line_rules.copy_groups(facts).count() >= 0.99 * 1996


def test_line_rules_on_no_documents_and_on_a_very_long_one(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_rules.line_verdicts(none).isEmpty()
    long = none.union(spark.createDataFrame([(1, "\n".join(f"a{i} b{i} c{i} d{i}" for i in range(200_000)), "a")], none.schema))
    (r,) = line_rules.line_verdicts(long).collect()
    assert (r.n_words, r.kept, r.n_left) == (800_000, True, 800_000)


def test_layout_lines_stay(spark):
    rnd = random.Random(5)
    texts = ["\n".join(["Home | About", "if (x) {", *(f"{rnd.random()}x" * 2 + " y" for _ in range(60)), "}", "", "---", "———", "end"]) for _ in range(30)]
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = documents.join(line_rules.line_verdicts(documents).select("doc_id", "boilerplate"), "doc_id")
    left = line_rules.without_lines(F.col("text"), F.col("source"), F.col("boilerplate"))
    for r in rows.select("doc_id", left.alias("left")).collect():
        assert r.left.split("\n") == [*texts[r.doc_id].split("\n")[2:-1]]


def test_license_labels(spark):
    rows = [
        (1, "Text here. cc-BY it, CC by\nAll rights reserved"), (2, "Licensed,  under the APACHE license version 2.0!"), (3, None), (4, ""),
        (5, "the of under license"), (6, "Permission hereby granted free of charge to any person obtaining copy of this software ü"), (2, "none"),
        (7, "general public licenses; the General-Public License"),
    ]
    found = sorted(tuple(r) for r in license_labels(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")).collect())
    short = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in found]
    assert short == [
        (1, 10, 3, 2, 7, "cc-by,reserved", "cc-by,reserved"), (2, 1, 0, None, None, "", ""), (2, 8, 0, None, None, "", "apache-2.0"),
        (3, 0, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 4, 0, None, None, "", ""), (6, 15, 0, None, None, "", "mit"),
        (7, 7, 1, 4, 4, "gpl", "gpl"),
    ]
    assert all(0 <= r[7] <= 1 for r in found)


def test_wrapped_license_notices(spark):
    rows = []
    for label, notice in TEMPLATES.items():
        for width in (20, 40, 70):
            lines = textwrap.wrap(f"Copyright the authors. {notice} and so on, as the file next to this one says.", width)
            rows.append((len(rows), label, "int main;\n" * 50 + "\n".join(f" * {line}" for line in lines) + "\nint x;" * 50))
    found = license_labels(spark.createDataFrame(rows, "doc_id long, label string, text string")).collect()
    assert all(rows[r.doc_id][1] in r.labels.split(",") for r in found)


def _spans_by_definition(words, items, window=13):
    hit, names = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit |= set(range(at, at + size))
                    names.add(item)
    return hit, sorted(names)


def test_benchmark_overlap(spark):
    rnd = random.Random(6)
    words = ["a", "b", "c", "dé", "e5"]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 2, 5, 13, 14, 30])))) for i in range(12)] + [(50, None), (51, "..."), (52, "")]
    rows = [(i, "; ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for i in range(30)]
    rows += [(100 + i, f"Start. {(t or '').upper()} end") for i, t in items] + [(200, None), (0, "a b")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc_id, text in rows:
        own = decontamination.plain_words((text or "").encode())
        hit, names = _spans_by_definition(own, [(str(i), decontamination.plain_words((t or "").encode())) for i, t in items])
        expected.append((doc_id, len(own), len(hit), names))
    for part_chars in (20_000_000, 100):
        found = decontamination.benchmark_overlap(documents, benchmark, part_chars=part_chars).collect()
        got = [(r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in found]
        assert sorted(got) == sorted(expected)
    assert decontamination.contamination_report(documents, benchmark.where("false")).where("contaminated").count() == 0


def test_secrets_in_layers():
    inner = base64.b64encode(SECRET.encode()).decode()
    packed = base64.b64encode(gzip.compress(f"x {inner} y".encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    for hidden in (inner, packed, quote(quote(SECRET, safe=""), safe=""), escaped, base64.b64encode(escaped.encode()).decode()):
        text = f"é see {hidden} here"
        visible, found = secret_scan.scan_text(text)
        assert visible == [] and [kind for _, kind, _ in found] == [0]
        start, _, end = found[0]
        assert 6 <= start < end <= 6 + len(hidden)
        assert "hunter" not in str(secret_scan.scan_text(secret_scan.redact(text, [(start, end)])))
    assert secret_scan.scan_text("aGVsbG8gd29ybGQgYWdhaW4gYW5k %41%42 \\u0041 plain")[1] == []


def test_unicode_escapes_before_hex_digits():
    for text in (r"token\u003dab12cd34", r"\u0073ecret=ab12cd34", r"token\u{3d}ab12cd34", r"token\u{00003d}ab12cd34"):  # made up
        assert [(a, b) for a, _, b in secret_scan.scan_text(text)[1]] == [(0, len(text))]


def test_equal_hidden_secrets_are_each_found():
    inner = base64.b64encode(SECRET.encode()).decode()
    text = f"one {inner} two {inner} three {quote(SECRET, safe='')} four {quote(SECRET, safe='')}"
    found = secret_scan.scan_text(text)[1]
    assert len(found) == 4 and [text[a:b] for a, _, b in found[:2]] == [inner, inner]
    assert "hunter" not in secret_scan.redact(text, [(a, b) for a, _, b in found])


def test_secrets_in_any_encoded_content(monkeypatch):
    rnd = random.Random(7)
    noise = "".join(f"{rnd.random()}, " for _ in range(3000)).encode()
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        tar.addfile(tarfile.TarInfo("a.env"), io.BytesIO())
        info = tarfile.TarInfo("b.env")
        info.size = len(noise) + len(SECRET)
        tar.addfile(info, io.BytesIO(noise + SECRET.encode()))
    wide = [f"é {SECRET} ж".encode(code) for code in ("utf-16", "utf-16-be", "utf-32")]
    contents = [archive.getvalue(), *wide, b"\xef\xbb\xbf" + SECRET.encode(), b"\xff\0" + SECRET.encode() + b"\xe2\x80\x8d"]
    contents += [pack(noise) + pack(noise + SECRET.encode()) for pack in (gzip.compress, bz2.compress, zstandard.compress)]
    contents += [b"x" * 50 + b" " + SECRET.encode() + b" more text" * 9]
    for part in (secret_scan.PART, 500):
        monkeypatch.setattr(secret_scan, "PART", part)
        for content in contents:
            for hidden in (base64.b64encode(content).decode(), base64.encodebytes(content).decode().strip(), base64.encodebytes(content).decode().strip().replace("\n", "\r\n  ")):
                text = f"see {hidden}\n\nThanks"
                found = secret_scan.scan_text(text)[1]
                assert {kind for _, kind, _ in found} == {0}
                assert (min(a for a, _, _ in found), max(b for _, _, b in found)) == (4, 4 + len(hidden))
    plain = base64.b64encode(f"{SECRET} ;".encode()).decode()
    assert plain[-1] != "=" and secret_scan.scan_text(f"{plain}\nThanks")[1] == [(0, 0, len(plain))]
    # Unpacked content beyond any fixed size is searched too.
    monkeypatch.undo()
    large = base64.b64encode(zstandard.compress(b"a, " * 25_000_000 + SECRET.encode())).decode()
    assert secret_scan.scan_text(large)[1] == [(0, 0, len(large))]


def test_deeply_nested_escapes_take_little_time():
    began = time.monotonic()
    # Made up: each escape is completed by the one inside it, 200,000 deep.
    for nested in ("d%" + "25" * 200_000 + "3D", "%6" + "%3" * 200_000 + "4=", "d\\x5C" + "x5C" * 200_000 + "x3D"):
        text = f"é passwor{nested}hunter2secret"
        assert (2, 0, len(text)) in secret_scan.scan_text(text)[1]
    assert time.monotonic() - began < 60


def test_escapes_are_undone_like_one_layer_at_a_time():
    rnd = random.Random(5)
    pieces = ["%", "\\", "x", "u", "{", "}", "2", "5", "3", "4", "1", "d", "C", "%25", "\\x5c", "\\u0025", "\\u{33}", " ", "z", "%5C", "%41", "\\ud800"]
    for _ in range(3000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 14)))
        layers = list(secret_scan._unescaped(text))
        for plain, starts, ends in layers:
            assert len(plain) == len(starts) == len(ends)
        for plain, starts, ends in layers[1:]:
            assert [*starts[1:]] == [*ends[:-1]] and (not plain or (starts[0], ends[-1]) == (0, len(text)))
            assert all(text[a] == c for c, a, b in zip(plain, starts, ends, strict=True) if b == a + 1)
        if len(layers) == 2:
            assert all(secret_scan._unescape(e) == e for e in secret_scan.ESCAPES.findall(layers[1][0]) if e[0] != "%")
            assert not re.search("%[0-9A-Fa-f]{2}", layers[1][0])


def test_large_unpacked_content_is_never_held_whole():
    # Made up: a few hundred characters that unpack to 120 MB without a place to cut, with a secret at the end.
    packer = bz2.BZ2Compressor()
    packed = b"".join([*(packer.compress(b"z" * 4_000_000) for _ in range(30)), packer.compress(f" {SECRET}".encode()), packer.flush()])
    tracemalloc.start()
    found = secret_scan.scan_text(base64.b64encode(packed).decode())[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [kind for _, kind, _ in found] == [0] and peak < 100_000_000


def test_secrets_equal_a_plain_search(spark):
    rnd = random.Random(11)
    pieces = ["token", "API_KEY", "secret", '"', " ", "=", ": ", "AKIA", "Z9" * 9, "0af" * 9, "abc123", "\n", "é", "-", "passwd='x1y2z3'"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 30))) for _ in range(400)]  # made up
    rules = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("(AKIA[A-Z0-9]+)", 1, 20), ("([0-9a-f]+)", 1, 24),
    ]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in secret_scan.secret_report(rows).collect():
        hits = sorted((m.start(), k, m.end()) for k, (rule, group, least) in enumerate(rules) for m in re.finditer(rule, texts[row.doc_id]) if len(m[group]) >= least)
        plain = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in hits)
        assert row.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in hits) for kind in range(3)]


def test_secret_report(spark):
    key = "AKIA" + "Z9" * 9  # made up
    text = f'{SECRET} "API_KEY": "abc" {key} {"0af" * 8} token=ab'
    rows = [(1, text), (2, None), (3, ""), (1, text)]
    found = secret_scan.secret_report(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")).collect()
    a, b = text.index(key), text.index("0af")
    spans = f"assign:0:{len(SECRET)},access:{a}:{a + 22},hex:{b}:{b + 24}"
    assert [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans) for r in found] == [(1, 1, 1, 1, spans), (2, 0, 0, 0, ""), (3, 0, 0, 0, ""), (1, 1, 1, 1, spans)]
    assert found[0].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_quality_model_learns_and_reads_whole_texts(spark, monkeypatch):
    rnd = random.Random(3)

    def text(good):
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(rnd.randint(5, 80))]
        if not good:
            words[rnd.randrange(len(words))] += "$$$!!"
        return " ".join(words)

    rows = [(i, text(i % 3 > 0)) for i in range(900)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(5, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    found = quality_model.quality_scores(documents, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) > 0.93 * len(held) > 100
    model = quality_model.ByteConvNet()
    texts = [b"", b"abc", bytes(range(256)) * 5 + b"tail"]
    whole = model.predict(texts)
    monkeypatch.setattr(quality_model, "SEGMENT", 64)
    assert np.allclose(model.predict(texts), whole)
    assert quality_model.score_quality(documents.where("false"), model).count() == 0


def test_chat_layouts(spark):
    control = "</s>[INST] ok \\ <|end|>\n<|turn|>user\n"  # made up, to confuse a template
    records = [
        '{"messages": [{"role": "user", "content": "Hi"}, {"content": "no role"}, {"role": "assistant"}]}',
        '{"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]}',
        '{"prompt": "Q", "completion": "A"}', '{"instruction": "Do", "input": "it", "output": "Done"}', '{"messages": []}',
        '{"other": 1}', "broken", None,
    ]
    rows = [(i, r) for i, r in enumerate(records)]
    found = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    turns = {i: None if r.turns is None else [tuple(t) for t in r.turns] for i, r in found.items()}
    assert turns == {
        0: [("user", "Hi"), ("", "no role"), ("assistant", "")], 1: [("user", "Q"), ("assistant", "A")], 2: [("user", "Q"), ("assistant", "A")],
        3: [("user", "Do"), ("user", "it"), ("assistant", "Done")], 4: [], 5: None, 6: None, 7: None,
    }
    rnd = random.Random(1)
    for _ in range(300):
        turns = [(rnd.choice(["user", "assistant", "a\nb", ""]), "".join(rnd.choices([control, "<|", "x", "\\", "\n", "s>"], k=rnd.randint(0, 6)))) for _ in range(4)]
        formatted, loss = chat_format.format_turns(turns)
        assert chat_format.read_turns(formatted) == turns
        assert chat_format.read_loss(formatted, loss) == "".join(t for r, t in turns if r == "assistant")
        assert formatted.count("[INST]") == 0 and formatted.count("<|end|>") == 4


def test_turn_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 0, "user", None), (2, None, None, "c")]
    records = chat_format.turn_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.format_chats(records).collect()}
    assert found == {1: [("user", ""), ("user", ""), ("assistant", "b")], 2: [("", "c")]}


def test_long_texts_score_the_same_in_pieces(monkeypatch):
    model, rnd = quality_model.ByteConvNet(), random.Random(3)
    texts = [bytes(rnd.choices(range(32, 127), k=n)) for n in (0, 1, 7, 64, 100, 129, 400, 1000, 1024)]
    whole = model.predict(texts)
    monkeypatch.setattr(quality_model, "SEGMENT", 8 * quality_model.STRIDE)
    assert np.allclose(model.predict(texts), whole, atol=1e-6)


def test_model_learns_from_repeated_ids(spark):
    documents = spark.createDataFrame([(1, None), (1, "text"), (1, "text"), (2, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id long, quality int")
    assert quality_model.quality_scores(documents, labels).count() == 4


def test_licenses_that_share_most_words_are_told_apart(spark):
    texts = ["licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "Licensed under the MIT License, Version 2.0", ""]
    found = license_labels(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["cc-by", "cc-by", "cc-by,cc-by-nc", "", ""]
    assert license_labels(spark.createDataFrame([], "doc_id long, text string")).collect() == []
