"""The corpus pipeline, stage by stage, on made-up documents and on a small table."""

import random

import corpus_pipeline
from branchworks.llm.encoding import TextEncoder, tokenizer_path


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(5000)]
    plain = {i: " ".join(rnd.choices(words, k=80)) for i in range(20)}
    item = " ".join(rnd.choices(words, k=30))
    rows = [(i, t, "en", "a", 0, "own") for i, t in plain.items()]
    rows += [(30, plain[3], "en", "b", 0, "copy"), (31, "too short", None, None, None, None), (32, f"{plain[4][:200]} {item}", "en", "a", 0, "x")]
    rows += [(33, f"{' '.join(rnd.choices(words, k=70))} password=hunter2secret", "en", "a", 0, "made up"), (34, None, "en", "a", 0, "x"), rows[5]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [set(plain) | {30, 32, 33}, set(plain) | {32, 33}, set(plain) | {33}, set(plain) | {33}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        documents = stage(spark, documents, str(tmp_path)).checkpoint()
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        assert {r.doc_id for r in documents.collect()} == ids, name
    assert documents.count() == len(ids)
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert "hunter2" not in texts[33] and texts[1] == plain[1]
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, str(tmp_path))
    found = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    assert {r.doc_id for r in found} == ids
    encoder, read = TextEncoder(tokenizer_path("byte_bpe_50k.json")), {}
    for r in found:
        read[r.doc_id] = read.get(r.doc_id, b"") + r.ids
    assert read[1] == encoder.encode(texts[1]) + b"\1\0\0\0"


def test_rows_without_an_own_id(spark, tmp_path):
    rnd = random.Random(3)
    item, *plain = (" ".join(f"{rnd.random()}x" for _ in range(n)) for n in (30, 300, 100, 100, 100, 100))
    near = plain[0].replace(plain[0].split()[150], "changed")
    rows = [(None, plain[0]), (None, near), (None, f"{plain[1]} {item}"), (7, f"{plain[2]} {item}"), (7, plain[3]), (7, "too short"), (None, plain[4])]
    documents = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, str(tmp_path)).checkpoint()
    found = [(r.doc_id, r.text) for r in documents.collect()]
    assert len(found) == 3 and set(found) - {rows[0], rows[1]} == {rows[4], rows[6]}


def test_whole_run(spark, tables_dir):
    assert corpus_pipeline.run(spark, tables_dir).count() > 0
