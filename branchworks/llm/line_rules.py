"""Quality rules from line frequency across documents, in Spark expressions only.

Lines are normalised and hashed with their host, and for each the distinct documents of that host are
counted. Lines above the limit are boilerplate and are taken out; a document that has little left is
rejected. Mirrored pages must not make their own text look like boilerplate, so copies and near copies count
once. They are told by a sketch of a document's three-word windows, the smallest hash in each of 256 ranges:
pages that share only a notice, even a long one, still differ in the part of it that comes from their own text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchworks.functions.components import connected_components
from branchworks.plans.output import write_and_reload
from branchworks.session import cut_lineage

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LIMITS = {
    "min_words": 50,  # a document has at least so many words
    "max_repeated": 50,  # per cent of its words that may lie in repeated three-word windows
    "max_documents": 20,  # distinct documents of a host that may share a line
    "min_shared": 0.74,  # share of their sketches that near copies have in common
    "min_left": 0.3,  # share of its words that a document keeps without boilerplate lines
}
RUNS = 16  # runs of three neighbouring hashes of a sketch, by which possible copies are found
PASSES = 3  # times that rows which match no other are compared among themselves


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a line in lower case; marks and spacing do not count.

    Lines without letters and digits, such as blank lines, rules and closing braces, have no key: they are
    part of a text's layout on any page.
    """
    plain = F.lower(F.trim(F.regexp_replace(line, r"[\s\p{Punct}]+", " ")))
    return F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.coalesce(host, F.lit("")), plain))


def _word_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _repeated_places(windows: Column) -> Column:
    """Where the windows that occur twice or more start, ascending; ``windows`` is sorted by hash."""

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(F.get(windows, other)["hash"] == window["hash"], F.lit(False))

    places = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
    return F.sort_array(F.transform(places, lambda w: w["at"]))


def _sketch(windows: Column) -> Column:
    """The smallest hash in each of 256 equal ranges: its range and last eight bits; ``windows`` is sorted by hash."""

    def place(window: Column) -> Column:
        return F.shiftright(window["hash"], 56)

    first = F.filter(windows, lambda w, i: F.coalesce(place(F.get(windows, i - 1)) != place(w), F.lit(True)))
    return F.transform(first, lambda w: (place(w) * 256 + w["hash"].bitwiseAND(255)).cast("smallint"))


def document_facts(documents: DataFrame, host: str = "source") -> DataFrame:
    """One row per document row: counts over its whole text, its lines' keys and words, and its sketch."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id"), F.col(host).cast("string").alias("host"), text.alias("text"))
    rows = rows.select("*", spaced_words(F.col("text")).alias("words"), _word_lines(F.col("text")).alias("lines"))
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(3))).alias("hash"), i.alias("at")),
    )
    rows = rows.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.sort_array(window)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")).alias("windows"),
        F.transform("lines", lambda line: F.struct(line_key(F.col("host"), line).alias("key"), F.size(spaced_words(line)).alias("words"))).alias("lines"),
        F.xxhash64("text").alias("whole"),
    )
    rows = rows.withColumn("repeated", _repeated_places(F.col("windows")))
    covered = F.transform("repeated", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - p, F.lit(3))))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c).alias("n_repeat_words"),
        _sketch(F.col("windows")).alias("sketch"), "whole",
        F.monotonically_increasing_id().alias("row"),
    )


def _runs(sketches: DataFrame) -> DataFrame:
    """Each row's runs of neighbouring hashes; texts too short for one are copies only if they are equal."""
    sketch = F.col("sketch")
    runs = F.transform(F.sequence(F.lit(1), F.least(F.lit(RUNS), F.size(sketch) - 2)), lambda i: F.xxhash64(F.slice(sketch, i, 3)))
    return sketches.select("row", F.explode(F.when(F.size(sketch) > 2, runs).otherwise(F.array("whole"))).alias("run"))


def copy_groups(facts: DataFrame, limits: dict = LIMITS) -> DataFrame:
    """``row`` and ``original`` of each row that is a copy or near copy of an earlier one.

    Rows whose sketches have a run of hashes in common are possible copies. Of the first rows that have its
    runs, each is compared with the one that has most of them, so the work grows with the rows and not with
    their pairs. A sketch only estimates how alike two texts are, so rows that just miss are compared again,
    with the first among themselves.
    """
    sketches = facts.select("row", "sketch", "whole")
    runs = _runs(sketches)
    common = runs.groupBy("run").agg(F.count("*").alias("rows")).where("rows > 1")
    left = cut_lineage(sketches.join(runs.join(common, "run").select("row").distinct(), "row"))
    found = []
    for _ in range(PASSES):
        runs = _runs(left)
        pairs = runs.join(runs.groupBy("run").agg(F.min("row").alias("original")), "run").where("row <> original")
        pairs = pairs.groupBy("row", "original").agg(F.count("*").alias("runs"))
        pairs = pairs.groupBy("row").agg(F.max_by("original", F.struct("runs", -F.col("original"))).alias("original"))
        pairs = left.join(pairs, "row").join(left.select(F.col("row").alias("original"), F.col("sketch").alias("other")), "original")
        same = F.size(F.array_intersect("sketch", "other"))
        ranges = F.size(F.array_union(*(F.transform(c, lambda x: F.shiftright(x, 8)) for c in ("sketch", "other"))))
        compared = cut_lineage(pairs.select("row", "original", "sketch", "whole", (same >= limits["min_shared"] * ranges).alias("close")))
        found.append(compared.where("close").select("row", "original"))
        left = compared.where("not close").select("row", "sketch", "whole")
    groups = connected_components(reduce(DataFrame.union, found))
    return groups.select(F.col("node").alias("row"), F.col("root").alias("original"))


def frequent_lines(facts: DataFrame, limits: dict = LIMITS) -> DataFrame:
    """Keys of the lines that more distinct documents of one host have than the limits allow."""
    keys = F.explode(F.array_distinct(F.transform("lines", lambda line: line["key"])))
    held = facts.select("row", keys.alias("key")).where("key is not null")
    # Only lines on enough pages, copies included, need their distinct documents counted.
    often = held.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > limits["max_documents"]).select("key")
    held = held.join(often, "key").join(copy_groups(facts, limits), "row", "left")
    held = held.select("key", F.coalesce("original", "row").alias("document")).distinct()
    return held.groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") > limits["max_documents"]).select("key")


def line_verdicts(documents: DataFrame, host: str = "source", limits: dict = LIMITS) -> DataFrame:
    """Per document row: ``doc_id``, its counts, ``boilerplate`` (keys of lines to remove), ``n_left``,
    ``base_failed`` and ``kept``.

    Null texts have no words and fail; a null host is an empty one; each repeated row is judged and
    counts as a copy. Columns besides ``doc_id``, ``text`` and the host are ignored.
    """
    facts = write_and_reload(documents.sparkSession, document_facts(documents, host), "document-facts")
    lines = facts.select("row", F.explode("lines").alias("line")).select("row", "line.*")
    removed = lines.join(frequent_lines(facts, limits), "key").groupBy("row").agg(
        F.sum("words").alias("removed"), F.collect_set("key").alias("boilerplate")
    )
    rows = facts.drop("lines", "sketch", "whole").join(removed, "row", "left")
    failed = (F.col("n_words") < limits["min_words"]) | (100 * F.col("n_repeat_words") > limits["max_repeated"] * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"), left.alias("n_left"),
        failed.alias("base_failed"), (~failed & (left >= limits["min_left"] * F.col("n_words"))).alias("kept"),
    )


def without_lines(text: Column, host: Column, boilerplate: Column) -> Column:
    """The text without the lines whose keys are in ``boilerplate``."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(boilerplate, line_key(host, line)), F.lit(False)))
    return F.when(F.size(boilerplate) > 0, F.array_join(kept, "\n")).otherwise(text)
