"""Mixing sources to target weights, in Spark expressions only.

Each source gets a target in words. Every one of its documents is taken the whole number of times that fits
into the target; the words that are then missing come from a Pareto order sample: documents are ranked by
random odds divided by the odds with which they should be drawn, and the first ones are taken until the
target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchworks.session import cut_lineage

WEIGHTS = (5, 2, 1)  # repeating, for the sources in order of their names
SHARE = 1.5  # words of the mix for each word of the documents
MAX_COPIES = 2
STEPS = 4096  # ranks are cut at two levels of so many equal parts, about one in 16 million


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    words = F.array_remove(F.split(text.cast("string"), r"[\x20\x09-\x0D]+"), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """Add ``place``, 0, 1, ... by name with null last; the sources are sorted in parallel."""
    rows = cut_lineage(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    ends = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = ends.select("part", before.alias("before"))  # one row for each partition
    place = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    return rows.withColumn("part", part).join(ends, "part").withColumn("place", place).drop("at", "part", "before")


def source_targets(sizes: DataFrame, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to sources with their ``source_size`` and ``weight``.

    ``share`` times all words are dealt by weight. No target exceeds ``max_copies`` times its source; what is
    over goes to the other sources, again by weight, until none is above.
    """
    rate, limit = 0.0, F.col("source_size") * max_copies
    total = None
    while True:
        full = F.col("weight") * F.lit(rate) >= limit
        state = sizes.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        total = share * (state.words or 0) if total is None else total
        # The rate only rises, so a source that is full stays full.
        if not state.open or (new := (total - (state.full or 0)) / state.open) <= rate:
            return sizes.withColumn("target", F.least(F.col("weight") * F.lit(rate), limit).cast("double"))
        rate = new


def _running(rows: DataFrame, part: Column, before: Column) -> DataFrame:
    """Words of each source in each ``part`` of the ranks, and all words ranked before it."""
    parts = rows.groupBy("source_key", "missing", part.alias("part"), before.alias("earlier")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_key").orderBy("part")
    return parts.withColumn("before", F.col("earlier") + F.sum("words").over(order) - F.col("words"))


def last_ranks(rows: DataFrame) -> DataFrame:
    """Per ``source_key`` the last ``rank`` to draw, so that the words drawn come nearest to those ``missing``.

    No source is sorted: its words are summed by coarse parts of the ranks, and then by single ranks within
    the part where the missing words run out.
    """
    coarse = F.floor(F.col("rank") / STEPS)
    edge = _running(rows, coarse, F.lit(0)).where(F.col("before") <= F.col("missing"))
    edge = edge.groupBy("source_key").agg(F.max(F.struct("part", "before")).alias("edge"))
    fine = _running(rows.join(edge, "source_key").where(coarse == F.col("edge.part")), F.col("rank"), F.col("edge.before"))
    drawn = F.when(F.col("before") + F.col("words") / 2 <= F.col("missing"), F.col("part"))
    before_edge = F.floor(F.col("part") / STEPS) * STEPS - 1
    return fine.groupBy("source_key").agg(F.coalesce(F.max(drawn), F.max(before_edge)).alias("last_rank"))


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
    max_copies: int = MAX_COPIES, preference: Column | None = None, seed: int = 0,
) -> DataFrame:
    """Per document row: ``doc_id``, ``size`` in words, ``source_size``, its source's ``target`` and the words ``taken``.

    ``taken`` is ``size`` times a whole number of copies, at most ``max_copies``. ``preference`` multiplies the
    odds with which a document is drawn for an extra copy, so that some kinds of text can be repeated more often
    than others of their source; without it they are all alike.

    The same table, seed and settings give the same mix. Null sources are one source, the last; null and empty
    texts have size 0; rows that share an id and a text are drawn together, and rows without an id by their place
    in the table. An empty table gives no rows. Other columns are ignored.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), -F.monotonically_increasing_id() - 1), F.lit(seed))
    rows = cut_lineage(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        ((F.pmod(key, F.lit(1 << 40)) + 0.5) / (1 << 40)).alias("random"),
        F.coalesce(F.lit(1.0) if preference is None else preference.cast("double"), F.lit(1.0)).alias("preference"),
    ))
    # A null source is told from an empty one by the prefix of its key.
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = numbered_sources(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    targets = source_targets(cut_lineage(sizes.withColumn("weight", weight)), share, max_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.select(source_key.alias("source_key"), "source_size", "target", copies.alias("copies"))
    targets = targets.withColumn("missing", F.col("target") - F.col("copies") * F.col("source_size"))

    drawn = F.when(F.col("source_size") > 0, F.col("missing") / F.col("source_size")).otherwise(0.0)
    # With ratio = random odds / odds of being drawn, this is ratio / (1 + ratio): the same order, between 0 and 1.
    random = F.col("random") * (1 - drawn)
    ratio = random / (random + F.col("preference") * drawn * (1 - F.col("random")))
    rows = rows.withColumn("source_key", source_key).join(targets, "source_key")
    rows = rows.withColumn("rank", F.floor(ratio * (STEPS * STEPS)))
    extra = F.when(F.col("rank") <= F.col("last_rank"), 1).otherwise(0)
    return rows.join(last_ranks(rows), "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("copies") + extra)).alias("taken")
    )
