"""A table that a stream keeps current: each micro-batch leaves a complete new version.

Rows lie in buckets by a hash of their key. A new version rewrites only the buckets that its rows fall into and
takes the others over, so a micro-batch costs as much as its own rows reach and not as much as the table.

A version counts once it is named in the list of versions. A batch that is replayed after a failure finds its
version in the list and changes nothing; one that was broken off while writing is not in the list, so it is
written anew. Readers see the last complete version of every bucket, and only that one is scanned. Folders that
the list names for no bucket's last version may be deleted while no stream or reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version bigint, buckets array<struct<bucket: int, folder: string>>"
BUCKETS = 32  # of each table; streams of far larger ones pass more, always the same number


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    except AnalysisException:  # nothing was written yet
        return spark.createDataFrame([], VERSIONS)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def has_version(spark: SparkSession, path: str, version: int | None = None) -> bool:
    """Whether the table at ``path`` has this version, or any."""
    found = _versions(spark, path)
    return not (found if version is None else found.filter(F.col("version") == version)).isEmpty()


def current_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """Where the last complete version of each bucket lies."""
    named = _versions(spark, path).select("version", F.explode("buckets").alias("b")).groupBy("b.bucket")
    last = named.agg(F.max(F.struct("version", "b.folder")).alias("last")).collect()
    return {r.bucket: r.last.folder for r in last if r.last.folder}


def _read(spark: SparkSession, found: dict[int, str], schema: str, only: set[int] | None = None) -> DataFrame:
    folders = [f"{folder}/bucket={b}" for b, folder in found.items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last complete version; without one, an empty table."""
    return _read(spark, current_buckets(spark, path), schema)


def _name_version(spark: SparkSession, path: str, version: int, buckets: dict[int, str]) -> None:
    named = spark.createDataFrame([(version, list(buckets.items()))], VERSIONS)
    named.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def write_version(
    rows: DataFrame, path: str, version: int, key: str, buckets: int = BUCKETS, emptied: set[int] = frozenset()
) -> None:
    """Write ``rows`` in place of the buckets of the table at ``path`` that they fall into, and of ``emptied`` ones."""
    spark, folder = rows.sparkSession, f"{path}/data-{uuid.uuid4().hex}"
    dealt = rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").persist()
    dealt.write.partitionBy("bucket").parquet(folder)
    found = dict.fromkeys(emptied) | {r.bucket: folder for r in dealt.select("bucket").distinct().collect()}
    dealt.unpersist()
    _name_version(spark, path, version, found)


def copy_table(spark: SparkSession, source: str, path: str, version: int) -> None:
    """Start the table at ``path`` with the rows of the one at ``source``, whose files both then share."""
    _name_version(spark, path, version, current_buckets(spark, source))


def matching_rows(rows: DataFrame, path: str, key: str, schema: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of the table at ``path`` whose ``key`` is among ``rows``, read from their buckets only."""
    spark = rows.sparkSession
    touched = {r[0] for r in rows.select(_bucket(key, buckets)).distinct().collect()}
    return _read(spark, current_buckets(spark, path), schema, touched).join(rows.select(key), key, "left_semi")


def upsert(
    rows: DataFrame, path: str, version: int, key: str, schema: str, buckets: int = BUCKETS, replaced: DataFrame | None = None
) -> None:
    """Add ``rows`` to the table as the next version, in place of those with the same ``key``.

    ``replaced`` names the keys whose rows go, if these are more than the keys of ``rows``.
    """
    spark, keys = rows.sparkSession, (rows if replaced is None else replaced).select(key)
    if not has_version(spark, path, version):
        touched = {r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect()}
        kept = _read(spark, current_buckets(spark, path), schema, touched).join(keys, key, "left_anti")
        write_version(kept.unionByName(rows), path, version, key, buckets, touched)
