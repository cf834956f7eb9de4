"""Print attribution and print sessions kept current from the invoice change stream.

The stream runs the first-print aggregate (``min`` over event time, event id)
per invoice as a Structured Streaming aggregation in update mode. Its state
lives in the query's checkpoint and never expires, so an old invoice is
remembered however late its next change arrives. Because ``min`` ignores a
repeated value, a redelivered event changes nothing, and because it ignores
order, the result does not depend on batch boundaries or late arrivals.

Each micro-batch brings the invoices whose first print changed, and updates
tables from them; only the buckets that these invoices reach are read and
rewritten.

- Attribution: a credit from the stream can still move to an earlier print that
  arrives late, while a user on file at the start is never replaced. Each changed
  row is worked out anew from its row at the start.
- Sessions: kept as pieces, one or more for each user and day. A batch works out
  the pieces of the days that it adds prints to or takes them from. Pieces that
  continue over midnight are joined when the sessions are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchworks.operators import invoices as ops
from branchworks.sources.erp import require_append_only, schema_of, stream_source_path
from branchworks.streaming.versioned_table import copy_table, current_version, has_version, matching_rows, upsert, write_version

ATTRIBUTION_SCHEMA = ", ".join(f"{c} {t}" for c, t in ops.ATTRIBUTION_COLUMNS)
PRINT_SCHEMA = "user_day string, invoice_no string, actor string, event_ts timestamp_ntz, event_id bigint"
PIECE_SCHEMA = "user_day string, " + ", ".join(f"{c} {t}" for c, t in ops.SESSION_COLUMNS)


def start_first_prints(
    spark: SparkSession, changes_path: str, state_dir: str, use: Callable[[DataFrame, int], None],
    available_now: bool = True, max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that gives ``use`` each micro-batch's changed first prints and its number.

    ``state_dir`` holds the query checkpoint; starting again with the same folder resumes where the last run stopped.
    """
    require_append_only(spark, changes_path, state_dir)
    reader = spark.readStream.schema(schema_of("invoice_changes"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(stream_source_path(changes_path))
    firsts = ops.eligible_prints(changes).groupBy("invoice_no").agg(ops.first_print_struct())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("invoice_no", "_first.*").persist()
        use(rows, batch_id)
        rows.unpersist()

    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_attribution_stream(
    spark: SparkSession, changes_path: str, state_dir: str, extensions: DataFrame, **options
) -> StreamingQuery:
    """Start the stream that maintains the attribution table under ``state_dir``.

    ``extensions`` are the extension rows on file; they are read when the first stream starts and kept from then
    on. ``options`` are those of ``start_first_prints``.
    """
    on_file, attribution = f"{state_dir}/extensions-on-file", f"{state_dir}/attribution"
    if not has_version(spark, on_file):
        write_version(extensions.select([c for c, _ in ops.ATTRIBUTION_COLUMNS]), on_file, 0, "invoice_no")

    def credit(rows: DataFrame, batch_id: int) -> None:
        if not has_version(rows.sparkSession, attribution):
            copy_table(rows.sparkSession, on_file, attribution, -1)
        changed = ops.printed_by_upsert(matching_rows(rows, on_file, "invoice_no", ATTRIBUTION_SCHEMA), rows)
        upsert(changed, attribution, batch_id, "invoice_no", ATTRIBUTION_SCHEMA)

    return start_first_prints(spark, changes_path, state_dir, credit, **options)


def streamed_attribution(spark: SparkSession, state_dir: str) -> DataFrame:
    """The attribution table as of the last finished micro-batch; before the first, the rows on file."""
    table = f"{state_dir}/attribution"
    path = table if has_version(spark, table) else f"{state_dir}/extensions-on-file"
    return current_version(spark, path, ATTRIBUTION_SCHEMA)


def start_session_stream(
    spark: SparkSession, changes_path: str, state_dir: str, gap: dt.timedelta = ops.DEFAULT_SESSION_GAP, **options
) -> StreamingQuery:
    """Start the stream that maintains print sessions under ``state_dir``, always with the same ``gap``.

    ``options`` are those of ``start_first_prints``.
    """
    by_invoice, by_day, pieces = (f"{state_dir}/{name}" for name in ("prints-by-invoice", "prints-by-day", "session-pieces"))

    def regroup(rows: DataFrame, batch_id: int) -> None:
        day = F.concat_ws(" ", F.to_date("event_ts").cast("string"), "actor")
        new = rows.select(day.alias("user_day"), "invoice_no", "actor", "event_ts", "event_id").persist()
        # An earlier print that arrives late takes its invoice out of the day where it stood before.
        moved = matching_rows(new, by_invoice, "invoice_no", PRINT_SCHEMA)
        days = new.select("user_day").union(moved.select("user_day")).distinct().persist()
        stay = matching_rows(days, by_day, "user_day", PRINT_SCHEMA).join(new.select("invoice_no"), "invoice_no", "left_anti")
        prints = stay.unionByName(new).persist()
        found = ops.session_pieces(prints, gap, ["user_day", "actor"])
        upsert(found, pieces, batch_id, "user_day", PIECE_SCHEMA, replaced=days)
        upsert(prints, by_day, batch_id, "user_day", PRINT_SCHEMA, replaced=days)
        # Last, because a batch that is replayed must find where its invoices stood before it.
        upsert(new, by_invoice, batch_id, "invoice_no", PRINT_SCHEMA)
        for table in (prints, days, new):
            table.unpersist()

    return start_first_prints(spark, changes_path, state_dir, regroup, **options)


def streamed_sessions(spark: SparkSession, state_dir: str, gap: dt.timedelta = ops.DEFAULT_SESSION_GAP) -> DataFrame:
    """Print sessions as of the last finished micro-batch."""
    return ops.joined_sessions(current_version(spark, f"{state_dir}/session-pieces", PIECE_SCHEMA), gap)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
