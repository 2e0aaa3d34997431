"""Streaming upsert of the band feed into the current history.

Each micro-batch is curated on its own (unusable records to quarantine, one winner per
``(product_id, dt)``) and its winners are written as a delta keyed by the batch id. The
current history is the winner per key over the latest compacted snapshot and the deltas
written after it. A new snapshot folds the deltas in after ``compact_every`` batches, then
each time the number of batches has doubled.
Because choosing the winner is a ``max`` (associative, commutative and idempotent), a
replayed batch, a record arriving late by any amount, or a stop and restart at any point
all lead to the same table as curating the whole feed at once, and a record older than
the kept one for its key never replaces it.

All writes together, snapshots included, are thus proportional to the feed; reads merge no
more deltas than the snapshot has seen batches, or ``compact_every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwise.sources.ingest import HISTORY_COLUMNS, is_usable, latest_per_key, quarantine, recompute_calendar
from bandwise.sources.tables import PRICE_HISTORY_SCHEMA
from bandwise.streaming.common import committed_parts, run_available, stream_glob, table_stream, write_batch_part


def _snapshots(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    root = f"{state_dir}/snapshots"
    out = []
    for path in committed_parts(spark, root):
        out.append((int(path.rsplit("=", 1)[1]), path))
    return out


def read_current_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current history kept by the upsert job: latest snapshot plus later deltas."""
    snaps = _snapshots(spark, state_dir)
    upto = snaps[-1][0] if snaps else -1
    paths = [snaps[-1][1]] if snaps else []
    for path in committed_parts(spark, f"{state_dir}/deltas"):
        if int(path.rsplit("=", 1)[1]) > upto:
            paths.append(path)
    if not paths:
        return spark.createDataFrame([], PRICE_HISTORY_SCHEMA)
    rows = spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(*paths)
    return recompute_calendar(latest_per_key(rows)).select(*HISTORY_COLUMNS)


def _apply_batch(state_dir: str, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_part(quarantine(batch), f"{state_dir}/quarantine", batch_id)
        write_batch_part(latest_per_key(batch.where(is_usable())), f"{state_dir}/deltas", batch_id)
        rounds, rest = divmod(batch_id + 1, compact_every) if compact_every else (0, 0)
        if rounds and not rest and rounds.bit_count() == 1:
            current = read_current_history(spark, state_dir)
            write_batch_part(current, f"{state_dir}/snapshots", batch_id)

    return apply


def start_history_upsert(
    spark: SparkSession, source_glob: str, state_dir: str, files_per_batch: int | None = 1, compact_every: int = 8
) -> None:
    """Apply every available feed file to the current history under ``state_dir``."""
    feed = table_stream(spark, source_glob, "price_history", files_per_batch)
    writer = feed.writeStream.foreachBatch(_apply_batch(state_dir, compact_every))
    run_available(writer, f"{state_dir}/checkpoint")


def history_stream_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``<base_dir>/price_history.parquet`` into a current-history table and return it."""
    from bandwise.session import work_dir

    state_dir = state_dir or work_dir(spark, "history_stream_upsert")
    start_history_upsert(spark, stream_glob(base_dir, "price_history"), state_dir, files_per_batch=None)
    return read_current_history(spark, state_dir)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame | None:
    parts = committed_parts(spark, f"{state_dir}/quarantine")
    return spark.read.parquet(*parts) if parts else None


__all__ = ["history_stream_upsert", "read_current_history", "read_quarantine", "start_history_upsert"]
