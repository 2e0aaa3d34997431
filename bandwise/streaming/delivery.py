"""Delivery monitor of the band feed.

Per delivery date (the calendar date of ``ingested_at``): records, late records (two or
more days after their date), unusable records (null date or bound), the date range, and
the number of distinct products.

Each micro-batch is reduced to one row per delivery date and product, written under the
batch id. The monitor's table adds these up when it is read. A replayed batch overwrites
its own rows, so a restart resumes without counting a record twice, and records arriving out
of order still count toward their own delivery date, however late. Nothing is held in memory
between batches, however many products the feed has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.sources.ingest import is_usable
from bandwise.streaming.common import late_days, read_parts, run_available, stream_glob, table_stream, write_batch_part

_COUNTS = ["records", "late", "unusable"]
_PART = "delivery_date date, product_id string, records long, late long, unusable long, min_dt date, max_dt date"


def _write_counts(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("ingested_at").alias("delivery_date"), "product_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(late_days() >= 2).alias("late"),
            F.count_if(~is_usable()).alias("unusable"),
            F.min("dt").alias("min_dt"),
            F.max("dt").alias("max_dt"),
        )
        write_batch_part(counts, f"{state_dir}/counts", batch_id)

    return write


def start_delivery_monitor(spark: SparkSession, source_glob: str, state_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every available feed file and update the monitor's counts under ``state_dir``."""
    feed = table_stream(spark, source_glob, "price_history", files_per_batch)
    run_available(feed.writeStream.foreachBatch(_write_counts(state_dir)), f"{state_dir}/checkpoints/counts")


def read_delivery_monitor(spark: SparkSession, state_dir: str) -> DataFrame:
    merged = [*[F.sum(c).alias(c) for c in _COUNTS], F.min("min_dt").alias("min_dt"), F.max("max_dt").alias("max_dt")]
    products = read_parts(spark, f"{state_dir}/counts", _PART).groupBy("delivery_date", "product_id").agg(*merged)
    # Products are counted on known dates only.
    dates = products.groupBy("delivery_date").agg(F.count("delivery_date").alias("products"), *merged)
    return dates.select("delivery_date", "records", "products", "late", "unusable", "min_dt", "max_dt")


def delivery_monitor(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the monitor over ``<base_dir>/price_history.parquet`` and return its table."""
    from bandwise.session import work_dir

    state_dir = state_dir or work_dir(spark, "delivery_monitor")
    start_delivery_monitor(spark, stream_glob(base_dir, "price_history"), state_dir, files_per_batch=None)
    return read_delivery_monitor(spark, state_dir)


DELIVERY_MONITOR_SQL = """
WITH feed AS (SELECT *, CAST(ingested_at AS DATE) AS delivery_date,
                     CASE WHEN isnan(price_p05) THEN NULL ELSE price_p05 END AS lo,
                     CASE WHEN isnan(price_p95) THEN NULL ELSE price_p95 END AS hi FROM price_history)
SELECT delivery_date, count(*) AS records, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE delivery_date - dt >= 2) AS late,
       count(*) FILTER (WHERE dt IS NULL OR lo IS NULL OR hi IS NULL) AS unusable,
       min(dt) AS min_dt, max(dt) AS max_dt
FROM feed GROUP BY delivery_date
"""
