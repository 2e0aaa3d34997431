"""Validation of the raw band feed before curation.

Every check is a count over feed records. The repeat and supersession checks are built
from aggregates (distinct records; per key and delivery time), never from windows, so a
key delivered millions of times is combined map-side instead of buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.sources.ingest import HISTORY_COLUMNS, is_usable
from bandwise.sources.tables import WEATHER_COLUMNS

QUALITY_CHECKS = (
    "records",
    "repeats",
    "null_dt",
    "null_price_p05",
    "null_price_p95",
    "null_n_stores",
    "null_weather",
    "null_third_category",
    "p05_nonpositive",
    "p95_nonpositive",
    "crossed",
    "zero_width",
    "late",
    "superseded",
    "calendar_mismatch",
)


def history_quality_report(feed: DataFrame) -> DataFrame:
    """One row per check with the number of feed records that meet it."""
    c = F.col
    weather_null = c(WEATHER_COLUMNS[0]).isNull()
    for w in WEATHER_COLUMNS[1:]:
        weather_null = weather_null | c(w).isNull()
    mismatch = (
        (c("dow") != F.weekday("dt")) | (c("day_of_month") != F.dayofmonth("dt")) | (c("month") != F.month("dt"))
    )
    flat = feed.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(c("dt").isNull()).alias("null_dt"),
        F.count_if(c("price_p05").isNull()).alias("null_price_p05"),
        F.count_if(c("price_p95").isNull()).alias("null_price_p95"),
        F.count_if(c("n_stores").isNull()).alias("null_n_stores"),
        F.count_if(weather_null).alias("null_weather"),
        F.count_if(c("third_category_id").isNull()).alias("null_third_category"),
        F.count_if(c("price_p05") <= 0).alias("p05_nonpositive"),
        F.count_if(c("price_p95") <= 0).alias("p95_nonpositive"),
        F.count_if(c("price_p05") > c("price_p95")).alias("crossed"),
        F.count_if(c("price_p05") == c("price_p95")).alias("zero_width"),
        F.count_if(F.datediff(F.to_date("ingested_at"), c("dt")) >= 2).alias("late"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("calendar_mismatch"),
    )
    distinct_records = feed.select(*HISTORY_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("distinct_records"))
    per_time = (
        feed.where(is_usable())
        .groupBy("product_id", "dt", "ingested_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = per_time.groupBy("product_id", "dt").agg(
        F.sum("_n").alias("_all"), F.max_by("_n", "ingested_at").alias("_latest")
    )
    superseded = per_key.agg(F.coalesce(F.sum(F.col("_all") - F.col("_latest")), F.lit(0)).alias("superseded"))
    names = [n for n in QUALITY_CHECKS if n not in ("repeats", "superseded")]
    flat_rows = flat.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("records")) for n in names]))
    )
    repeats = flat.select(F.col("records").alias("_all")).unionByName(
        distinct_records.select(F.negative(F.col("distinct_records")).alias("_all"))
    ).agg(F.sum("_all").alias("records")).select(F.lit("repeats").alias("check"), F.col("records").cast("long"))
    sup = superseded.select(F.lit("superseded").alias("check"), F.col("superseded").cast("long").alias("records"))
    return flat_rows.unionByName(repeats).unionByName(sup)
