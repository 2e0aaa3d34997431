"""Product key sets: distinct keys, overlaps and differences between tables.

Keys are compared as exact text. Each operator reduces both sides to distinct keys first
(a map-side combined aggregate), so repeated keys never reach the join in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str = "product_id") -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def common_products(a: DataFrame, b: DataFrame, key: str = "product_id") -> DataFrame:
    return distinct_keys(a, key).intersect(distinct_keys(b, key))


def exclusive_products(history: DataFrame, scoring: DataFrame, key: str = "product_id") -> DataFrame:
    """``side`` = ``history_only`` or ``scoring_only`` for keys present on one side only."""
    h = distinct_keys(history, key).withColumn("_h", F.lit(True))
    s = distinct_keys(scoring, key).withColumn("_s", F.lit(True))
    both = h.join(s, key, "full_outer")
    side = F.when(F.col("_s").isNull(), F.lit("history_only")).when(F.col("_h").isNull(), F.lit("scoring_only"))
    return both.select(key, side.alias("side")).where(F.col("side").isNotNull())


def product_overlap_report(history: DataFrame, scoring: DataFrame, key: str = "product_id") -> DataFrame:
    """One row of set sizes and the known and new shares of the scoring products."""
    h = distinct_keys(history, key).withColumn("_h", F.lit(1))
    s = distinct_keys(scoring, key).withColumn("_s", F.lit(1))
    both = h.join(s, key, "full_outer")
    agg = both.agg(
        F.count_if(F.col("_h").isNotNull()).alias("history_products"),
        F.count_if(F.col("_s").isNotNull()).alias("scoring_products"),
        F.count_if(F.col("_h").isNotNull() & F.col("_s").isNotNull()).alias("common"),
        F.count_if(F.col("_s").isNull()).alias("history_only"),
        F.count_if(F.col("_h").isNull()).alias("new_products"),
    )
    sp = F.col("scoring_products")
    return agg.withColumns(
        {
            "common_pct": F.try_divide(F.col("common") * 100.0, sp),
            "new_pct": F.try_divide(F.col("new_products") * 100.0, sp),
        }
    )


def flag_new_products(rows: DataFrame, history: DataFrame, key: str = "product_id") -> DataFrame:
    """Add ``is_new_product``: true when no history row shares the row's key."""
    known = distinct_keys(history, key).withColumn("_known", F.lit(True))
    return rows.join(known, key, "left").withColumn("is_new_product", F.col("_known").isNull()).drop("_known")
