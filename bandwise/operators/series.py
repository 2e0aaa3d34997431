"""Per-product series operators: lags, trailing means, last observations, traces.

All windows partition by ``product_id`` and order by ``dt``. After curation a product has
at most one row per date, so a window partition is bounded by the number of dates, not by
the size of the table. Windows sharing a specification share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def by_product() -> Window:
    """Rows of one product in date order."""
    return Window.partitionBy("product_id").orderBy("dt")


def lag_features(df: DataFrame, cols=("price_p05", "price_p95"), n: int = 1) -> DataFrame:
    """``{col}_lag{n}``: the value ``n`` rows earlier in the product's date order."""
    return df.withColumns({f"{c}_lag{n}": F.lag(c, n).over(by_product()) for c in cols})


def trailing_mean(df: DataFrame, cols=("price_p05", "price_p95"), n: int = 7) -> DataFrame:
    """``{col}_7d``: mean of up to ``n`` previous rows (rows, not days), current excluded."""
    frame = by_product().rowsBetween(-n, -1)
    return df.withColumns({f"{c}_{n}d": F.avg(c).over(frame) for c in cols})


def rare_product_flag(df: DataFrame, max_rows: int = 5) -> DataFrame:
    """``is_rare_product`` is 1 when the product has at most ``max_rows`` rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return df.withColumn("is_rare_product", F.when(n <= max_rows, F.lit(1)).otherwise(F.lit(0)))


def drop_first_row(df: DataFrame) -> DataFrame:
    """Remove each product's earliest row by date."""
    return df.withColumn("_rn", F.row_number().over(by_product())).where(F.col("_rn") > 1).drop("_rn")


def last_observation(df: DataFrame, cols=("price_p05", "price_p95")) -> DataFrame:
    """One row per product: the latest date, that row's values as ``{col}_last``, and the row count.

    An aggregate (``max_by``) rather than a window, so Spark combines map-side.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("dt")).alias("_last")
    out = df.groupBy("product_id").agg(F.max("dt").alias("last_dt"), picked, F.count(F.lit(1)).alias("rows"))
    return out.select("product_id", "last_dt", *[F.col(f"_last.{c}").alias(f"{c}_last") for c in cols], "rows")


def product_trace(df: DataFrame, product_id: str, col: str = "price_p05") -> DataFrame:
    """One product's series beside its previous row's value."""
    one = df.where(F.col("product_id") == F.lit(product_id))
    return one.select("product_id", "dt", col, F.lag(col, 1).over(by_product()).alias(f"{col}_lag1"))
