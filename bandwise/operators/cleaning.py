"""Row filters, missing-value handling, splits and sampling of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.operators.quantiles import exact_median_values
from bandwise.sources.tables import CONTEXT_COLUMNS

# The fixed date that separates training rows from validation rows.
DEFAULT_CUTOFF = "2024-05-09"
# Columns whose absence makes a row useless for the analysis table.
INCOMPLETE_COLUMNS = ("n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", "third_category_id")


def filter_positive_price(df: DataFrame, lo: str = "price_p05") -> DataFrame:
    """Keep rows whose lower bound is positive; the upper bound is not checked."""
    return df.where(F.col(lo) > 0)


def filter_valid_interval(df: DataFrame, lo: str = "price_p05", hi: str = "price_p95") -> DataFrame:
    """Keep rows whose band is not crossed; zero-width bands stay."""
    return df.where(F.col(lo) <= F.col(hi))


def drop_incomplete(df: DataFrame, cols: tuple[str, ...] | list[str] = INCOMPLETE_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN) in any listed column."""
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        dtype = dict(df.dtypes)[c]
        ok = col.isNotNull() & ~F.isnan(col) if dtype in ("double", "float") else col.isNotNull()
        cond = cond & ok
    return df.where(cond)


def fill_constant(df: DataFrame, cols: tuple[str, ...] | list[str] = CONTEXT_COLUMNS, value: float = 0.0) -> DataFrame:
    """Replace null and NaN in the listed columns with ``value``."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(value)) for c in cols})


def impute_median(df: DataFrame, cols: tuple[str, ...] | list[str] = CONTEXT_COLUMNS) -> DataFrame:
    """Replace nulls with each column's exact median over its non-null values.

    The medians are scalars computed by distributed exact selection and applied as
    literals, so the fact table is never joined or collected.
    """
    medians = exact_median_values(df, list(cols))
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in cols if medians[c] is not None}
    )


def time_split(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, date_col: str = "dt") -> DataFrame:
    """Label rows ``train`` (before the cutoff) or ``validation``; a null date gets no label."""
    d = F.col(date_col)
    cut = F.lit(cutoff).cast("date")
    return df.withColumn("split", F.when(d < cut, F.lit("train")).when(d >= cut, F.lit("validation")))


def train_rows(df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return df.where(F.col("dt") < F.lit(cutoff).cast("date"))


def validation_rows(df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return df.where(F.col("dt") >= F.lit(cutoff).cast("date"))


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, key: tuple[str, ...] = ("product_id", "dt")) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, each row equally likely.

    Rows are ranked by a seeded hash of their key, which does not depend on partitioning,
    and the ``n`` smallest are kept with a bounded top-k (each task keeps at most ``n``).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_sample_hash", h).orderBy("_sample_hash", *key).limit(n).drop("_sample_hash")


def segment_rows(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; a null never matches."""
    return df.where(F.col(col) == F.lit(value))


def most_frequent(df: DataFrame, col: str):
    """The non-null value of ``col`` with the most rows, ties to the least value."""
    row = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(col))
        .limit(1)
        .first()
    )
    return None if row is None else row[col]
