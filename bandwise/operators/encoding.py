"""Label codes for category ids: ``0..k-1`` in text order of the ids' decimal strings.

The vocabulary is a small table (one row per distinct id and column) built with an
aggregate; codes are applied with broadcast joins of that table, checked for size first.
A missing id is the text ``nan``; an id unseen at fit time gets code 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.operators.joins import sized_broadcast

MISSING_TEXT = "nan"


def code_text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING_TEXT))


def fit_label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Vocabulary table ``column, value, code`` for the listed columns."""
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), code_text(c).alias("value")) for c in cols]))
    ).distinct()
    order = Window.partitionBy("column").orderBy("value")
    return stacked.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_label_codes(df: DataFrame, vocab: DataFrame, cols: list[str], unseen: int = 0) -> DataFrame:
    """Replace each listed column by its code; unseen values get ``unseen``."""
    vocab = sized_broadcast(vocab)
    out = df
    for c in cols:
        v = vocab.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.withColumn(f"_v_{c}", code_text(c)).join(v, f"_v_{c}", "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(unseen)).cast("int")).drop(f"_v_{c}", f"_code_{c}")
    return out
