"""Helpers shared by the corpus operators: reading tables, packing rows, stored stages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def packed(df: DataFrame, text_col: str, keep: Sequence[str] | None = None, **others: Column) -> DataFrame:
    """``row`` (a struct of the input columns, all or those in ``keep``), ``text`` (null read as empty) and ``others``, expressions over ``df``.

    Operators work on this form, so input columns of any name can't clash with theirs.
    """
    return df.select(
        F.struct(*[df[f"`{c}`"] for c in keep or df.columns]).alias("row"),
        F.coalesce(df[f"`{text_col}`"].cast("string"), F.lit("")).alias("text"),
        *[c.alias(name) for name, c in others.items()],
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array back to back, and the n + 1 offsets of its texts."""
    large = texts.cast(pa.large_string())
    _, offsets, data = large.buffers()
    at = np.frombuffer(offsets, np.int64)[large.offset : large.offset + len(large) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]
