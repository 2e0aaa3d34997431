"""CSV input and the submission file format.

CSV columns are bound by name after reading with a header: a supplied schema would bind
by position, which silently misreads a file whose columns come in another order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bandwise.sources.tables import bind_schema

SUBMISSION_COLUMNS = ("row_id", "price_p05", "price_p95")
SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("price_p05", T.DoubleType()), T.StructField("price_p95", T.DoubleType())]
)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; with ``schema``, columns are selected and cast by name."""
    raw = spark.read.option("header", True).option("inferSchema", schema is None).csv(path)
    if schema is None:
        return raw
    cast = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in raw.columns])
    return bind_schema(cast, schema, path)


def write_submission(pred: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``row_id, price_p05, price_p95`` as CSV with a header, overwriting ``path``.

    Rows are range-sorted by ``row_id`` across files; ``single_file`` funnels the output
    through one task and is meant for small hand-in files only.
    """
    out = pred.select(*SUBMISSION_COLUMNS).orderBy("row_id")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return csv_scan(spark, path, SUBMISSION_SCHEMA)


def write_table_csv(df: DataFrame, path: str) -> str:
    """Export any table as CSV with a header, overwriting."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
