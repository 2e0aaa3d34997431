"""Fixed schemas of the price-band tables and a reader that binds them by name.

Columns are always bound by name, never by position, and a missing column or one of the
wrong type stops the run. NaN in any floating column is read as null: downstream
aggregates and comparisons then treat it as missing, as the data model requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORY_COLUMNS = ("management_group_id", "first_category_id", "second_category_id", "third_category_id")
WEATHER_COLUMNS = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")
CONTEXT_COLUMNS = ("n_stores",) + WEATHER_COLUMNS
CALENDAR_COLUMNS = ("dow", "day_of_month", "week_of_year", "month")

_D, _I, _L, _S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CONTEXT_FIELDS = [
    ("n_stores", _D),
    ("activity_flag", _I),
    ("holiday_flag", _I),
    ("precpt", _D),
    ("avg_temperature", _D),
    ("avg_humidity", _D),
    ("avg_wind_level", _D),
    ("management_group_id", _L),
    ("first_category_id", _L),
    ("second_category_id", _L),
    ("third_category_id", _L),
    ("dow", _I),
    ("day_of_month", _I),
    ("week_of_year", _I),
    ("month", _I),
]

PRICE_HISTORY_SCHEMA = _struct(
    [("product_id", _S), ("dt", T.DateType()), ("price_p05", _D), ("price_p95", _D)]
    + _CONTEXT_FIELDS
    + [("ingested_at", T.TimestampNTZType())]
)

PRICE_SCORING_SCHEMA = _struct(
    [("row_id", _L), ("round_id", _L), ("product_id", _S), ("dt", T.DateType())] + _CONTEXT_FIELDS
)

SCORING_TRUTH_SCHEMA = _struct([("row_id", _L), ("price_p05", _D), ("price_p95", _D)])

BAND_SUBMISSIONS_SCHEMA = _struct(
    [
        ("submission_id", _L),
        ("round_id", _L),
        ("team", _S),
        ("submitted_at", T.TimestampNTZType()),
        ("row_id", _L),
        ("price_p05", _D),
        ("price_p95", _D),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "price_history": PRICE_HISTORY_SCHEMA,
    "price_scoring": PRICE_SCORING_SCHEMA,
    "scoring_truth": SCORING_TRUTH_SCHEMA,
    "band_submissions": BAND_SUBMISSIONS_SCHEMA,
}

# Stored types that may be read into a wider declared type without loss.
_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
}


class SchemaError(ValueError):
    """A table lacks a required column or stores it with an incompatible type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def bind_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns by name, cast widening types, turn NaN into null.

    Raises :class:`SchemaError` when a column is missing or stored with a type that cannot
    be read as the declared one.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaError(f"{table}: required column {field.name!r} is missing")
        have = stored[field.name]
        want = field.dataType
        if have != want and have not in _WIDENING.get(want, ()):
            raise SchemaError(f"{table}: column {field.name!r} is {have.simpleString()}, expected {want.simpleString()}")
        c = F.col(field.name)
        if have != want:
            c = c.cast(want)
        if isinstance(want, T.DoubleType):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the four project tables from ``base_dir`` with its fixed schema."""
    return bind_schema(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name], name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a project table stored at an explicit path (file or folder of parquet files)."""
    return bind_schema(spark.read.parquet(path), SCHEMAS[name], name)
