"""Curation of the raw band feed into the current history.

The feed holds repeats, corrections, late and unusable records. The current history keeps,
per ``(product_id, dt)``, the usable record with the latest ``ingested_at``; ties go to the
greater ``price_p95``, then ``price_p05``, then to the record that is greatest over the
remaining columns, which makes the choice deterministic. Unusable records (null ``dt``
or bound; NaN already read as null) go to quarantine with their reasons.

The winner is chosen with a ``max`` over a struct whose leading fields are the ordering
keys. That is an aggregate, so Spark combines copies map-side before the shuffle: a key
delivered a huge number of times costs one row per map task, not one task holding all of
them. Because ``max`` is associative, commutative and idempotent, applying the feed in
several deliveries, in any order or more than once, yields the same table as one run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.sources.tables import PRICE_HISTORY_SCHEMA, read_path, read_table, table_path

HISTORY_COLUMNS = [f.name for f in PRICE_HISTORY_SCHEMA.fields]
KEY = ["product_id", "dt"]
ORDERING = ["ingested_at", "price_p95", "price_p05"]
#: Calendar parts that curation computes from ``dt``.
CALENDAR = ["dow", "day_of_month", "month"]
_REST = [c for c in HISTORY_COLUMNS if c not in KEY + ORDERING + CALENDAR]


def unusable_reason() -> Column:
    """Comma-separated reasons a feed record cannot be used; null when it is usable."""
    reasons = F.concat_ws(
        ",",
        F.when(F.col("dt").isNull(), F.lit("null_dt")),
        F.when(F.col("price_p05").isNull(), F.lit("null_price_p05")),
        F.when(F.col("price_p95").isNull(), F.lit("null_price_p95")),
    )
    return F.when(reasons != "", reasons)


def is_usable() -> Column:
    return F.col("dt").isNotNull() & F.col("price_p05").isNotNull() & F.col("price_p95").isNotNull()


def recompute_calendar(df: DataFrame) -> DataFrame:
    """Set ``dow`` (Monday = 0), ``day_of_month`` and ``month`` from ``dt``."""
    return df.withColumns(
        {
            "dow": F.weekday("dt").cast("int"),
            "day_of_month": F.dayofmonth("dt").cast("int"),
            "month": F.month("dt").cast("int"),
        }
    )


def latest_per_key(records: DataFrame, context: Sequence[str] | None = None) -> DataFrame:
    """Keep the winning record per ``(product_id, dt)`` among usable records.

    ``context`` names the columns wanted beside the key, delivery time and bounds (all by
    default). Spark can't prune fields of a maximum over structs, so leaving columns out
    here is what keeps them out of the scan and the shuffle.
    """
    picked = ORDERING + [c for c in _REST if context is None or c in context]
    latest = records.groupBy(*KEY).agg(F.max(F.struct(*picked)).alias("w"))
    return latest.select(*[c if c in KEY else F.col(f"w.{c}").alias(c) for c in HISTORY_COLUMNS if c in KEY + picked])


def curate(feed: DataFrame, context: Sequence[str] | None = None) -> DataFrame:
    """Current history from feed records already bound to the history schema.

    It has the key, bounds, delivery time, calendar parts and the columns in ``context``.
    """
    out = recompute_calendar(latest_per_key(feed.where(is_usable()), context))
    return out.select(*[c for c in HISTORY_COLUMNS if c in out.columns])


def quarantine(feed: DataFrame) -> DataFrame:
    """Unusable feed records with a ``reason`` column."""
    return feed.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())


@dataclass
class IngestResult:
    """Outputs of one curation run; all lazy until written or counted."""

    current: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def ingest(feed: DataFrame) -> IngestResult:
    """Curate a bound feed: current history, quarantine and the run's record counts.

    ``counts`` has one row per measure: ``read``, ``usable``, ``quarantined``, ``kept``
    and ``superseded`` (usable records, repeats included, that another one replaces).
    """
    current = curate(feed)
    return IngestResult(current=current, quarantined=quarantine(feed), counts=run_counts(feed, current))


def run_counts(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Record counts of a curation run: ``read``, ``usable``, ``quarantined``, ``kept``, ``superseded``.

    Pass the written current table as ``current`` to count it from storage instead of
    curating the feed again.
    """
    none = F.lit(0).cast("long")
    seen = feed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(is_usable()).alias("usable"),
        F.count_if(~is_usable()).alias("quarantined"),
    ).withColumn("kept", none)
    kept = current.agg(F.count(F.lit(1)).alias("kept")).select(none.alias("read"), none.alias("usable"), none.alias("quarantined"), "kept")
    totals = seen.unionByName(kept).agg(*[F.sum(c).alias(c) for c in ("read", "usable", "quarantined", "kept")])
    totals = totals.withColumn("superseded", F.col("usable") - F.col("kept"))
    return totals.unpivot([], totals.columns, "measure", "records")


def write_ingest(result: IngestResult, out_dir: str) -> dict[str, str]:
    """Write the current history and the quarantine as parquet tables, overwriting."""
    paths = {"current": f"{out_dir}/price_history_current", "quarantine": f"{out_dir}/price_history_quarantine"}
    result.current.write.mode("overwrite").parquet(paths["current"])
    result.quarantined.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def current_history(spark: SparkSession, base_dir: str, context: Sequence[str] | None = None) -> DataFrame:
    """The current history of ``<base_dir>/price_history.parquet``, computed lazily.

    Reads only the columns in ``context`` beside key, bounds and delivery time, if given.
    """
    return curate(read_table(spark, base_dir, "price_history"), context)


def materialized_history(spark: SparkSession, base_dir: str, context: Sequence[str] | None = None) -> DataFrame:
    """The current history written once to the shared checkpoint folder.

    For jobs that read the history in several passes (a split, medians, per-product state,
    model fits): the deduplicating shuffle then runs once instead of once per pass, and a
    lost executor costs a re-read of the written table, not a re-curation of the feed.
    """
    from bandwise.operators.ranking import checkpointed

    return checkpointed(current_history(spark, base_dir, context))


def history_as_of(feed: DataFrame, as_of: str = "2024-05-09 00:00:00") -> DataFrame:
    """The current history as it was known at ``as_of``: only records ingested by then count."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return curate(feed.where(F.col("ingested_at") <= cutoff))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_history")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a written current-history table back with its schema."""
    return read_path(spark, path, "price_history")


__all__ = [
    "HISTORY_COLUMNS",
    "IngestResult",
    "current_history",
    "curate",
    "history_as_of",
    "ingest",
    "latest_per_key",
    "materialized_history",
    "quarantine",
    "read_current",
    "read_feed",
    "run_counts",
    "recompute_calendar",
    "table_path",
    "write_ingest",
]


def _nan_free(cols: list[str], doubles: set[str]) -> str:
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in doubles else c for c in cols)


_DOUBLES = {f.name for f in PRICE_HISTORY_SCHEMA.fields if f.dataType.typeName() == "double"}

# The feed with NaN read as null, in DuckDB SQL over a view named price_history.
FEED_SQL = f"SELECT {_nan_free(HISTORY_COLUMNS, _DOUBLES)} FROM price_history"

# Order of records within a key, best first: the same total order curation's max uses.
WINNER_ORDER_SQL = ", ".join([f"{c} DESC NULLS LAST" for c in ORDERING + _REST])

# The current history in DuckDB SQL: the reference statement of what curation keeps.
CURRENT_HISTORY_SQL = f"""
SELECT product_id, dt, price_p05, price_p95, n_stores, activity_flag, holiday_flag, precpt,
       avg_temperature, avg_humidity, avg_wind_level, management_group_id, first_category_id,
       second_category_id, third_category_id,
       CAST(isodow(dt) - 1 AS INTEGER) AS dow, CAST(dayofmonth(dt) AS INTEGER) AS day_of_month,
       week_of_year, CAST(month(dt) AS INTEGER) AS month, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, dt ORDER BY {WINNER_ORDER_SQL}) AS rn
  FROM ({FEED_SQL}) AS f
  WHERE dt IS NOT NULL AND price_p05 IS NOT NULL AND price_p95 IS NOT NULL
) AS ranked
WHERE rn = 1
"""


def with_current_history(sql: str) -> str:
    """Prefix a DuckDB statement with the ``feed`` and ``current_history`` views."""
    return f"WITH feed AS ({FEED_SQL}), current_history AS ({CURRENT_HISTORY_SQL}) {sql}"
