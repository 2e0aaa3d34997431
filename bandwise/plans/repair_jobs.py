"""Jobs that settle on one trustworthy band: corrected unit errors and the teams' consensus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.intervals import midpoint, repair_bounds
from bandwise.operators.joins import sized_broadcast
from bandwise.operators.ranking import checkpointed
from bandwise.session import work_dir
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

#: A band this many times above its product's median was delivered in hundredths of the unit.
UNIT_FACTOR = 10.0
BOUNDS = ["price_p05", "price_p95"]


def mark_unit_errors(history: DataFrame) -> DataFrame:
    """Add ``product_median``, the exact median of the product's midpoints, and ``unit_error``.

    A product has at most one row per date, so its values fit in one task.
    """
    medians = history.groupBy("product_id").agg(F.median(midpoint(*BOUNDS)).alias("product_median"))
    error = (F.col("product_median") > 0) & (midpoint(*BOUNDS) > UNIT_FACTOR * F.col("product_median"))
    return history.join(medians, "product_id").withColumn("unit_error", error)


def corrected_bounds() -> dict[str, Column]:
    """The bounds of marked rows, with unit errors divided by 100."""
    return {c: F.when(F.col("unit_error"), F.col(c) / 100).otherwise(F.col(c)) for c in BOUNDS}


def repair_unit_errors(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Product-days with both bounds 100 times too large, as delivered and corrected.

    The whole current history, with these rows corrected, is written as Parquet to ``out_path``.
    """
    marked = checkpointed(mark_unit_errors(ing.current_history(spark, base_dir)))
    fixed = marked.withColumns(corrected_bounds())
    path = out_path or f"{work_dir(spark, 'repair_unit_errors')}/price_history_current"
    fixed.select(ing.HISTORY_COLUMNS).write.mode("overwrite").parquet(path)
    return marked.where("unit_error").select("product_id", "dt", "product_median", *BOUNDS, *[(F.col(c) / 100).alias(c.replace("price", "fixed")) for c in BOUNDS])


REPAIR_UNIT_ERRORS_SQL = ing.with_current_history(
    ", m AS (SELECT *, median((price_p05 + price_p95) / 2) OVER (PARTITION BY product_id) AS product_median FROM current_history)"
    " SELECT product_id, dt, product_median, price_p05, price_p95, price_p05 / 100 AS fixed_p05, price_p95 / 100 AS fixed_p95"
    " FROM m WHERE product_median > 0 AND (price_p05 + price_p95) / 2 > 10 * product_median"
)


def consensus(submissions: DataFrame, scoring: DataFrame) -> DataFrame:
    """The median band of the teams' latest submissions, for every scoring row of a round that has any.

    A forecast counts if its row occurs once in the submission and its bounds are neither null nor crossed.
    """
    latest = submissions.groupBy("round_id", "team").agg(F.max(F.struct("submitted_at", "submission_id")).alias("l"))
    latest = checkpointed(latest.select("round_id", "team", "l.submission_id"))
    rows = submissions.join(sized_broadcast(latest), ["round_id", "team", "submission_id"])
    once = rows.groupBy("round_id", "submission_id", "row_id").agg(F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in BOUNDS])
    usable = once.where("times = 1 AND price_p05 <= price_p95")
    medians = usable.groupBy("round_id", "row_id").agg(*[F.median(c).alias(c) for c in BOUNDS], F.count(F.lit(1)).alias("forecasts"))
    asked = scoring.select("row_id", "round_id").join(sized_broadcast(latest.select("round_id").distinct()), "round_id", "left_semi")
    lo, hi = repair_bounds(*BOUNDS)
    out = asked.join(medians, ["round_id", "row_id"], "left")
    return out.select("row_id", "round_id", lo.alias("price_p05"), hi.alias("price_p95"), F.coalesce("forecasts", F.lit(0).cast("long")).alias("forecasts"))


def consensus_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """``consensus`` of the submissions under ``base_dir``."""
    return consensus(read_table(spark, base_dir, "band_submissions"), read_table(spark, base_dir, "price_scoring"))


CONSENSUS_FORECAST_SQL = """
WITH subs AS (SELECT * REPLACE (CASE WHEN isnan(price_p05) THEN NULL ELSE price_p05 END AS price_p05,
                                CASE WHEN isnan(price_p95) THEN NULL ELSE price_p95 END AS price_p95) FROM band_submissions),
latest AS (SELECT DISTINCT round_id, team, submission_id FROM subs
           QUALIFY dense_rank() OVER (PARTITION BY round_id, team ORDER BY submitted_at DESC, submission_id DESC) = 1),
counted AS (SELECT s.*, count(*) OVER (PARTITION BY s.round_id, s.submission_id, s.row_id) AS times
            FROM subs AS s JOIN latest AS l USING (round_id, team, submission_id)),
med AS (SELECT round_id, row_id, median(price_p05) AS lo, median(price_p95) AS hi, count(*) AS n
        FROM counted WHERE times = 1 AND price_p05 <= price_p95 GROUP BY ALL),
low AS (SELECT p.row_id, p.round_id, CASE WHEN n > 0 THEN greatest(least(lo, hi), 0.01::DOUBLE) END AS a, hi, coalesce(n, 0) AS forecasts
        FROM price_scoring AS p LEFT JOIN med AS m ON p.round_id = m.round_id AND p.row_id = m.row_id
        WHERE p.round_id IN (SELECT round_id FROM latest))
SELECT row_id, round_id, a AS price_p05, CASE WHEN a IS NOT NULL THEN greatest(hi, a + 0.01::DOUBLE, 0.02::DOUBLE) END AS price_p95, forecasts FROM low
"""
