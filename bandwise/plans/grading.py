"""Grading of handed-in band forecasts against the observed bands.

A submission answers one round: it should hold a band for every scoring row of that
round. Graded rows are the round's scoring rows that were observed (have a truth row).
A graded row scores its IoU against the truth, or 0 when the submission misses it, gives
it more than once, or gives a null or crossed band.

The scores are assembled without expanding submissions against their rounds: a round can
hold a third of all scoring rows, so joining on ``round_id`` would pile that round onto
one task. Instead submitted rows are reduced per ``(submission_id, row_id)``, joined to
scoring rows and truth on the well-spread ``row_id``, summed per submission, and divided
by the round's graded-row count, which is itself a map-side combined aggregate. Missing
rows are the difference between the round's graded count and the graded rows present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.intervals import iou
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

# Last date of the history; horizon 1 is the day after it.
HISTORY_END = "2024-06-07"


def _tables(spark: SparkSession, base_dir: str):
    subs = read_table(spark, base_dir, "band_submissions")
    scoring = read_table(spark, base_dir, "price_scoring")
    truth = read_table(spark, base_dir, "scoring_truth")
    return subs, scoring, truth


def submission_headers(subs: DataFrame) -> DataFrame:
    """One row per submission: its round, team and hand-in time."""
    return subs.groupBy("submission_id").agg(
        F.min("round_id").alias("round_id"), F.min("team").alias("team"), F.min("submitted_at").alias("submitted_at")
    )


def submitted_rows(subs: DataFrame) -> DataFrame:
    """Per (submission, row_id): its round, how often it was given and, when once, its band."""
    return subs.groupBy("submission_id", "row_id").agg(
        F.min("round_id").alias("sub_round"),
        F.count(F.lit(1)).alias("times"),
        F.first("price_p05").alias("sub_p05"),
        F.first("price_p95").alias("sub_p95"),
    )


def graded_rows(scoring: DataFrame, truth: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Scoring rows that have a truth row, with their round, truth band and any extra columns."""
    cols = [F.col("row_id"), F.col("round_id"), F.col("dt"), F.col("product_id")]
    return scoring.select(*cols, *(extra or [])).join(
        truth.select("row_id", F.col("price_p05").alias("true_p05"), F.col("price_p95").alias("true_p95")), "row_id"
    )


def row_scores(subs: DataFrame, scoring: DataFrame, truth: DataFrame) -> DataFrame:
    """Every distinct submitted row with its grading status and score.

    Columns: ``submission_id, row_id, round_id`` (the submission's), ``graded`` (a graded
    row of the submission's round), ``valid`` (given once with a non-null, uncrossed band),
    ``stray`` (not a scoring row of the round), ``score``, plus the scoring row's ``dt``
    and ``product_id``.
    """
    given = submitted_rows(subs)
    rows = scoring.select("row_id", F.col("round_id").alias("row_round"), "dt", "product_id")
    truth_b = truth.select("row_id", F.col("price_p05").alias("true_p05"), F.col("price_p95").alias("true_p95"))
    joined = given.join(rows, "row_id", "left").join(truth_b, "row_id", "left")
    in_round = F.coalesce(F.col("row_round") == F.col("sub_round"), F.lit(False))
    graded = in_round & F.col("true_p05").isNotNull()
    valid = (
        (F.col("times") == 1)
        & F.col("sub_p05").isNotNull()
        & F.col("sub_p95").isNotNull()
        & (F.col("sub_p05") <= F.col("sub_p95"))
    )
    valid = F.coalesce(valid, F.lit(False))
    score = F.when(graded & valid, iou("true_p05", "true_p95", "sub_p05", "sub_p95")).when(graded, F.lit(0.0))
    return joined.select(
        "submission_id",
        "row_id",
        F.col("sub_round").alias("round_id"),
        graded.alias("graded"),
        valid.alias("valid"),
        (~in_round).alias("stray"),
        score.alias("score"),
        "dt",
        "product_id",
    )


def _round_totals(scoring: DataFrame, truth: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    g = graded_rows(scoring, truth)
    extra = keys or []
    return g.groupBy("round_id", *extra).agg(F.count(F.lit(1)).alias("graded_rows"))


def score_submissions(subs: DataFrame, scoring: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per submission: mean IoU over graded rows and the missing, invalid and stray counts."""
    scores = row_scores(subs, scoring, truth)
    per_sub = scores.groupBy("submission_id").agg(
        F.sum(F.when(F.col("graded"), F.col("score"))).alias("_sum"),
        F.count_if(F.col("graded")).alias("_present"),
        F.count_if(F.col("graded") & ~F.col("valid")).alias("invalid_rows"),
        F.count_if(F.col("stray")).alias("stray_rows"),
    )
    heads = submission_headers(subs)
    totals = _round_totals(scoring, truth)
    out = heads.join(per_sub, "submission_id", "left").join(totals, "round_id", "left")
    graded_n = F.coalesce(F.col("graded_rows"), F.lit(0)).cast("long")
    return out.select(
        "submission_id",
        "round_id",
        "team",
        "submitted_at",
        F.when(graded_n > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / graded_n).alias("iou"),
        graded_n.alias("graded_rows"),
        (graded_n - F.coalesce(F.col("_present"), F.lit(0))).cast("long").alias("missing_rows"),
        F.coalesce(F.col("invalid_rows"), F.lit(0)).cast("long").alias("invalid_rows"),
        F.coalesce(F.col("stray_rows"), F.lit(0)).cast("long").alias("stray_rows"),
    )


def team_leaderboard(scored: DataFrame) -> DataFrame:
    """Best submission per (round, team) and the team's rank within the round.

    ``scored`` is the output of :func:`score_submissions`. The ranking windows run over
    one row per (round, team), a table the size of the number of entries, not of the data.
    """
    best = scored.groupBy("round_id", "team").agg(
        F.min_by(
            F.struct("submission_id", "iou"),
            F.struct(F.when(F.col("iou").isNull(), 1).otherwise(0), -F.coalesce("iou", F.lit(0.0)), "submitted_at", "submission_id"),
        ).alias("_b"),
        F.count_distinct("submission_id").alias("submissions"),
    )
    best = best.select("round_id", "team", F.col("_b.submission_id").alias("best_submission_id"), F.col("_b.iou").alias("best_iou"), "submissions")
    rank = F.rank().over(Window.partitionBy("round_id").orderBy(F.desc_nulls_last("best_iou")))
    return best.select("round_id", "team", rank.cast("int").alias("rank"), "best_submission_id", "best_iou", "submissions")


def interval_iou_pairs(subs: DataFrame, truth: DataFrame) -> DataFrame:
    """Row IoU for submitted rows given once, with both bounds, and observed."""
    once = submitted_rows(subs).where(
        (F.col("times") == 1) & F.col("sub_p05").isNotNull() & F.col("sub_p95").isNotNull()
    )
    t = truth.select("row_id", F.col("price_p05").alias("true_p05"), F.col("price_p95").alias("true_p95"))
    return once.join(t, "row_id").select(
        "submission_id", "row_id", iou("true_p05", "true_p95", "sub_p05", "sub_p95").alias("iou")
    )


def _split_scores(subs: DataFrame, scoring: DataFrame, truth: DataFrame, key: str, key_expr_scores: Column, key_expr_rows: Column):
    scores = row_scores(subs, scoring, truth).where(F.col("graded")).withColumn(key, key_expr_scores)
    per = scores.groupBy("submission_id", key).agg(F.sum("score").alias("_sum"))
    g = graded_rows(scoring, truth).withColumn(key, key_expr_rows)
    totals = g.groupBy("round_id", key).agg(F.count(F.lit(1)).alias("graded_rows"))
    heads = submission_headers(subs).select("submission_id", "round_id")
    expected = heads.join(totals, "round_id")
    out = expected.join(per, ["submission_id", key], "left")
    return out.select(
        "submission_id",
        key,
        F.col("graded_rows").cast("long").alias("graded_rows"),
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("graded_rows")).alias("iou"),
    )


def forecast_error_by_horizon(subs: DataFrame, scoring: DataFrame, truth: DataFrame, history_end: str = HISTORY_END) -> DataFrame:
    """Mean score per submission and days ahead of the last history date."""
    h = F.datediff(F.col("dt"), F.lit(history_end).cast("date")).cast("int")
    return _split_scores(subs, scoring, truth, "horizon", h, h)


def new_product_scores(subs: DataFrame, scoring: DataFrame, truth: DataFrame, history: DataFrame) -> DataFrame:
    """Mean score per submission for products with history (``known``) and without (``new``)."""
    known = history.select("product_id").distinct().withColumn("_known", F.lit(True))
    scoring_k = scoring.join(known, "product_id", "left")
    cohort = F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("known"))
    scores_base = row_scores(subs, scoring_k.drop("_known"), truth).join(known, "product_id", "left")
    per = scores_base.where(F.col("graded")).withColumn("cohort", cohort).groupBy("submission_id", "cohort").agg(
        F.sum("score").alias("_sum")
    )
    g = graded_rows(scoring_k, truth, [F.col("_known")]).withColumn("cohort", cohort)
    totals = g.groupBy("round_id", "cohort").agg(F.count(F.lit(1)).alias("graded_rows"))
    heads = submission_headers(subs).select("submission_id", "round_id")
    out = heads.join(totals, "round_id").join(per, ["submission_id", "cohort"], "left")
    return out.select(
        "submission_id",
        "cohort",
        F.col("graded_rows").cast("long").alias("graded_rows"),
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("graded_rows")).alias("iou"),
    )


# ---------------------------------------------------------------- jobs


def score_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_submissions(*_tables(spark, base_dir))


def team_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_leaderboard(score_submissions(*_tables(spark, base_dir)))


def interval_iou_job(spark: SparkSession, base_dir: str) -> DataFrame:
    subs, _, truth = _tables(spark, base_dir)
    return interval_iou_pairs(subs, truth)


def forecast_error_by_horizon_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_error_by_horizon(*_tables(spark, base_dir))


def new_product_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    subs, scoring, truth = _tables(spark, base_dir)
    return new_product_scores(subs, scoring, truth, ing.current_history(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

ROW_SCORES_SQL = """
subs AS (SELECT submission_id, round_id, team, submitted_at, row_id,
                CASE WHEN isnan(price_p05) THEN NULL ELSE price_p05 END AS price_p05,
                CASE WHEN isnan(price_p95) THEN NULL ELSE price_p95 END AS price_p95 FROM band_submissions),
heads AS (SELECT submission_id, first(round_id) AS round_id, first(team) AS team, min(submitted_at) AS submitted_at
          FROM subs GROUP BY submission_id),
given AS (SELECT submission_id, row_id, count(*) AS times, first(price_p05) AS sp05, first(price_p95) AS sp95
          FROM subs GROUP BY submission_id, row_id),
graded AS (SELECT s.row_id, s.round_id, s.dt, s.product_id, t.price_p05 AS tlo, t.price_p95 AS thi
           FROM price_scoring AS s JOIN scoring_truth AS t ON s.row_id = t.row_id),
expected AS (SELECT h.submission_id, g.* FROM heads AS h JOIN graded AS g ON g.round_id = h.round_id),
rowscore AS (
  SELECT e.*, gv.times, gv.sp05, gv.sp95,
         CASE WHEN gv.times IS NULL THEN 0.0
              WHEN gv.times = 1 AND gv.sp05 IS NOT NULL AND gv.sp95 IS NOT NULL AND gv.sp05 <= gv.sp95 THEN
                greatest(0.0, least(e.thi + 1e-6, gv.sp95 + 1e-6) - greatest(e.tlo - 1e-6, gv.sp05 - 1e-6))
                / greatest((e.thi + 1e-6 - (e.tlo - 1e-6)) + (gv.sp95 + 1e-6 - (gv.sp05 - 1e-6))
                           - greatest(0.0, least(e.thi + 1e-6, gv.sp95 + 1e-6) - greatest(e.tlo - 1e-6, gv.sp05 - 1e-6)), 1e-6)
              ELSE 0.0 END AS score,
         gv.times IS NULL AS missing,
         gv.times IS NOT NULL AND NOT (gv.times = 1 AND gv.sp05 IS NOT NULL AND gv.sp95 IS NOT NULL AND gv.sp05 <= gv.sp95) AS invalid
  FROM expected AS e LEFT JOIN given AS gv ON gv.submission_id = e.submission_id AND gv.row_id = e.row_id)"""

SCORE_SUBMISSIONS_SQL = f"""
WITH {ROW_SCORES_SQL},
stray AS (SELECT g.submission_id, count(*) AS stray_rows FROM given AS g JOIN heads AS h USING (submission_id)
          LEFT JOIN price_scoring AS s ON s.row_id = g.row_id AND s.round_id = h.round_id
          WHERE s.row_id IS NULL GROUP BY g.submission_id),
agg AS (SELECT submission_id, avg(score) AS iou, count(*) AS graded_rows, count(*) FILTER (WHERE missing) AS missing_rows,
               count(*) FILTER (WHERE invalid) AS invalid_rows FROM rowscore GROUP BY submission_id)
SELECT h.submission_id, h.round_id, h.team, h.submitted_at, a.iou, coalesce(a.graded_rows, 0) AS graded_rows,
       coalesce(a.missing_rows, 0) AS missing_rows, coalesce(a.invalid_rows, 0) AS invalid_rows,
       coalesce(st.stray_rows, 0) AS stray_rows
FROM heads AS h LEFT JOIN agg AS a USING (submission_id) LEFT JOIN stray AS st USING (submission_id)
"""

TEAM_LEADERBOARD_SQL = f"""
WITH scored AS ({SCORE_SUBMISSIONS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY round_id, team ORDER BY iou DESC NULLS LAST, submitted_at, submission_id) AS rn,
                  count(DISTINCT submission_id) OVER (PARTITION BY round_id, team) AS submissions FROM scored),
best AS (SELECT round_id, team, submission_id AS best_submission_id, iou AS best_iou, submissions FROM ranked WHERE rn = 1)
SELECT round_id, team, CAST(rank() OVER (PARTITION BY round_id ORDER BY best_iou DESC NULLS LAST) AS INTEGER) AS rank,
       best_submission_id, best_iou, submissions FROM best
"""

INTERVAL_IOU_SQL = f"""
WITH {ROW_SCORES_SQL}
SELECT g.submission_id, g.row_id,
       greatest(0.0, least(t.price_p95 + 1e-6, g.sp95 + 1e-6) - greatest(t.price_p05 - 1e-6, g.sp05 - 1e-6))
       / greatest((t.price_p95 + 1e-6 - (t.price_p05 - 1e-6)) + (g.sp95 + 1e-6 - (g.sp05 - 1e-6))
                  - greatest(0.0, least(t.price_p95 + 1e-6, g.sp95 + 1e-6) - greatest(t.price_p05 - 1e-6, g.sp05 - 1e-6)), 1e-6) AS iou
FROM given AS g JOIN scoring_truth AS t ON t.row_id = g.row_id
WHERE g.times = 1 AND g.sp05 IS NOT NULL AND g.sp95 IS NOT NULL
"""

FORECAST_ERROR_BY_HORIZON_SQL = f"""
WITH {ROW_SCORES_SQL}
SELECT submission_id, CAST(dt - DATE '{HISTORY_END}' AS INTEGER) AS horizon, count(*) AS graded_rows, avg(score) AS iou
FROM rowscore GROUP BY 1, 2
"""

NEW_PRODUCT_SCORES_SQL = ing.with_current_history(
    f""", {ROW_SCORES_SQL}
SELECT submission_id, CASE WHEN product_id IN (SELECT product_id FROM current_history) THEN 'known' ELSE 'new' END AS cohort,
       count(*) AS graded_rows, avg(score) AS iou
FROM rowscore GROUP BY 1, 2
"""
)


def forecast_quality(forecast: DataFrame, truth: DataFrame) -> DataFrame:
    """One row grading a forecast (one band per ``row_id``) against every truth row.

    ``mean_iou`` averages the row IoU over all truth rows, a truth row without a complete
    forecast band scoring 0; ``coverage`` is the share of truth rows whose observed band
    lies inside the forecast band; ``mean_width`` and ``mean_true_width`` average the
    widths over rows with a forecast. The join is on ``row_id``, which is unique in both.
    """
    pred = forecast.select("row_id", F.col("price_p05").alias("f05"), F.col("price_p95").alias("f95"))
    rows = truth.select("row_id", F.col("price_p05").alias("t05"), F.col("price_p95").alias("t95")).join(pred, "row_id", "left")
    has = F.col("f05").isNotNull() & F.col("f95").isNotNull()
    inside = has & (F.col("f05") <= F.col("t05")) & (F.col("t95") <= F.col("f95"))
    return rows.agg(
        F.count(F.lit(1)).alias("truth_rows"),
        F.count_if(has).alias("forecast_rows"),
        F.count_if(~has).alias("missing"),
        F.avg(F.coalesce(iou("t05", "t95", "f05", "f95"), F.lit(0.0))).alias("mean_iou"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.when(has, F.col("f95") - F.col("f05"))).alias("mean_width"),
        F.avg(F.when(has, F.col("t95") - F.col("t05"))).alias("mean_true_width"),
    )
