"""Jobs that tell effects from chance: what context does to a product's band, and how sure a team's lead is."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.intervals import midpoint, relative_width
from bandwise.operators.joins import sized_broadcast
from bandwise.operators.ranking import checkpointed
from bandwise.plans import grading
from bandwise.plans.repair_jobs import BOUNDS, corrected_bounds, mark_unit_errors
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

# ---------------------------------------------------------------- effects of context

DRIVERS = ["activity_flag", "holiday_flag", "n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level"]
EFFECT_SCHEMA = "outcome string, driver string, effect double, std_error double, rows long, products long"


def within_effects(df: DataFrame, group: str, drivers: Sequence[str], outcomes: Sequence[str]) -> list[tuple]:
    """Least-squares effects of ``drivers`` on each outcome with one constant per group.

    Returns (outcome, driver, effect, standard error clustered by group, rows, groups). Effect and
    error are None for a driver that the rows don't determine. ``df`` must hold no nulls. Every group
    is reduced to its sums of products around its own means, so only matrices over the drivers reach the driver process.
    """
    k = range(len(drivers))
    pairs = [(i, j) for i in k for j in k if i <= j]
    n = F.count(F.lit(1))
    inner = [(F.covar_pop(drivers[i], drivers[j]) * n).alias(f"x{i}_{j}") for i, j in pairs]
    outer = [(F.covar_pop(drivers[i], y) * n).alias(f"y{o}_{i}") for o, y in enumerate(outcomes) for i in k]
    # Rounding leaves tiny sums where a driver is constant.
    flat = [F.when(F.min(d) == F.max(d), 0).otherwise(1).alias(f"varies{i}") for i, d in enumerate(drivers)]
    sums = df.groupBy(group).agg(n.alias("n"), *inner, *outer, *flat)
    sums = sums.withColumns({f"x{i}_{j}": F.col(f"x{i}_{j}") * F.col(f"varies{i}") * F.col(f"varies{j}") for i, j in pairs})
    sums = checkpointed(sums.withColumns({f"y{o}_{i}": F.col(f"y{o}_{i}") * F.col(f"varies{i}") for o in range(len(outcomes)) for i in k}))
    names = [c for c in sums.columns if c[0] in "xy"]
    total = sums.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in names]).first()

    a = np.array([[total[f"x{min(i, j)}_{max(i, j)}"] for j in k] for i in k])
    scale = np.where(np.diag(a) > 0, np.sqrt(np.diag(a)), 1.0)
    values, vectors = np.linalg.eigh(a / np.outer(scale, scale))
    kept = values > 1e-9
    undetermined = (np.abs(vectors[:, ~kept]) > 1e-6).any(axis=1)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T / np.outer(scale, scale)

    betas = [inverse @ [total[f"y{o}_{i}"] for i in k] for o in range(len(outcomes))]
    left = {f"u{o}_{i}": F.col(f"y{o}_{i}") - sum(F.col(f"x{min(i, j)}_{max(i, j)}") * float(b[j]) for j in k) for o, b in enumerate(betas) for i in k}
    spread = sums.select(*[c.alias(name) for name, c in left.items()])
    meat = spread.agg(*[F.coalesce(F.sum(F.col(f"u{o}_{i}") * F.col(f"u{o}_{j}")), F.lit(0.0)).alias(f"m{o}_{i}_{j}") for o in range(len(outcomes)) for i, j in pairs]).first()
    out = []
    for o, y in enumerate(outcomes):
        m = np.array([[meat[f"m{o}_{min(i, j)}_{max(i, j)}"] for j in k] for i in k])
        errors = np.sqrt(np.maximum(np.diag(inverse @ m @ inverse), 0))
        out += [(y, d, *((None, None) if undetermined[i] else (float(betas[o][i]), float(errors[i]))), total["n"] or 0, total["groups"]) for i, d in enumerate(drivers)]
    return out


def context_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How promotions, holidays, coverage and weather move a product's price level and band width.

    ``level`` is the logarithm of the band's middle, ``width`` the band's width relative to it. Products
    are compared only with themselves; unit errors are corrected, and rows without a valid band or a driver are left out.
    """
    history = checkpointed(ing.current_history(spark, base_dir, DRIVERS))
    rows = mark_unit_errors(history).withColumns(corrected_bounds()).where("0 < price_p05 AND price_p05 <= price_p95").dropna(subset=DRIVERS)
    rows = rows.select("product_id", *[F.col(d).cast("double").alias(d) for d in DRIVERS], F.log(midpoint(*BOUNDS)).alias("level"), relative_width(*BOUNDS).alias("width"))
    return spark.createDataFrame(within_effects(rows, "product_id", DRIVERS, ["level", "width"]), EFFECT_SCHEMA)


# ---------------------------------------------------------------- certainty of the leaderboard


def lead_confidence(subs: DataFrame, scoring: DataFrame, truth: DataFrame) -> DataFrame:
    """For every team but its round's leader: the gap between their best submissions and its standard error.

    Rows of one product share their errors, so the error is computed over products. It is null for a
    single product; ``z`` is null then too, and where the error is 0. Scores are summed per product and submission
    first; the only lists built are those of one product's sums, one for each team of its round.
    """
    scored = checkpointed(grading.score_submissions(subs, scoring, truth).where("graded_rows > 0"))
    best = grading.team_leaderboard(scored).select("round_id", "team", F.col("best_submission_id").alias("submission_id"), "best_iou")
    best = checkpointed(best.join(scored.select("submission_id", "submitted_at", "graded_rows"), "submission_id"))
    first = F.min_by(F.struct("submission_id", "team", "best_iou"), F.struct(-F.col("best_iou"), "submitted_at", "submission_id"))
    pairs = best.join(best.groupBy("round_id").agg(first.alias("l")), "round_id").where("team <> l.team")
    pairs = pairs.select("round_id", "team", "submission_id", "graded_rows", F.col("l.team").alias("leader"), F.col("l.submission_id").alias("lead_id"), (F.col("l.best_iou") - F.col("best_iou")).alias("gap"))
    against = pairs.groupBy("round_id").agg(F.collect_list(F.struct("team", "submission_id", "leader", "lead_id", "gap", "graded_rows")).alias("teams"))

    entered = subs.join(sized_broadcast(best.select("submission_id")), "submission_id", "left_semi")
    sums = grading.row_scores(entered, scoring, truth).where("graded").groupBy("round_id", "product_id", "submission_id").agg(F.sum("score").alias("score"), F.lit(0).cast("long").alias("n"))
    counts = grading.graded_rows(scoring, truth).groupBy("round_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    both = sums.unionByName(counts, allowMissingColumns=True).groupBy("round_id", "product_id")
    given = F.when(F.col("submission_id").isNotNull(), F.struct("submission_id", "score"))
    products = both.agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(given)).alias("scores"))
    each = products.join(sized_broadcast(against), "round_id").select("round_id", "n", "scores", F.inline("teams"))
    score = lambda c: F.coalesce(F.col("scores")[F.col(c)], F.lit(0.0))
    apart = score("lead_id") - score("submission_id") - F.col("gap") * F.col("n")
    out = each.groupBy("round_id", "team", "leader", "gap", "graded_rows").agg(F.sum(apart * apart).alias("s"), F.count(F.lit(1)).alias("products"))
    error = F.sqrt(F.try_divide(F.col("products"), F.col("products") - 1) * F.col("s")) / F.col("graded_rows")
    return out.withColumn("std_error", error).select("round_id", "team", "leader", "gap", "std_error", F.try_divide("gap", "std_error").alias("z"), "graded_rows", "products")


def leaderboard_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """``lead_confidence`` of the submissions under ``base_dir``."""
    return lead_confidence(*[read_table(spark, base_dir, t) for t in ("band_submissions", "price_scoring", "scoring_truth")])


LEADERBOARD_CONFIDENCE_SQL = f"""
WITH scored AS ({grading.SCORE_SUBMISSIONS_SQL}), {grading.ROW_SCORES_SQL},
best AS (SELECT * FROM scored WHERE graded_rows > 0
         QUALIFY row_number() OVER (PARTITION BY round_id, team ORDER BY iou DESC, submitted_at, submission_id) = 1),
lead AS (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY iou DESC, submitted_at, submission_id) = 1),
d AS (SELECT b.round_id, b.team, l.team AS leader, x.product_id, y.score - x.score AS d,
             avg(y.score - x.score) OVER (PARTITION BY b.round_id, b.team) AS gap
      FROM best AS b JOIN lead AS l ON b.round_id = l.round_id AND b.team <> l.team
      JOIN rowscore AS x ON x.submission_id = b.submission_id JOIN rowscore AS y ON y.submission_id = l.submission_id AND y.row_id = x.row_id),
p AS (SELECT round_id, team, leader, product_id, any_value(gap) AS gap, sum(d - gap) AS s, count(*) AS n FROM d GROUP BY ALL),
t AS (SELECT round_id, team, leader, any_value(gap) AS gap, sum(n)::BIGINT AS graded_rows, count(*) AS products, sum(s * s) AS s FROM p GROUP BY ALL),
e AS (SELECT *, CASE WHEN products > 1 THEN sqrt(products / (products - 1) * s) / graded_rows END AS std_error FROM t)
SELECT round_id, team, leader, gap, std_error, CASE WHEN std_error > 0 THEN gap / std_error END AS z, graded_rows, products FROM e
"""
