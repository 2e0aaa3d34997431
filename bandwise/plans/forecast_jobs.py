"""Quantile-model forecasts of price bands.

The end-to-end forecast has these steps:

1. split the current history at a fixed date;
2. build training features on the earlier rows and fit one pinball-loss model per bound,
   each starting from the row's previous value of its bound;
3. serve the later rows from the earlier rows' state, predict, repair, and choose the
   calibration (midpoint shift, width multiplier) that maximises holdout IoU, preferring
   the candidate nearest to neutral among those within 0.001 of the best;
4. refit both models on all history;
5. serve the scoring rows (category widths and the median width still from the training
   split), predict, repair, calibrate and write the submission.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.intervals import calibrate_bounds, repair_bounds
from bandwise.operators import boosting
from bandwise.operators import calibration as cal
from bandwise.operators.cleaning import DEFAULT_CUTOFF, time_split, train_rows, validation_rows
from bandwise.operators.isolation import flag_isolated
from bandwise.operators.ranking import checkpointed
from bandwise.operators.stats import split_summary
from bandwise.plans import features as fe
from bandwise.session import work_dir
from bandwise.sources import ingest as ing
from bandwise.sources.csv_io import write_submission
from bandwise.sources.tables import read_table


# Each bound's model starts from the row's previous value of that bound, so the trees
# learn how a band departs from the last known one (see operators.boosting).
MODEL_OFFSETS = {"low_offset": "price_p05_lag1", "high_offset": "price_p95_lag1"}


def fit_models(tf: fe.TrainingFeatures, features: list[str] = fe.MODEL_FEATURES, **params):
    """Models of both bounds from the training columns named in ``features``."""
    feats = checkpointed(tf.features)
    return boosting.fit_bounds(feats, features, **{**MODEL_OFFSETS, **params})


def predict_bands(served: DataFrame, low, high) -> DataFrame:
    """Add raw ``pred_p05`` and ``pred_p95`` (may cross)."""
    return high.predict(low.predict(served, "pred_p05"), "pred_p95")


def repaired_predictions(served: DataFrame, low, high) -> DataFrame:
    pred = predict_bands(served, low, high)
    lo, hi = repair_bounds("pred_p05", "pred_p95")
    return pred.withColumns({"pred_p05": lo, "pred_p95": hi})


def backtest(history: DataFrame, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None, **params):
    """Fit on rows before ``cutoff``, score the rest for all candidates.

    Writes rows and date range of both splits to ``splits`` and the predictions to ``holdout``,
    under ``out_dir`` or a folder of the run's own.

    Returns ``(choice, grid, split_state, holdout)``; ``choice`` is one row of
    ``mid_shift, width_mult, iou, best_iou``.
    """
    train, val = train_rows(history, cutoff), validation_rows(history, cutoff)
    spark = history.sparkSession
    out = out_dir or work_dir(spark, "backtest")
    split_summary(time_split(history, cutoff)).write.mode("overwrite").parquet(f"{out}/splits")
    tf = fe.training_features(train)
    low, high = fit_models(tf, **params)
    state = fe.fit_serving_state(tf)
    served = fe.serving_features(val, state, keep=["product_id", "dt", "price_p05", "price_p95"])
    holdout = repaired_predictions(served, low, high).select("price_p05", "price_p95", "pred_p05", "pred_p95")
    holdout.write.mode("overwrite").parquet(f"{out}/holdout")
    holdout = spark.read.schema(holdout.schema).parquet(f"{out}/holdout")
    grid = checkpointed(cal.calibration_grid(holdout))
    robust = cal.robust_candidate(grid)
    best = grid.agg(F.max("iou").alias("best_iou"))
    choice = robust.select("mid_shift", "width_mult", "iou", F.lit(best.first()["best_iou"]).cast("double").alias("best_iou"))
    return choice, grid, state, holdout


def backtest_calibration(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The calibration chosen on the holdout for the quantile-model forecast."""
    choice, _, _, _ = backtest(ing.materialized_history(spark, base_dir), **params)
    return choice


def _fit_all_history(history: DataFrame, **params):
    tf = fe.training_features(history)
    low, high = fit_models(tf, **params)
    return tf, low, high


def forecast(history: DataFrame, scoring: DataFrame, cutoff: str = DEFAULT_CUTOFF, **params) -> DataFrame:
    """One calibrated band per scoring row.

    The backtest and the refit on all history do not depend on each other until the
    calibration is applied, so they are submitted as two concurrent job streams; the
    cluster then fills slots one stream leaves idle between its short stages.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        tested = pool.submit(backtest, history, cutoff, **params)
        refit = pool.submit(_fit_all_history, history, **params)
        choice, _, split_state, _ = tested.result()
        tf, low, high = refit.result()
    c = choice.first()
    state = fe.with_split_widths(fe.fit_serving_state(tf), split_state)
    served = fe.serving_features(scoring, state)
    pred = repaired_predictions(served, low, high)
    lo, hi = calibrate_bounds("pred_p05", "pred_p95", float(c["mid_shift"]), float(c["width_mult"]))
    return pred.select("row_id", lo.alias("price_p05"), hi.alias("price_p95"))


def forecast_intervals(spark: SparkSession, base_dir: str, out_path: str | None = None, **params) -> DataFrame:
    """End-to-end forecast of the scoring rows; the submission CSV is written to ``out_path``."""
    from bandwise.session import work_dir

    history = ing.materialized_history(spark, base_dir)
    scoring = read_table(spark, base_dir, "price_scoring")
    out = checkpointed(forecast(history, scoring, **params))
    write_submission(out, out_path or f"{work_dir(spark, 'forecast_intervals')}/submission")
    return out


def predict_interval(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Raw predictions for scoring rows from models fitted on all history."""
    history = ing.materialized_history(spark, base_dir)
    tf = fe.training_features(history)
    low, high = fit_models(tf, **params)
    served = fe.serving_features(read_table(spark, base_dir, "price_scoring"), fe.fit_serving_state(tf))
    return predict_bands(served, low, high).select("row_id", "pred_p05", "pred_p95")


def quantile_boost_fit(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Fit both bound models on the training split and report their fit quality."""
    tf = fe.training_features(train_rows(ing.materialized_history(spark, base_dir)))
    feats = checkpointed(tf.features)
    low, high = boosting.fit_bounds(feats, fe.MODEL_FEATURES, **{**MODEL_OFFSETS, **params})
    return boosting.model_summary(low, feats, "price_p05", "price_p05").unionByName(
        boosting.model_summary(high, feats, "price_p95", "price_p95")
    )


def training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.training_features(ing.materialized_history(spark, base_dir)).features


def serving_features(spark: SparkSession, base_dir: str) -> DataFrame:
    tf = fe.training_features(ing.materialized_history(spark, base_dir))
    return fe.serving_features(read_table(spark, base_dir, "price_scoring"), fe.fit_serving_state(tf))


def isolation_forest(spark: SparkSession, base_dir: str, contamination: float = 0.01) -> DataFrame:
    """Anomaly score and 1% flag of every history row by band, width, stores and temperature."""
    from bandwise.operators.isolation import fit_isolation_forest

    hist = ing.current_history(spark, base_dir, ["n_stores", "avg_temperature"]).withColumn("price_range", F.col("price_p95") - F.col("price_p05"))
    hist = checkpointed(hist)
    forest = fit_isolation_forest(hist, fe.ANOMALY_FEATURES, ["product_id", "dt"], seed=322)
    return flag_isolated(hist, forest, contamination).select("product_id", "dt", "score", "is_anomaly")


def forecast_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quantile-model forecast and the calibrated last-band forecast, graded side by side.

    Both forecasts are built from the tables under ``base_dir`` (and written as
    submissions, as their jobs do) and graded against ``scoring_truth`` with
    :func:`bandwise.plans.grading.forecast_quality`, one row per forecast.
    """
    from bandwise.plans import calibration_jobs as cj
    from bandwise.plans.grading import forecast_quality

    truth = read_table(spark, base_dir, "scoring_truth")
    graded = [
        forecast_quality(forecast_intervals(spark, base_dir), truth).select(F.lit("quantile_model").alias("forecast"), "*"),
        forecast_quality(checkpointed(cj.last_band_forecast(spark, base_dir)), truth).select(F.lit("last_band").alias("forecast"), "*"),
    ]
    return graded[0].unionByName(graded[1])
