"""Feature pipelines on hand-worked rows, and the laws the model jobs promise."""

import datetime as dt
from pathlib import Path

import pytest

from bandwise.plans import analysis_jobs as aj
from bandwise.plans import features as fe
from bandwise.plans import forecast_jobs as fj
from bandwise.session import checkpoint_root
from bandwise.sources import ingest
from bandwise.sources.tables import PRICE_HISTORY_SCHEMA, PRICE_SCORING_SCHEMA

from .conftest import data_dir


def _history(spark, rows):
    """Small made-up history rows: (product, date, p05, p95, third category)."""
    full = []
    for pid, day, lo, hi, cat in rows:
        d = dt.date(2024, 5, day)
        full.append((pid, d, lo, hi, 5.0, 0, 0, 0.1, 0.2, 0.3, 0.4, 1, 2, 3, cat, d.weekday(), d.day, 18, 5, dt.datetime(2024, 5, day + 1)))
    return spark.createDataFrame(full, PRICE_HISTORY_SCHEMA)


HAND_ROWS = [
    ("1", 1, 1.0, 2.0, 10),
    ("1", 2, 2.0, 4.0, 10),
    ("1", 5, 3.0, 7.0, 10),
    ("2", 1, 4.0, 4.0, 2),
    ("2", 2, 5.0, 6.0, 2),
    ("3", 1, 9.0, 10.0, 7),
]


def test_training_features_hand_worked(spark):
    tf = fe.training_features(_history(spark, HAND_ROWS))
    got = {(r.product_id, r.dt.day): r for r in tf.features.collect()}
    assert set(got) == {("1", 2), ("1", 5), ("2", 2)}
    r = got[("1", 2)]
    assert (r.price_p05_lag1, r.price_p95_lag1, r.price_p05_7d, r.price_p95_7d) == (1.0, 2.0, 1.0, 2.0)
    assert (r.category_median_width, r.third_category_id, r.is_rare_product) == (2.0, 0, 1)
    r = got[("1", 5)]
    assert (r.price_p05_lag1, r.price_p95_lag1, r.price_p05_7d, r.price_p95_7d) == (2.0, 4.0, 1.5, 3.0)
    r = got[("2", 2)]
    assert (r.price_p05_lag1, r.price_p95_lag1, r.category_median_width, r.third_category_id) == (4.0, 4.0, 0.5, 1)
    assert r.rel_price_range == pytest.approx(1.0 / (5.5 + 1e-6))
    state = fe.fit_serving_state(tf)
    assert (state.median_range, state.median_p05, state.median_p95) == (2.0, 3.0, 6.0)
    widths = {r.third_category_id: r.median_width for r in state.category_widths.collect()}
    assert widths == {10: 3.0, 2: 1.0}


def test_training_features_write_wide_rows_once(spark):
    tables = Path(checkpoint_root(spark).removeprefix("file:"), "tables")
    before = set(tables.glob("*"))
    fe.training_features(_history(spark, HAND_ROWS))
    written = [spark.read.parquet(str(t)).columns for t in set(tables.glob("*")) - before]
    assert sum("price_p05_lag1" in columns for columns in written) == 1


def test_serving_features_hand_worked(spark):
    tf = fe.training_features(_history(spark, HAND_ROWS))
    state = fe.fit_serving_state(tf)
    d = dt.date(2024, 6, 10)
    scoring = spark.createDataFrame(
        [
            (i, 1, pid, d, 5.0, 0, 0, None, None, None, None, 1, 2, 3, cat, d.weekday(), d.day, 24, 6)
            for i, (pid, cat) in enumerate([("1", 10), ("2", 2), ("3", 7), ("4", 1)])
        ],
        PRICE_SCORING_SCHEMA,
    )
    got = {r.row_id: r for r in fe.serving_features(scoring, state).collect()}
    want = {
        0: (3.0, 7.0, 0.4, 3.0, 0),
        1: (5.0, 6.0, 0.363636, 1.0, 1),
        2: (3.0, 6.0, 0.444444, 2.0, 0),
        3: (3.0, 6.0, 0.444444, 2.0, 0),
    }
    for rid, (lo, hi, rel, width, code) in want.items():
        r = got[rid]
        assert (r.price_p05_lag1, r.price_p95_lag1, r.price_p05_7d, r.price_p95_7d) == (lo, hi, lo, hi)
        assert round(r.rel_price_range, 6) == pytest.approx(rel)
        assert (r.category_median_width, r.third_category_id, r.price_range) == (width, code, 2.0)
        assert (r.is_rare_product, r.is_anomaly) == (0, 0)
        assert r.precpt is None


def test_quantile_models_cover_their_quantiles(spark):
    report = fj.quantile_boost_fit(spark, data_dir("sf0.01")).collect()
    for r in report:
        assert abs(r.share_below - r.alpha) <= 0.05
        assert r.pinball_loss < r.constant_loss


def test_forecast_laws(spark):
    base = data_dir("sf0.001")
    scoring = spark.read.parquet(f"{base}/price_scoring.parquet")
    out = fj.forecast_intervals(spark, base).toPandas()
    assert len(out) == scoring.count() and out.row_id.is_unique
    assert out.notna().all().all()
    assert (out.price_p05 >= 0.01).all() and (out.price_p95 >= out.price_p05 + 0.01 - 1e-9).all()
    choice = fj.backtest_calibration(spark, base).first()
    assert round(choice.mid_shift * 100) == pytest.approx(choice.mid_shift * 100)
    assert 0 <= choice.iou <= choice.best_iou <= 1 and choice.iou >= choice.best_iou - 0.001
    pred = fj.predict_interval(spark, base).toPandas()
    assert len(pred) == len(out) and pred.notna().all().all()


def test_feature_importance_laws(spark):
    out = aj.feature_importance(spark, data_dir("sf0.01")).toPandas()
    assert len(out) == 18 and (out.splits >= 0).all() and out.gain.between(0, 1).all()
    assert (out.loc[out.splits == 0, "gain"] == 0).all()
    best_width = out[out.feature.isin(["width", "log_width", "width_per_store"])]["rank"].min()
    assert best_width < out[out.feature.isin(aj.CALENDAR_NAMES)]["rank"].min()


def test_backtest_with_chosen_features(spark, sf0001, tmp_path):
    """A caller may choose the model's inputs; the split report and the predictions are written."""
    history = ingest.materialized_history(spark, sf0001)
    choice, _, _, _ = fj.backtest(history, out_dir=str(tmp_path), features=["price_p05_lag1", "price_p95_lag1"])
    assert 0 < choice.first()["iou"] <= 1
    rows = {r["split"]: r["rows"] for r in spark.read.parquet(f"{tmp_path}/splits").collect()}
    assert rows["validation"] == spark.read.parquet(f"{tmp_path}/holdout").count() > 0
    assert sum(rows.values()) == history.count()
