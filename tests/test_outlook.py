"""New products' bands, category periods, input drift, the walk-forward backtest and the horizon forecast."""

import datetime as dt

import numpy as np
import pytest

from bandwise.plans import category_jobs as cat
from bandwise.plans import grading, horizon_jobs, repair_jobs
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

from .compare import assert_frames_match, duck, spark_frame
from .conftest import data_dir

CASES = [
    (cat.cold_start_bands, cat.COLD_START_BANDS_SQL),
    (cat.product_category_history, cat.PRODUCT_CATEGORY_HISTORY_SQL),
    (cat.input_drift, cat.INPUT_DRIFT_SQL),
    (repair_jobs.repair_unit_errors, repair_jobs.REPAIR_UNIT_ERRORS_SQL),
    (repair_jobs.consensus_forecast, repair_jobs.CONSENSUS_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, job, sql):
    assert_frames_match(spark_frame(job(spark, data_dir(scale))), duck(sql, data_dir(scale)))


def test_corrected_history_changes_only_unit_errors(spark, odd, tmp_path):
    errors = repair_jobs.repair_unit_errors(spark, odd, str(tmp_path / "fixed"))
    before, after = ing.current_history(spark, odd), ing.read_current(spark, str(tmp_path / "fixed"))
    assert errors.count() > 0 and after.count() == before.count()
    changed = after.exceptAll(before).select("product_id", "dt", "price_p05", "price_p95")
    assert sorted(map(tuple, changed.collect())) == sorted(map(tuple, errors.select("product_id", "dt", "fixed_p05", "fixed_p95").collect()))


def _row_iou(lo, hi, plo, phi):
    lo, hi, plo, phi = lo - 1e-6, hi + 1e-6, plo - 1e-6, phi + 1e-6
    inter = np.maximum(0, np.minimum(hi, phi) - np.maximum(lo, plo))
    return inter / np.maximum((hi - lo) + (phi - plo) - inter, 1e-6)


def _repaired(lo, hi):
    lo = np.maximum(np.minimum(lo, hi), 0.01)
    return lo, np.maximum(np.maximum(hi, lo + 0.01), 0.02)


def _calibrated(lo, hi, shift, mult):
    middle, half = (lo + hi) / 2 * (1 + shift), (hi - lo) * mult / 2
    lo = np.maximum(middle - half, 0.01)
    return lo, np.maximum(middle + half, lo + 0.01)


def test_horizon_inputs_ignore_bands_after_the_origin(spark, sf0001):
    """Changing every band from a day on leaves all inputs seen from earlier origins as they were."""
    from pyspark.sql import functions as F

    history = ing.materialized_history(spark, sf0001)
    rows = horizon_jobs.training_examples(history)
    assert rows.where("datediff(dt, origin) NOT BETWEEN 1 AND 14").count() == 0
    assert rows.count() == history.where(F.col("dt") > history.agg(F.min("dt")).first()[0]).count()
    day = dt.date(2024, 4, 20)
    early = rows.where(F.col("origin") < day)
    later = F.when(F.col("dt") >= day, 1000.0)
    changed = history.withColumns({c: F.coalesce(later, c) for c in horizon_jobs.BOUNDS})
    columns = ["product_id", "dt", "base_p05", "base_p95", *horizon_jobs.INPUTS]
    seen = [horizon_jobs.horizon_features(h, early).select(columns).toPandas().sort_values(["product_id", "dt"], ignore_index=True) for h in (history, changed)]
    assert len(seen[0]) == early.count() > 0 and seen[0].base_p05.notna().all()
    assert np.allclose(seen[0][columns[2:]].astype(float), seen[1][columns[2:]].astype(float), rtol=1e-9, equal_nan=True)


def test_horizon_forecast_beats_the_last_band(spark, sf001):
    from bandwise.plans.calibration_jobs import last_band_forecast

    truth, scoring = read_table(spark, sf001, "scoring_truth"), read_table(spark, sf001, "price_scoring")
    out = horizon_jobs.horizon_forecast(spark, sf001)
    frame = out.toPandas()
    assert sorted(frame.row_id) == sorted(r.row_id for r in scoring.select("row_id").collect())
    assert (frame.price_p05 >= 0.01).all() and (frame.price_p95 >= frame.price_p05 + 0.01 - 1e-9).all()
    ours, last = (grading.forecast_quality(f, truth).first()["mean_iou"] for f in (out, last_band_forecast(spark, sf001)))
    assert ours >= last
