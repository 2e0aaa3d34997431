"""Plans that decide how jobs behave on large tables."""

import re

import pytest

from bandwise.plans import analysis_jobs, history_jobs

from .conftest import data_dir


def explained(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", [history_jobs.daily_means, history_jobs.price_quality_counts])
def test_reports_read_only_key_bounds_and_delivery_time(spark, job):
    read = re.search(r"ReadSchema: struct<([^>]*)>", explained(job(spark, data_dir("sf0.001")))).group(1)
    assert {c.split(":")[0] for c in read.split(",")} == {"product_id", "dt", "price_p05", "price_p95", "ingested_at"}


def test_positions_are_numbered_without_python(spark):
    plan = explained(history_jobs.sort_panel(spark, data_dir("sf0.001")))
    assert "InPandas" not in plan and "Python" not in plan


def test_small_results_do_not_read_the_feed_again(spark):
    assert "price_history" not in explained(analysis_jobs.correlation_matrix(spark, data_dir("sf0.001")))


def test_surface_grid_follows_the_fitted_coefficients(spark):
    base = data_dir("sf0.001")
    b = {r.term: r.coefficient for r in analysis_jobs.response_surface_fit(spark, base).collect()}
    grid = analysis_jobs.response_surface_grid(spark, base, n=4).collect()
    assert len(grid) == 16
    for r in grid:
        t, h = r.avg_temperature, r.avg_humidity
        want = b["intercept"] + b["t"] * t + b["h"] * h + b["t2"] * t * t + b["th"] * t * h + b["h2"] * h * h
        assert r.predicted == pytest.approx(want)
