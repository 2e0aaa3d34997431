"""The last-band calibration jobs equal their DuckDB statements."""

import pytest

from bandwise.plans import calibration_jobs as cj

from .compare import assert_frames_match, duck, spark_frame
from .conftest import data_dir

CASES = [
    ("calibration_grid", cj.calibration_grid, cj.CALIBRATION_GRID_SQL),
    ("last_band_calibration", cj.last_band_calibration, cj.LAST_BAND_CALIBRATION_SQL),
    ("last_band_forecast", cj.last_band_forecast, cj.LAST_BAND_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_frames_match(spark_frame(job(spark, base)), duck(sql, base))
