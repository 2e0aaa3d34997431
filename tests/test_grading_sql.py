"""Grading jobs equal their DuckDB statements."""

import pytest

from bandwise.plans import grading as gr

from .compare import assert_frames_match, duck, spark_frame
from .conftest import data_dir

CASES = [
    ("score_submissions", gr.score_submissions_job, gr.SCORE_SUBMISSIONS_SQL),
    ("team_leaderboard", gr.team_leaderboard_job, gr.TEAM_LEADERBOARD_SQL),
    ("interval_iou", gr.interval_iou_job, gr.INTERVAL_IOU_SQL),
    ("forecast_error_by_horizon", gr.forecast_error_by_horizon_job, gr.FORECAST_ERROR_BY_HORIZON_SQL),
    ("new_product_scores", gr.new_product_scores_job, gr.NEW_PRODUCT_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_frames_match(spark_frame(job(spark, base)), duck(sql, base))
