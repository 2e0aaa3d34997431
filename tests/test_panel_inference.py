"""The daily panel, price index, history changes, split scatter plots, silhouette, context effects and certain leads."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from bandwise.plans import analysis_jobs as aj
from bandwise.plans import history_jobs as hj
from bandwise.plans import inference_jobs as ij
from bandwise.plans import panel_jobs as pj
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

from .compare import assert_frames_match, duck, spark_frame
from .conftest import data_dir

CASES = [
    (pj.daily_panel, pj.DAILY_PANEL_SQL),
    (pj.price_index, pj.PRICE_INDEX_SQL),
    (pj.history_changes, pj.HISTORY_CHANGES_SQL),
    (ij.leaderboard_confidence, ij.LEADERBOARD_CONFIDENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, job, sql):
    assert_frames_match(spark_frame(job(spark, data_dir(scale))), duck(sql, data_dir(scale)), rtol=1e-8)


def test_jobs_on_empty_tables(spark, odd):
    feed = read_table(spark, odd, "price_history").limit(0)
    assert pj.fill_days(ing.curate(feed)).count() == 0
    assert pj.chained_index(ing.curate(feed)).count() == 0
    assert pj.changes_between(feed, "2024-06-01", "2024-06-08").count() == 0
    assert ij.lead_confidence(*[read_table(spark, odd, t).limit(0) for t in ("band_submissions", "price_scoring", "scoring_truth")]).count() == 0


def test_panel_keeps_the_history_and_looks_only_back(spark, odd):
    history = ing.materialized_history(spark, odd, [])
    panel = pj.fill_days(history)
    seen = panel.where("observed").select("product_id", "dt", "price_p05", "price_p95")
    assert seen.exceptAll(history.select(seen.columns)).count() == 0 and seen.count() == history.count()
    day = F.col("dt") >= "2024-04-20"
    changed = pj.fill_days(history.withColumn("price_p05", F.when(day, 1000.0).otherwise(F.col("price_p05"))))
    assert panel.where(~day).exceptAll(changed.where(~day)).count() == 0


def test_index_ignores_the_scale_of_a_product(spark, odd):
    history = ing.materialized_history(spark, odd, pj.HIERARCHY_LEVELS)
    factor = 1 + F.abs(F.hash("product_id")) % 5
    scaled = history.withColumns({c: F.col(c) * factor for c in pj.BOUNDS})
    assert_frames_match(*[spark_frame(pj.chained_index(h)) for h in (history, scaled)], rtol=1e-7)


def test_changes_lead_from_one_state_to_the_other(spark, odd):
    feed = ing.read_feed(spark, odd)
    since, until = "2024-04-01 00:00:00", "2024-05-01 00:00:00"
    changes = pj.changes_between(feed.union(feed), since, until)
    before, after = (ing.history_as_of(feed, t).select("product_id", "dt", "price_p05", "price_p95") for t in (since, until))
    kept = before.join(changes, ["product_id", "dt"], "left_anti").union(changes.select("product_id", "dt", "new_p05", "new_p95"))
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"new", "revised"}
    assert kept.exceptAll(after).count() == 0 and kept.count() == after.count()
    assert pj.changes_between(feed, since, since).count() == 0
    with pytest.raises(ValueError):
        pj.changes_between(feed, until, since)


def test_split_scatter_sums_to_the_whole(spark, odd, tmp_path):
    got = aj.segment_scatter(spark, odd, str(tmp_path / "labelled")).toPandas()
    whole = hj.scatter_density(spark, odd).toPandas()
    for plot, pair in (("temp_anomaly", "temp_price"), ("band_anomaly", "p05_p95")):
        ours = got[got["plot"] == plot].groupby(["x_bin", "y_bin"])["rows"].sum()
        assert ours.to_dict() == whole[whole["pair"] == pair].set_index(["x_bin", "y_bin"])["rows"].to_dict()
    band = got[got["plot"] == "band_anomaly"].groupby("segment")["rows"].sum()
    assert 0.005 <= band[1] / band.sum() <= 0.015
    written = spark.read.parquet(str(tmp_path / "labelled"))
    assert written.count() == ing.current_history(spark, odd).count() and {"anomaly", "is_anomaly"} <= set(written.columns)


def test_effects_equal_least_squares_with_a_constant_per_group(spark):
    rng = np.random.default_rng(5)
    n = 400
    frame = pd.DataFrame({"g": rng.integers(0, 40, n), "a": rng.normal(size=n), "b": rng.integers(0, 2, n).astype(float)})
    frame["fixed"], frame["twin"], frame["other"] = frame.g * 0.1, rng.normal(size=n), 0.0
    frame["other"] = 1 - 2 * frame.twin
    frame["y"] = frame.g + 2 * frame.a - frame.b + rng.normal(size=n)
    got = {r[1]: r[2:] for r in ij.within_effects(spark.createDataFrame(frame), "g", ["a", "b", "fixed", "twin", "other"], ["y"])}
    x = np.column_stack([frame[["a", "b", "twin"]], pd.get_dummies(frame.g).astype(float)])
    beta = np.linalg.lstsq(x, frame.y, rcond=None)[0]
    scores = pd.DataFrame(x * (frame.y - x @ beta).to_numpy()[:, None]).groupby(frame.g).sum().to_numpy()
    inverse = np.linalg.pinv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    for i, name in enumerate(["a", "b"]):
        assert got[name] == pytest.approx((beta[i], errors[i], n, frame.g.nunique()))
    for name in ("fixed", "twin", "other"):
        assert got[name][:2] == (None, None)


def test_context_effects(spark, odd):
    rows = ij.context_effects(spark, odd).collect()
    assert len(rows) == 14 and all(r.std_error > 0 and r["rows"] > r.products > 0 for r in rows)
