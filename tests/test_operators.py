"""Operators without a fixed output, checked by invariants and brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bandwise.operators import quantiles
from bandwise.operators.quantiles import exact_median_values, exact_quantiles
from bandwise.operators.ranking import dense_positions
from bandwise.plans import analysis_jobs as aj
from bandwise.plans import forecast_jobs as fj
from bandwise.plans import history_jobs as hj
from bandwise.sources.ingest import current_history

from .compare import assert_frames_match, duck
from .conftest import data_dir


def test_exact_quantiles_paths_agree(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 4000).astype(float), "v": np.round(rng.normal(size=4000), 1)})
    pdf.loc[::9, "g"] = np.nan
    pdf.loc[::13, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("g", F.col("g").cast("bigint")).repartition(4)
    probs = [0.05, 0.5, 0.95]
    a = exact_quantiles(df, "v", probs, ["g"]).toPandas().sort_values("g", na_position="first").reset_index(drop=True)
    b = exact_quantiles(df, "v", probs, ["g"], max_group_values=5, num_partitions=5).toPandas()
    b = b.sort_values("g", na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    for key, grp in pdf.groupby("g", dropna=False):
        want = np.quantile(grp.v.dropna(), probs)
        row = a[a.g.isna()] if pd.isna(key) else a[a.g == key]
        assert row[["q0_05", "q0_5", "q0_95"]].to_numpy()[0] == pytest.approx(want)


def test_quantiles_of_large_groups_without_ranking_all_values(spark, monkeypatch):
    monkeypatch.delattr(quantiles, "_rank_selected")
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 50_000, p=[0.9, 0.09, 0.01]), "v": rng.lognormal(2, 2, 50_000), "few": rng.integers(0, 9, 50_000)})
    pdf.loc[::3, "v"] = 7.0
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.05, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, ["g"], max_group_values=1000).toPandas()
    assert len(got) == 3
    for key, rows in pdf.groupby("g", dropna=False):
        found = got[got.g.isna()] if pd.isna(key) else got[got.g == key]
        assert found.n.item() == len(rows)
        assert found[["q0", "q0_05", "q0_5", "q0_99", "q1"]].to_numpy()[0] == pytest.approx(np.quantile(rows.v, probs), rel=1e-12)
    assert exact_median_values(df, ["v", "few"], max_group_values=1000) == {"v": pdf.v.median(), "few": pdf.few.median()}


def test_dense_positions_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = dense_positions(df.repartition(3), ["k"]).toPandas().sort_values("k")
    b = dense_positions(df.repartition(7), ["k"], num_partitions=5).toPandas().sort_values("k")
    assert a.position.tolist() == list(range(5000)) == b.position.tolist()


def test_sample_rows_exact_and_stable(spark):
    base = data_dir("sf0.01")
    a = hj.sample_rows(spark, base).toPandas()
    assert len(a) == 5000 and not a.duplicated(["product_id", "dt"]).any()
    hist = current_history(spark, base)
    from bandwise.operators.cleaning import sample_rows

    b = sample_rows(hist.repartition(11)).toPandas()
    assert sorted(map(tuple, a[["product_id", "dt"]].astype(str).values)) == sorted(map(tuple, b[["product_id", "dt"]].astype(str).values))
    small = sample_rows(hist.limit(40), n=5000).count()
    assert small == 40


def test_approximations_within_bounds(spark):
    base = data_dir("sf0.01")
    hist = current_history(spark, base).withColumn("w", F.col("price_p95") - F.col("price_p05")).toPandas()
    approx = hj.approx_category_width(spark, base).toPandas()
    for _, r in approx.iterrows():
        ws = np.sort(hist.loc[hist.third_category_id == r.third_category_id, "w"].to_numpy())
        assert len(ws) == r.rows
        lo = np.searchsorted(ws, r.approx_median_width, "left")
        hi = np.searchsorted(ws, r.approx_median_width, "right")
        assert lo - 0.01 * len(ws) - 1 <= 0.5 * len(ws) <= hi + 0.01 * len(ws) + 1
    q = hj.approx_band_quantiles(spark, base).toPandas().sort_values(["management_group_id", "measure", "q"])
    for _, grp in q.groupby(["management_group_id", "measure"]):
        assert (np.diff(grp.value.to_numpy()) >= 0).all()
    counts = hj.approx_product_counts(spark, base).toPandas()
    exact = duck(
        """SELECT third_category_id, dt, count(DISTINCT product_id) AS exact FROM price_history
        WHERE dt IS NOT NULL AND third_category_id IS NOT NULL GROUP BY 1, 2""",
        base,
    )
    counts["dt"] = pd.to_datetime(counts.dt)
    m = counts.merge(exact, on=["third_category_id", "dt"])
    assert len(m) == len(counts)
    small = m[m.exact <= 100]
    assert (abs(small.approx_products - small.exact) <= 5).all()
    assert (abs(m.approx_products - m.exact) <= 0.05 * m.exact).mean() >= 0.95


def test_isolation_forest_laws(spark):
    base = data_dir("sf0.01")
    out = fj.isolation_forest(spark, base).toPandas()
    share = out.is_anomaly.mean()
    assert 0.005 <= share <= 0.015
    assert out.loc[out.is_anomaly == 1, "score"].min() >= out.loc[out.is_anomaly == 0, "score"].max()
    assert ((out.score > 0) & (out.score <= 1)).all()
    hist = current_history(spark, base).toPandas()
    med = hist.groupby("product_id").price_p05.transform("median")
    hist["unit"] = hist.price_p05 > 50 * med
    m = hist.merge(out, on=["product_id", "dt"])
    assert m.loc[m.unit, "is_anomaly"].mean() > m.loc[~m.unit, "is_anomaly"].mean()


def test_standardize_and_correlation_match_sql(spark):
    base = data_dir("sf0.01")
    assert_frames_match(aj.standardize(spark, base).toPandas(), duck(aj.STANDARDIZE_SQL, base), rtol=1e-7, atol=1e-9)
    assert_frames_match(aj.correlation_matrix(spark, base).toPandas(), duck(aj.CORRELATION_MATRIX_SQL, base), rtol=1e-7, atol=1e-9)


def _analysis_matrix(spark, base):
    rows = aj.analysis_rows(current_history(spark, base)).toPandas()
    return rows[aj.COLLINEARITY_NAMES].astype(float)


def test_variance_inflation_equals_regressions(spark):
    base = data_dir("sf0.01")
    got = aj.variance_inflation(spark, base).toPandas().set_index("feature").vif
    x = _analysis_matrix(spark, base)
    z = (x - x.mean()) / x.std(ddof=0)
    for c in aj.COLLINEARITY_NAMES:
        others = z.drop(columns=[c]).to_numpy()
        a = np.column_stack([np.ones(len(z)), others])
        beta, *_ = np.linalg.lstsq(a, z[c].to_numpy(), rcond=None)
        resid = z[c].to_numpy() - a @ beta
        r2 = 1 - resid @ resid / (z[c].to_numpy() @ z[c].to_numpy())
        assert got[c] == pytest.approx(1 / (1 - r2), rel=1e-5)
    top = aj.top_vif_features(spark, base).toPandas()
    assert top["rank"].tolist() == list(range(1, 16))
    assert (np.diff(top.vif.to_numpy()) <= 0).all()


def test_weather_pca_orthonormal_projection(spark):
    base = data_dir("sf0.01")
    hist = current_history(spark, base)
    out, vectors = aj.weather_components(hist)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-9)
    p = out.select(*aj.PCA_NAMES).toPandas()
    assert p.notna().all().all()
    assert np.allclose(p.mean().to_numpy(), 0, atol=1e-6)
    var = p.var(ddof=1).to_numpy()
    assert var[0] >= var[1] >= var[2]


def test_response_surface_is_least_squares(spark):
    base = data_dir("sf0.01")
    coef = aj.response_surface_fit(spark, base).toPandas().set_index("term").coefficient
    rows = current_history(spark, base).toPandas().dropna(subset=["price_p05", "avg_temperature", "avg_humidity"])
    t, h, y = rows.avg_temperature.to_numpy(), rows.avg_humidity.to_numpy(), rows.price_p05.to_numpy()
    x = np.column_stack([np.ones_like(t), t, h, t * t, t * h, h * h])
    resid = y - x @ coef[["intercept", "t", "h", "t2", "th", "h2"]].to_numpy()
    assert np.abs(x.T @ resid).max() <= 1e-6 * np.abs(x.T @ y).max()
    grid = aj.response_surface_grid(spark, base).toPandas()
    assert len(grid) == 400 and grid.avg_temperature.min() == pytest.approx(t.min()) and grid.avg_humidity.max() == pytest.approx(h.max())


def _nearest_own_mean(points, labels, weights=None):
    w = np.ones(len(points)) if weights is None else weights
    centres = {k: np.average(points[labels == k], axis=0, weights=w[labels == k]) for k in np.unique(labels)}
    keys = sorted(centres)
    d = np.stack([((points - centres[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    own = d[np.arange(len(points)), [keys.index(k) for k in labels]]
    return (own <= d.min(axis=1) + 1e-9).mean()


def test_clusters_are_fixed_points(spark):
    base = data_dir("sf0.01")
    hist = current_history(spark, base)
    prod = aj.product_cluster_frame(hist).toPandas()
    assert prod.cluster_id.nunique() <= 5
    assert _nearest_own_mean(prod[aj.PRODUCT_CLUSTER_FEATURES].to_numpy(), prod.cluster_id.to_numpy(), prod.rows.to_numpy()) == 1.0
    rows = aj.row_cluster_frame(hist).toPandas()
    assert rows.product_cluster.nunique() <= 5
    assert _nearest_own_mean(rows[aj.ROW_CLUSTER_FEATURES].to_numpy(), rows.product_cluster.to_numpy()) == 1.0


def test_forecast_quality_equals_brute_force(spark):
    from bandwise.plans.grading import forecast_quality

    # Made-up bands: row 3 has no forecast, row 4 a null bound, row 5 a crossed band,
    # row 6 a point band inside the truth, and row 9 is a stray forecast with no truth.
    truth = pd.DataFrame({"row_id": [1, 2, 3, 4, 5, 6], "price_p05": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
                          "price_p95": [2.0, 4.0, 3.5, 5.0, 6.0, 7.0]})
    pred = pd.DataFrame({"row_id": [1, 2, 4, 5, 6, 9], "price_p05": [0.5, 2.5, None, 6.0, 6.5, 1.0],
                         "price_p95": [2.5, 3.0, 5.0, 5.5, 6.5, 2.0]})
    got = forecast_quality(
        spark.createDataFrame(pred, "row_id long, price_p05 double, price_p95 double"),
        spark.createDataFrame(truth, "row_id long, price_p05 double, price_p95 double"),
    ).first()
    eps = 1e-6
    m = truth.merge(pred, on="row_id", how="left", suffixes=("_t", "_f"))
    has = m.price_p05_f.notna() & m.price_p95_f.notna()
    a, b = m.price_p05_t - eps, m.price_p95_t + eps
    c, d = m.price_p05_f - eps, m.price_p95_f + eps
    inter = np.maximum(0.0, np.minimum(b, d) - np.maximum(a, c))
    ious = (inter / np.maximum((b - a) + (d - c) - inter, eps)).where(has, 0.0)
    inside = has & (m.price_p05_f <= m.price_p05_t) & (m.price_p95_t <= m.price_p95_f)
    assert (got.truth_rows, got.forecast_rows, got.missing) == (6, 4, 2)
    assert got.mean_iou == pytest.approx(ious.mean())
    assert got.coverage == pytest.approx(inside.mean())
    assert got.mean_width == pytest.approx((m.price_p95_f - m.price_p05_f)[has].mean())
    assert got.mean_true_width == pytest.approx((m.price_p95_t - m.price_p05_t)[has].mean())
