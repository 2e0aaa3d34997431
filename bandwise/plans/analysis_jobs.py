"""Exploratory analysis of the curated history: standardised context, correlation and
collinearity of the analysis columns, weather components, a quadratic response surface,
product and row clusters, tree-based feature importance and the wide analysis table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import calendar, intervals, weather
from bandwise.operators import clustering, multivariate as mv
from bandwise.operators.cleaning import filter_valid_interval
from bandwise.operators.isolation import fit_isolation_forest, flag_isolated, isolation_threshold, score_column
from bandwise.operators.joins import attach_product_stats, sized_broadcast
from bandwise.operators.ranking import checkpointed
from bandwise.operators.stats import HIERARCHY_LEVELS, hierarchy_stats, joint_counts, product_stats
from bandwise.session import work_dir
from bandwise.sources import ingest as ing
from bandwise.sources.tables import CONTEXT_COLUMNS

KEY = ["product_id", "dt"]


def _history(spark: SparkSession, base_dir: str, context: Sequence[str] | None = None) -> DataFrame:
    return ing.current_history(spark, base_dir, context)


def _safe_ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def analysis_columns() -> dict[str, Column]:
    """The 20 numeric band, weather, store and calendar columns, in order."""
    w = F.col("price_p95") - F.col("price_p05")
    t, n = F.col("avg_temperature"), F.col("n_stores")
    return {
        "price_p05": F.col("price_p05"),
        "price_p95": F.col("price_p95"),
        "width": w,
        "log_width": _safe_ln(w + F.lit(1e-6)),
        "avg_temperature": t,
        "avg_temperature_sq": t * t,
        "avg_temperature_cub": t * t * t,
        "avg_humidity": F.col("avg_humidity"),
        "precpt": F.col("precpt"),
        "avg_wind_level": F.col("avg_wind_level"),
        "n_stores": n,
        "n_stores_log": _safe_ln(n + F.lit(1.0)),
        "n_stores_inv": F.try_divide(F.lit(1.0), n + F.lit(1.0)),
        "width_per_store": F.try_divide(w, n + F.lit(1.0)),
        "dow": F.weekday("dt").cast("int"),
        "day_of_month": F.dayofmonth("dt").cast("int"),
        "week_of_year": F.col("week_of_year"),
        "month": F.month("dt").cast("int"),
        "holiday_flag": F.col("holiday_flag"),
        "activity_flag": F.col("activity_flag"),
    }


ANALYSIS_NAMES = [
    "price_p05",
    "price_p95",
    "width",
    "log_width",
    "avg_temperature",
    "avg_temperature_sq",
    "avg_temperature_cub",
    "avg_humidity",
    "precpt",
    "avg_wind_level",
    "n_stores",
    "n_stores_log",
    "n_stores_inv",
    "width_per_store",
    "dow",
    "day_of_month",
    "week_of_year",
    "month",
    "holiday_flag",
    "activity_flag",
]
# Feed columns behind them, beside bounds and date.
ANALYSIS_CONTEXT = [*CONTEXT_COLUMNS, "week_of_year", "holiday_flag", "activity_flag"]
COLLINEARITY_NAMES = [n for n in ANALYSIS_NAMES if n not in ("price_p05", "price_p95")]
CALENDAR_NAMES = ("dow", "day_of_month", "week_of_year", "month")


def analysis_rows(history: DataFrame) -> DataFrame:
    """Rows with an uncrossed band and all 20 analysis columns present."""
    return mv.complete_rows(filter_valid_interval(history), analysis_columns())


# ---------------------------------------------------------------- standardise


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    out = mv.standardize(ing.materialized_history(spark, base_dir, CONTEXT_COLUMNS), list(CONTEXT_COLUMNS))
    return out.select(*KEY, *[f"z_{c}" for c in CONTEXT_COLUMNS])


STANDARDIZE_SQL = ing.with_current_history(
    "SELECT product_id, dt, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
        for c in CONTEXT_COLUMNS
    )
    + " FROM current_history"
)

# ---------------------------------------------------------------- correlation, collinearity


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 20 analysis columns (400 rows)."""
    rows = analysis_rows(_history(spark, base_dir, ANALYSIS_CONTEXT))
    cov, sd, _ = mv.covariance_matrix(rows, ANALYSIS_NAMES)
    return mv.matrix_frame(spark, ANALYSIS_NAMES, mv.correlation_from_covariance(cov, sd))


_ANALYSIS_SQL = {
    "price_p05": "price_p05",
    "price_p95": "price_p95",
    "width": "price_p95 - price_p05",
    "log_width": "CASE WHEN price_p95 - price_p05 + 1e-6 > 0 THEN ln(price_p95 - price_p05 + 1e-6) END",
    "avg_temperature": "avg_temperature",
    "avg_temperature_sq": "avg_temperature * avg_temperature",
    "avg_temperature_cub": "avg_temperature * avg_temperature * avg_temperature",
    "avg_humidity": "avg_humidity",
    "precpt": "precpt",
    "avg_wind_level": "avg_wind_level",
    "n_stores": "n_stores",
    "n_stores_log": "CASE WHEN n_stores + 1.0 > 0 THEN ln(n_stores + 1.0) END",
    "n_stores_inv": "CASE WHEN n_stores + 1.0 <> 0 THEN 1.0 / (n_stores + 1.0) END",
    "width_per_store": "CASE WHEN n_stores + 1.0 <> 0 THEN (price_p95 - price_p05) / (n_stores + 1.0) END",
    "dow": "CAST(isodow(dt) - 1 AS INTEGER)",
    "day_of_month": "CAST(dayofmonth(dt) AS INTEGER)",
    "week_of_year": "week_of_year",
    "month": "CAST(month(dt) AS INTEGER)",
    "holiday_flag": "holiday_flag",
    "activity_flag": "activity_flag",
}


def _correlation_sql() -> str:
    n = ANALYSIS_NAMES
    base = ", ".join(f"{_ANALYSIS_SQL[c]} AS {c}" for c in n)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in n)
    stats = [f"stddev_samp({c}) AS s_{i}" for i, c in enumerate(n)]
    stats += [f"covar_samp({a}, {n[j]}) AS c_{i}_{j}" for i, a in enumerate(n) for j in range(i + 1, len(n))]
    selects = []
    for i, a in enumerate(n):
        for j, b in enumerate(n):
            if i == j:
                val = f"CASE WHEN s_{i} > 0 THEN 1.0 END"
            else:
                lo, hi = min(i, j), max(i, j)
                val = f"CASE WHEN s_{i} > 0 AND s_{j} > 0 THEN c_{lo}_{hi} / (s_{i} * s_{j}) END"
            selects.append(f"SELECT '{a}' AS a, '{b}' AS b, {val} AS r FROM s")
    return ing.with_current_history(
        f""", base AS (SELECT {base} FROM current_history WHERE price_p05 <= price_p95),
        comp AS (SELECT * FROM base WHERE {complete}),
        s AS (SELECT {', '.join(stats)} FROM comp) """
        + " UNION ALL ".join(selects)
    )


CORRELATION_MATRIX_SQL = _correlation_sql()


def vif_scores(history: DataFrame) -> list[tuple[str, float | None]]:
    """Each collinearity column with its variance inflation, from one pass over ``history``."""
    cov, sd, _ = mv.covariance_matrix(analysis_rows(history), COLLINEARITY_NAMES)
    return mv.variance_inflation(mv.correlation_from_covariance(cov, sd), COLLINEARITY_NAMES)


def variance_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """VIF of each of the 18 collinearity columns against all the others."""
    scores = vif_scores(_history(spark, base_dir, ANALYSIS_CONTEXT))
    return spark.createDataFrame(scores, "feature string, vif double")


def top_vif_features(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most collinear columns; infinite VIF ranks highest, ties by name."""
    scores = vif_scores(_history(spark, base_dir, ANALYSIS_CONTEXT))
    ranked = sorted([(n, v) for n, v in scores if v is not None], key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)], "rank int, feature string, vif double")


# ---------------------------------------------------------------- weather components

PCA_COLUMNS = [
    "n_stores",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    "temp_squared",
    "humidity_squared",
    "wind_squared",
    "temp_humidity",
]
PCA_NAMES = ["weather_pca_1", "weather_pca_2", "weather_pca_3"]


def weather_components(history: DataFrame, k: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Rows with ``weather_pca_1..k`` and the loadings (columns of the returned matrix)."""
    src = weather.power_features(history).withColumn("temp_humidity", F.col("avg_temperature") * F.col("avg_humidity"))
    z = mv.impute_and_standardize(src, PCA_COLUMNS)
    zcols = [f"_z_{c}" for c in PCA_COLUMNS]
    cov, _, _ = mv.covariance_matrix(z.select(*zcols), zcols)
    vectors, _ = mv.principal_components(np.nan_to_num(cov), k)
    return mv.project(z, zcols, vectors, PCA_NAMES[:k]).drop(*zcols), vectors


def weather_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    out, _ = weather_components(ing.materialized_history(spark, base_dir, CONTEXT_COLUMNS))
    return out.select(*KEY, *PCA_NAMES)


# ---------------------------------------------------------------- response surface

SURFACE_TERMS = ["t", "h", "t2", "th", "h2"]


def _surface_rows(history: DataFrame) -> DataFrame:
    return history.where(
        F.col("price_p05").isNotNull() & F.col("avg_temperature").isNotNull() & F.col("avg_humidity").isNotNull()
    )


def _surface_terms() -> dict[str, Column]:
    t, h = F.col("avg_temperature"), F.col("avg_humidity")
    return {"t": t, "h": h, "t2": t * t, "th": t * h, "h2": h * h}


def response_surface_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of the lower bound on a quadratic in temperature and humidity."""
    rows = _surface_rows(_history(spark, base_dir, ["avg_temperature", "avg_humidity"]))
    beta, n = mv.least_squares(rows, _surface_terms(), "price_p05")
    terms = zip(["intercept", *SURFACE_TERMS], beta.tolist(), strict=True)
    return spark.createDataFrame([(term, b, n) for term, b in terms], "term string, coefficient double, rows long")


def response_surface_grid(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The fitted surface on an ``n x n`` grid spanning the fitted temperature and humidity.

    Without rows to fit, coordinates and predictions are null.
    """
    rows = checkpointed(_surface_rows(_history(spark, base_dir, ["avg_temperature", "avg_humidity"])).select("price_p05", "avg_temperature", "avg_humidity"))
    beta, _ = mv.least_squares(rows, _surface_terms(), "price_p05")
    span = rows.agg(
        F.min("avg_temperature").alias("t0"), F.max("avg_temperature").alias("t1"),
        F.min("avg_humidity").alias("h0"), F.max("avg_humidity").alias("h1"),
    ).first()
    grid = []
    for i in range(n):
        for j in range(n):
            if span["t0"] is None:
                grid.append((i, j, None, None, None))
                continue
            t = span["t0"] + i * (span["t1"] - span["t0"]) / (n - 1)
            h = span["h0"] + j * (span["h1"] - span["h0"]) / (n - 1)
            grid.append((i, j, t, h, float(beta @ [1.0, t, h, t * t, t * h, h * h])))
    return spark.createDataFrame(grid, "i int, j int, avg_temperature double, avg_humidity double, predicted double")


# ---------------------------------------------------------------- clusters

PRODUCT_CLUSTER_FEATURES = [
    "price_p05_mean",
    "price_p05_std",
    "price_p95_mean",
    "price_p95_std",
    "price_width_mean",
    "price_width_std",
]
ROW_CLUSTER_FEATURES = ["price_p05", "price_p95", "n_stores", "avg_temperature", "avg_humidity"]


def product_cluster_frame(history: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per product with its standardised features, row count and ``cluster_id``."""
    stats = product_stats(history).select("product_id", "rows", *PRODUCT_CLUSTER_FEATURES)
    stats = stats.na.fill(0.0, subset=PRODUCT_CLUSTER_FEATURES)
    scaled = checkpointed(clustering.weighted_standardize(stats, PRODUCT_CLUSTER_FEATURES, "rows"))
    return clustering.kmeans_labels(scaled, PRODUCT_CLUSTER_FEATURES, k, seed, weight_col="rows", output="cluster_id")


def cluster_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_cluster_frame(_history(spark, base_dir, [])).select("product_id", "cluster_id")


def row_cluster_frame(history: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    cond = F.lit(True)
    for c in ROW_CLUSTER_FEATURES:
        cond = cond & F.col(c).isNotNull()
    rows = checkpointed(history.where(cond).select(*KEY, *ROW_CLUSTER_FEATURES))
    return clustering.kmeans_labels(rows, ROW_CLUSTER_FEATURES, k, seed, output="product_cluster")


def row_cluster_labels(history: DataFrame, rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """``rows`` with the ``product_cluster`` that :func:`row_cluster_frame` finds on ``history``; null where an input is missing."""
    known = checkpointed(history.select(*KEY, *ROW_CLUSTER_FEATURES).na.drop(subset=ROW_CLUSTER_FEATURES))
    return clustering.kmeans_labels(known, ROW_CLUSTER_FEATURES, k, seed, output="product_cluster", onto=rows)


def cluster_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_cluster_frame(_history(spark, base_dir, ["n_stores", "avg_temperature", "avg_humidity"])).select(*KEY, "product_cluster")


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the product clustering, products weighted by their row counts.

    Distances are squared Euclidean, which MLlib evaluates in time linear in the number
    of products; the plain Euclidean silhouette needs every pair of products.
    """
    frame = checkpointed(product_cluster_frame(_history(spark, base_dir, [])))
    value = clustering.silhouette(frame, PRODUCT_CLUSTER_FEATURES, "cluster_id", weight_col="rows")
    return frame.agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("cluster_id").alias("clusters")
    ).select(
        F.lit("squared_euclidean").alias("distance"),
        F.round(F.lit(value), 3).alias("silhouette"),
        F.lit(value).alias("silhouette_exact"),
        "products",
        "clusters",
    )


def euclidean_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the product clustering, products weighted by their row counts.

    Null when there are fewer than two clusters. See ``clustering.euclidean_silhouette`` for its accuracy.
    """
    frame = checkpointed(product_cluster_frame(_history(spark, base_dir, [])))
    value = F.lit(clustering.euclidean_silhouette(frame, PRODUCT_CLUSTER_FEATURES, "cluster_id", "rows")).cast("double")
    counts = frame.agg(F.count(F.lit(1)).alias("products"), F.count_distinct("cluster_id").alias("clusters"))
    return counts.select(F.round(value, 3).alias("silhouette"), "products", "clusters")


# ---------------------------------------------------------------- where anomalies and clusters lie

WEATHER_ANOMALY_INPUTS = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", "width"]
BAND_ANOMALY_INPUTS = ["price_p05", "price_p95", "n_stores", "avg_temperature", "avg_humidity"]


def segment_scatter(spark: SparkSession, base_dir: str, out_path: str | None = None, bins: int = 20, seed: int = 42) -> DataFrame:
    """Binned counts of four scatter plots, split by anomaly label or by cluster.

    The history rows with both anomaly labels are written as Parquet to ``out_path``: ``anomaly``
    is -1 for the 1 % most isolated by weather, coverage and width, else 1; ``is_anomaly`` is 1
    for the 1 % most isolated by bounds, coverage, temperature and humidity, else 0.
    """
    history = ing.materialized_history(spark, base_dir, CONTEXT_COLUMNS)
    labelled = history.withColumn("width", F.col("price_p95") - F.col("price_p05"))
    for inputs, flag in ((WEATHER_ANOMALY_INPUTS, "_isolated"), (BAND_ANOMALY_INPUTS, "is_anomaly")):
        forest = fit_isolation_forest(labelled, inputs, KEY, seed=seed)
        labelled = flag_isolated(labelled, forest, 0.01, score_col=f"_score{flag}", flag_col=flag)
    labelled = labelled.withColumn("anomaly", F.when(F.col("_isolated") == 1, -1).otherwise(1))
    path = out_path or f"{work_dir(spark, 'segment_scatter')}/labelled_history"
    labelled.select(*history.columns, "anomaly", "is_anomaly").write.mode("overwrite").parquet(path)

    def points(df: DataFrame, *plots: tuple[str, str, str, str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(p).alias("pair"), F.col(s).cast("int").alias("segment"), F.col(x).alias("x"), F.col(y).alias("y")) for p, x, y, s in plots])))

    rows = points(spark.read.parquet(path), ("temp_anomaly", "avg_temperature", "price_p05", "anomaly"), ("band_anomaly", "price_p05", "price_p95", "is_anomaly"))
    means = product_stats(history).select("product_id", "price_p05_mean", "price_p95_mean")
    products = means.join(product_cluster_frame(history).select("product_id", "cluster_id"), "product_id")
    rows = rows.unionByName(points(products, ("product_cluster", "price_p05_mean", "price_p95_mean", "cluster_id")))
    rows = rows.unionByName(points(row_cluster_frame(history), ("row_cluster", "price_p05", "price_p95", "product_cluster")))
    return joint_counts(rows, ["segment"], bins).withColumnRenamed("pair", "plot")


# ---------------------------------------------------------------- feature importance


def feature_importance(spark: SparkSession, base_dir: str, trees: int = 100, seed: int = 42, max_depth: int = 3) -> DataFrame:
    """Split counts and gain shares of a squared-loss boosted model of the lower bound."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rows = checkpointed(analysis_rows(_history(spark, base_dir, ANALYSIS_CONTEXT)))
    vec = VectorAssembler(inputCols=COLLINEARITY_NAMES, outputCol="_fi_features").transform(rows)
    model = GBTRegressor(
        featuresCol="_fi_features", labelCol="price_p05", maxIter=trees, seed=seed, maxDepth=max_depth
    ).fit(vec)
    text = model.toDebugString
    splits = [text.count(f"If (feature {i} ") for i in range(len(COLLINEARITY_NAMES))]
    gains = model.featureImportances.toArray().tolist()
    ranked = sorted(range(len(COLLINEARITY_NAMES)), key=lambda i: (-splits[i], COLLINEARITY_NAMES[i]))
    rank_of = {i: r + 1 for r, i in enumerate(ranked)}
    found = [
        (name, splits[i], 0.0 if math.isnan(gains[i]) else gains[i], rank_of[i])
        for i, name in enumerate(COLLINEARITY_NAMES)
    ]
    return spark.createDataFrame(found, "feature string, splits long, gain double, rank int")


# ---------------------------------------------------------------- wide analysis table


def enrich_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide analysis table: derived columns, product statistics, anomaly, clusters,
    weather components and per-level hierarchy statistics on every uncrossed history row.

    Models are fitted on the few columns they need, then applied to each row where it is, so wide
    rows are neither stored nor shuffled on the way.
    """
    hist = filter_valid_interval(ing.materialized_history(spark, base_dir))
    # Components are taken from imputed columns; the row keeps its own.
    pcs, _ = weather_components(hist.withColumn("_row", F.struct(*hist.columns)))
    rows = row_cluster_labels(hist, pcs.select("_row.*", *PCA_NAMES))
    rows = intervals.interval_geometry(rows).withColumnRenamed("price_range", "price_width")
    anomaly_features = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", "price_width"]
    measured = intervals.interval_geometry(hist).withColumnRenamed("price_range", "price_width")
    forest = fit_isolation_forest(measured, anomaly_features, KEY, seed=42)
    cut = isolation_threshold(measured, forest, 0.01)
    stats = product_stats(hist).drop("rows")
    clusters = product_cluster_frame(hist).select("product_id", "cluster_id")
    wide = attach_product_stats(rows, stats).join(clusters, "product_id", "left")
    wide = wide.withColumn("anomaly_score", score_column(forest, spark)(wide))
    wide = wide.withColumn("anomaly", F.when(F.col("anomaly_score") > cut, F.lit(-1)).otherwise(F.lit(1)))
    wide = calendar.cyclic_encode(wide)
    wide = weather.log_features(weather.power_features(wide))
    wide = weather.ratio_features(wide)
    wide = weather.named_interactions(wide)
    wide = weather.pairwise_interactions(wide)
    last = [*[c for c in stats.columns if c != "product_id"], "anomaly_score", "anomaly", "cluster_id", "product_cluster", *PCA_NAMES]
    wide = wide.select(*[c for c in wide.columns if c not in last], *last)
    levels = hierarchy_stats(hist)
    for level in HIERARCHY_LEVELS:
        one = levels.where(F.col("level") == level).select(
            F.col("category_id").alias(f"_{level}"),
            *[F.col(c).alias(f"{level}_{c}") for c in ("price_05_mean", "price_05_std", "price_95_mean", "price_95_std", "n_stores_mean")],
        )
        one = sized_broadcast(one)
        wide = wide.join(one, wide[level] == one[f"_{level}"], "left").drop(f"_{level}")
    return wide
