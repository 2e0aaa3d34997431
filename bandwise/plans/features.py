"""Model inputs for the quantile forecasts: training features on history, serving features
for rows to forecast, and the fitted state that links them.

Training features, per history row: band geometry, the median width of the row's
third-level category, the previous row's bounds, means of up to seven previous rows,
weekday and month cycles, a rarity flag, an isolation-forest anomaly flag and category
codes. Each product's first row is then dropped, since its lags are missing.

Serving features reuse fitted state: each product's last remaining band stands in for
the lags and means at every horizon date (nothing is recursive), the median width stands
in for the row's own width, and unseen products take the median bounds.

Some training features use the row's own targets (relative range, category width,
anomaly flag) while serving substitutes proxies; the feature list is a parameter, so a
leakage-free variant is one argument away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.functions.calendar import MODEL_CYCLES, cyclic_encode
from bandwise.functions.intervals import MID_EPS, interval_geometry
from bandwise.operators import encoding
from bandwise.operators.isolation import IsolationForestModel, fit_isolation_forest, flag_isolated
from bandwise.operators.joins import sized_broadcast
from bandwise.operators.quantiles import exact_median_values, exact_quantiles
from bandwise.operators.series import by_product, last_observation, lag_features, rare_product_flag, trailing_mean
from bandwise.sources.tables import CATEGORY_COLUMNS

ANOMALY_FEATURES = ["price_p05", "price_p95", "price_range", "n_stores", "avg_temperature"]

# The 23 model inputs, in the order the models see them.
MODEL_FEATURES = [
    "price_p05_lag1",
    "price_p95_lag1",
    "price_p05_7d",
    "price_p95_7d",
    "category_median_width",
    "rel_price_range",
    "n_stores",
    "activity_flag",
    "holiday_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_anomaly",
    "is_rare_product",
    *CATEGORY_COLUMNS,
]

TRAINING_COLUMNS = [
    "product_id",
    "dt",
    "price_p05",
    "price_p95",
    "n_stores",
    "activity_flag",
    "holiday_flag",
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
    *CATEGORY_COLUMNS,
    "price_mid",
    "price_range",
    "rel_price_range",
    "category_median_width",
    "price_p05_lag1",
    "price_p95_lag1",
    "price_p05_7d",
    "price_p95_7d",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_rare_product",
    "is_anomaly",
]

SERVING_COLUMNS = ["row_id"] + [c for c in TRAINING_COLUMNS if c not in ("product_id", "dt", "price_p05", "price_p95")]


@dataclass
class TrainingFeatures:
    """Training features and what was fitted while building them."""

    features: DataFrame
    remaining: DataFrame
    codes: DataFrame
    forest: IsolationForestModel


@dataclass
class ServingState:
    """State that turns rows to forecast into model inputs."""

    last: DataFrame
    median_p05: float | None
    median_p95: float | None
    median_range: float | None
    category_widths: DataFrame
    codes: DataFrame


def _category_median_width(df: DataFrame) -> DataFrame:
    """Exact median ``price_range`` per third category over all rows; null is its own group."""
    med = exact_quantiles(df, "price_range", [0.5], ["third_category_id"], names=["category_median_width"])
    table = sized_broadcast(med.select(F.col("third_category_id").alias("_cat"), "category_median_width"))
    return df.join(table, df["third_category_id"].eqNullSafe(table["_cat"]), "left").drop("_cat")


def training_features(
    history: DataFrame, anomaly_trees: int = 100, anomaly_seed: int = 322, contamination: float = 0.01
) -> TrainingFeatures:
    """Build the model inputs on curated history rows (one per product and date).

    The forest needs none of the window features, so it is fitted first and scores rows as they are
    written: wide rows are written once.
    """
    geo = interval_geometry(history)
    forest = fit_isolation_forest(geo, ANOMALY_FEATURES, ["product_id", "dt"], n_trees=anomaly_trees, seed=anomaly_seed)
    geo = _category_median_width(geo)
    geo = lag_features(geo)
    geo = trailing_mean(geo)
    geo = rare_product_flag(geo)
    geo = geo.withColumn("_row_in_product", F.row_number().over(by_product()))
    geo = flag_isolated(cyclic_encode(geo, MODEL_CYCLES), forest, contamination, materialize=True).drop("score")
    remaining = geo.where(F.col("_row_in_product") > 1).drop("_row_in_product")
    codes = encoding.fit_label_codes(remaining, list(CATEGORY_COLUMNS))
    coded = encoding.apply_label_codes(remaining, codes, list(CATEGORY_COLUMNS))
    return TrainingFeatures(coded.select(*TRAINING_COLUMNS), remaining, codes, forest)


def fit_serving_state(tf: TrainingFeatures) -> ServingState:
    rem = tf.remaining
    last = last_observation(rem).select("product_id", "price_p05_last", "price_p95_last")
    meds = exact_median_values(rem, ["price_p05", "price_p95", "price_range"])
    widths = exact_quantiles(
        rem.where(F.col("third_category_id").isNotNull()), "price_range", [0.5], ["third_category_id"], names=["median_width"]
    ).drop("n")
    return ServingState(last, meds["price_p05"], meds["price_p95"], meds["price_range"], widths, tf.codes)


def with_split_widths(full: ServingState, split: ServingState) -> ServingState:
    """Full-history state whose category widths and median width come from ``split``."""
    return ServingState(full.last, full.median_p05, full.median_p95, split.median_range, split.category_widths, full.codes)


def serving_features(rows: DataFrame, state: ServingState, keep: list[str] | None = None) -> DataFrame:
    """Model inputs for rows to forecast (context columns, ``dt`` and ``product_id``).

    ``keep`` names extra input columns to carry through (``row_id`` by default when present).
    """
    keep = keep if keep is not None else [c for c in ("row_id",) if c in rows.columns]
    med_lo = F.lit(state.median_p05).cast("double")
    med_hi = F.lit(state.median_p95).cast("double")
    med_rng = F.lit(state.median_range).cast("double")
    out = rows.join(state.last, "product_id", "left").withColumns(
        {
            "_lo": F.coalesce("price_p05_last", med_lo),
            "_hi": F.coalesce("price_p95_last", med_hi),
        }
    )
    widths = sized_broadcast(state.category_widths.select(F.col("third_category_id").alias("_cat"), F.col("median_width").alias("_cw")))
    out = out.join(widths, out["third_category_id"] == widths["_cat"], "left")
    mid = (F.col("_lo") + F.col("_hi")) / 2
    out = out.withColumns(
        {
            "price_mid": mid,
            "price_range": med_rng,
            "rel_price_range": F.try_divide(med_rng, mid + F.lit(MID_EPS)),
            "category_median_width": F.coalesce(F.col("_cw"), med_rng),
            "price_p05_lag1": F.col("_lo"),
            "price_p95_lag1": F.col("_hi"),
            "price_p05_7d": F.col("_lo"),
            "price_p95_7d": F.col("_hi"),
            "dow": F.weekday("dt").cast("int"),
            "month": F.month("dt").cast("int"),
            "is_rare_product": F.lit(0),
            "is_anomaly": F.lit(0),
        }
    )
    out = cyclic_encode(out, MODEL_CYCLES)
    out = encoding.apply_label_codes(out, state.codes, list(CATEGORY_COLUMNS))
    cols = [c for c in SERVING_COLUMNS if c != "row_id"]
    return out.select(*keep, *cols)
