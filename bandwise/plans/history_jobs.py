"""Jobs over the curated history: cleaning, derived columns, statistics and key sets.

Each job reads the tables under ``base_dir``, curates the band feed into the current
history and returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import calendar, intervals, weather
from bandwise.operators import cleaning, ranking, series, sets, stats
from bandwise.operators.quality import history_quality_report as _quality_report
from bandwise.sources import ingest as ing
from bandwise.sources.tables import CATEGORY_COLUMNS, CONTEXT_COLUMNS, SCHEMAS, WEATHER_COLUMNS, read_table, table_path

KEY = ["product_id", "dt"]
CUTOFF = cleaning.DEFAULT_CUTOFF
W = ing.with_current_history


def _history(spark: SparkSession, base_dir: str, context: Sequence[str] | None = None) -> DataFrame:
    return ing.current_history(spark, base_dir, context)


def _scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_scoring")


# ---------------------------------------------------------------- curation


def ingest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the feed, write the current history and the quarantine, return the written history.

    The run's counts (read, usable, quarantined, kept, superseded) are written beside the tables.
    """
    from bandwise.session import work_dir

    out = work_dir(spark, "ingest_history")
    feed = ing.read_feed(spark, base_dir)
    paths = ing.write_ingest(ing.ingest(feed), out)
    written = ing.read_current(spark, paths["current"])
    ing.run_counts(feed, written).write.mode("overwrite").parquet(f"{out}/ingest_counts")
    return written


INGEST_HISTORY_SQL = W("SELECT * FROM current_history")


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _quality_report(ing.read_feed(spark, base_dir))


HISTORY_QUALITY_REPORT_SQL = f"""
WITH feed AS ({ing.FEED_SQL}),
usable AS (
  SELECT *, max(ingested_at) OVER (PARTITION BY product_id, dt) AS latest FROM feed
  WHERE dt IS NOT NULL AND price_p05 IS NOT NULL AND price_p95 IS NOT NULL
)
SELECT 'records' AS "check", count(*) AS records FROM feed
UNION ALL SELECT 'repeats', (SELECT count(*) FROM feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed))
UNION ALL SELECT 'null_dt', count(*) FILTER (WHERE dt IS NULL) FROM feed
UNION ALL SELECT 'null_price_p05', count(*) FILTER (WHERE price_p05 IS NULL) FROM feed
UNION ALL SELECT 'null_price_p95', count(*) FILTER (WHERE price_p95 IS NULL) FROM feed
UNION ALL SELECT 'null_n_stores', count(*) FILTER (WHERE n_stores IS NULL) FROM feed
UNION ALL SELECT 'null_weather', count(*) FILTER (WHERE precpt IS NULL OR avg_temperature IS NULL
                                               OR avg_humidity IS NULL OR avg_wind_level IS NULL) FROM feed
UNION ALL SELECT 'null_third_category', count(*) FILTER (WHERE third_category_id IS NULL) FROM feed
UNION ALL SELECT 'p05_nonpositive', count(*) FILTER (WHERE price_p05 <= 0) FROM feed
UNION ALL SELECT 'p95_nonpositive', count(*) FILTER (WHERE price_p95 <= 0) FROM feed
UNION ALL SELECT 'crossed', count(*) FILTER (WHERE price_p05 > price_p95) FROM feed
UNION ALL SELECT 'zero_width', count(*) FILTER (WHERE price_p05 = price_p95) FROM feed
UNION ALL SELECT 'late', count(*) FILTER (WHERE CAST(ingested_at AS DATE) - dt >= 2) FROM feed
UNION ALL SELECT 'superseded', count(*) FILTER (WHERE ingested_at < latest) FROM usable
UNION ALL SELECT 'calendar_mismatch', count(*) FILTER (WHERE coalesce(dow <> isodow(dt) - 1
      OR day_of_month <> dayofmonth(dt) OR month <> month(dt), false)) FROM feed
"""


def history_as_of(spark: SparkSession, base_dir: str, as_of: str = "2024-05-09 00:00:00") -> DataFrame:
    """The current history as known at ``as_of`` (records ingested by then only)."""
    cur = ing.history_as_of(ing.read_feed(spark, base_dir), as_of)
    return cur.select("product_id", "dt", "price_p05", "price_p95", "n_stores", "third_category_id", "ingested_at")


HISTORY_AS_OF_SQL = f"""
WITH feed AS ({ing.FEED_SQL} WHERE ingested_at <= TIMESTAMP '2024-05-09 00:00:00')
SELECT product_id, dt, price_p05, price_p95, n_stores, third_category_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, dt ORDER BY {ing.WINNER_ORDER_SQL}) AS rn
  FROM feed WHERE dt IS NOT NULL AND price_p05 IS NOT NULL AND price_p95 IS NOT NULL
) AS r WHERE rn = 1
"""


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored row and column counts of the four project tables."""
    frames = []
    for name in SCHEMAS:
        raw = spark.read.parquet(table_path(base_dir, name))
        frames.append(
            raw.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(raw.columns)).alias("columns")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_SHAPE_SQL = """
SELECT 'price_history' AS table_name, count(*) AS rows, 20 AS columns FROM price_history
UNION ALL SELECT 'price_scoring', count(*), 19 FROM price_scoring
UNION ALL SELECT 'scoring_truth', count(*), 3 FROM scoring_truth
UNION ALL SELECT 'band_submissions', count(*), 7 FROM band_submissions
"""

# ---------------------------------------------------------------- splits and filters


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.time_split(_history(spark, base_dir, []), CUTOFF).select(*KEY, "split")


TIME_SPLIT_SQL = W(
    "SELECT product_id, dt, CASE WHEN dt < DATE '2024-05-09' THEN 'train' ELSE 'validation' END AS split FROM current_history"
)


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.split_summary(cleaning.time_split(_history(spark, base_dir, []), CUTOFF))


SPLIT_SUMMARY_SQL = W(
    """SELECT split, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS rows, count(DISTINCT product_id) AS products
    FROM (SELECT *, CASE WHEN dt < DATE '2024-05-09' THEN 'train' ELSE 'validation' END AS split FROM current_history) AS s
    GROUP BY split"""
)


def filter_positive_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.filter_positive_price(_history(spark, base_dir, [])).select(*KEY, "price_p05", "price_p95")


FILTER_POSITIVE_PRICE_SQL = W("SELECT product_id, dt, price_p05, price_p95 FROM current_history WHERE price_p05 > 0")


def filter_valid_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.filter_valid_interval(_history(spark, base_dir, [])).select(*KEY, "price_p05", "price_p95")


FILTER_VALID_INTERVAL_SQL = W(
    "SELECT product_id, dt, price_p05, price_p95 FROM current_history WHERE price_p05 <= price_p95"
)

_INCOMPLETE = list(cleaning.INCOMPLETE_COLUMNS)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(_history(spark, base_dir, _INCOMPLETE), _INCOMPLETE).select(*KEY, *_INCOMPLETE)


DROP_INCOMPLETE_SQL = W(
    f"""SELECT product_id, dt, {', '.join(_INCOMPLETE)} FROM current_history
    WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _INCOMPLETE)}"""
)


def fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_constant(_history(spark, base_dir, CONTEXT_COLUMNS)).select(*KEY, *CONTEXT_COLUMNS)


FILL_CONSTANT_SQL = W(
    f"SELECT product_id, dt, {', '.join(f'coalesce({c}, 0.0) AS {c}' for c in CONTEXT_COLUMNS)} FROM current_history"
)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.impute_median(ing.materialized_history(spark, base_dir, CONTEXT_COLUMNS)).select(*KEY, *CONTEXT_COLUMNS)


IMPUTE_MEDIAN_SQL = W(
    f"""SELECT product_id, dt, {', '.join(f'coalesce({c}, (SELECT median({c}) FROM current_history)) AS {c}' for c in CONTEXT_COLUMNS)}
    FROM current_history"""
)


def sample_rows(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return cleaning.sample_rows(_history(spark, base_dir, []), n, seed).select(*KEY, "price_p05", "price_p95")


def segment_rows(spark: SparkSession, base_dir: str, category=None) -> DataFrame:
    """Rows of one third-level category; by default the one with the most rows."""
    hist = ing.materialized_history(spark, base_dir, ["third_category_id"])
    if category is None:
        category = cleaning.most_frequent(hist, "third_category_id")
    return cleaning.segment_rows(hist, "third_category_id", category).select(
        *KEY, "third_category_id", "price_p05", "price_p95"
    )


SEGMENT_ROWS_SQL = W(
    """SELECT product_id, dt, third_category_id, price_p05, price_p95 FROM current_history
    WHERE third_category_id = (SELECT third_category_id FROM current_history WHERE third_category_id IS NOT NULL
                               GROUP BY third_category_id ORDER BY count(*) DESC, third_category_id LIMIT 1)"""
)

# ---------------------------------------------------------------- derived columns


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.calendar_parts(_history(spark, base_dir, [])).select(*KEY, "dow", "day_of_month", "month")


CALENDAR_PARTS_SQL = W(
    """SELECT product_id, dt, CAST(isodow(dt) - 1 AS INTEGER) AS dow, CAST(dayofmonth(dt) AS INTEGER) AS day_of_month,
    CAST(month(dt) AS INTEGER) AS month FROM current_history"""
)


def interval_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervals.interval_geometry(_history(spark, base_dir, [])).select(*KEY, "price_mid", "price_range", "rel_price_range")


INTERVAL_GEOMETRY_SQL = W(
    """SELECT product_id, dt, (price_p05 + price_p95) / 2 AS price_mid, price_p95 - price_p05 AS price_range,
    CASE WHEN (price_p05 + price_p95) / 2 + 1e-6 = 0 THEN NULL
         ELSE (price_p95 - price_p05) / ((price_p05 + price_p95) / 2 + 1e-6) END AS rel_price_range
    FROM current_history"""
)


def cyclic_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    out = calendar.cyclic_encode(_history(spark, base_dir, ["week_of_year"]))
    return out.select(*KEY, *[f"{p}_{f}" for p in calendar.CYCLE_PERIODS for f in ("sin", "cos")])


CYCLIC_ENCODE_SQL = W(
    "SELECT product_id, dt, "
    + ", ".join(
        f"sin({p} * (2 * pi() / {n})) AS {p}_sin, cos({p} * (2 * pi() / {n})) AS {p}_cos"
        for p, n in calendar.CYCLE_PERIODS.items()
    )
    + " FROM current_history"
)


def power_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.power_features(_history(spark, base_dir, ["avg_temperature", "avg_humidity", "avg_wind_level"])).select(
        *KEY, "temp_squared", "temp_cub", "humidity_squared", "wind_squared"
    )


POWER_FEATURES_SQL = W(
    """SELECT product_id, dt, avg_temperature * avg_temperature AS temp_squared,
    avg_temperature * avg_temperature * avg_temperature AS temp_cub,
    avg_humidity * avg_humidity AS humidity_squared, avg_wind_level * avg_wind_level AS wind_squared
    FROM current_history"""
)


def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.log_features(_history(spark, base_dir, ["n_stores", "precpt"])).select(*KEY, "precpt_log", "log_width", "n_stores_log")


LOG_FEATURES_SQL = W(
    """SELECT product_id, dt,
    CASE WHEN 1.0 + precpt > 0 THEN ln(1.0 + precpt) END AS precpt_log,
    CASE WHEN price_p95 - price_p05 + 1e-6 > 0 THEN ln(price_p95 - price_p05 + 1e-6) END AS log_width,
    CASE WHEN n_stores + 1.0 > 0 THEN ln(n_stores + 1.0) END AS n_stores_log
    FROM current_history"""
)


def ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.ratio_features(_history(spark, base_dir, ["n_stores"])).select(*KEY, "n_stores_inv", "width_per_store")


RATIO_FEATURES_SQL = W(
    """SELECT product_id, dt,
    CASE WHEN n_stores + 1.0 <> 0 THEN 1.0 / (n_stores + 1.0) END AS n_stores_inv,
    CASE WHEN n_stores + 1.0 <> 0 THEN (price_p95 - price_p05) / (n_stores + 1.0) END AS width_per_store
    FROM current_history"""
)

_FLAGS = ["is_cold", "is_hot", "is_rainy", "is_dry", "is_windy"]


def threshold_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.threshold_flags(_history(spark, base_dir, WEATHER_COLUMNS)).select(*KEY, *_FLAGS)


_FLAG_SQL = """CASE WHEN avg_temperature < -1 THEN 1 ELSE 0 END AS is_cold,
    CASE WHEN avg_temperature > 1 THEN 1 ELSE 0 END AS is_hot,
    CASE WHEN precpt > 0.5 THEN 1 ELSE 0 END AS is_rainy,
    CASE WHEN avg_humidity < 0.3 THEN 1 ELSE 0 END AS is_dry,
    CASE WHEN avg_wind_level > 0.7 THEN 1 ELSE 0 END AS is_windy"""

THRESHOLD_FLAGS_SQL = W(f"SELECT product_id, dt, {_FLAG_SQL} FROM current_history")

_NAMED = [
    "stores_holiday",
    "stores_activity",
    "temp_humidity",
    "dow_holiday_interaction",
    "cold_holiday",
    "hot_activity",
    "rainy_holiday",
    "windy_activity",
    "log_stores_dow",
    "temp_precpt_interaction",
    "humidity_wind_interaction",
]


def named_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.named_interactions(_history(spark, base_dir, [*CONTEXT_COLUMNS, "activity_flag", "holiday_flag"])).select(*KEY, *_NAMED)


NAMED_INTERACTIONS_SQL = W(
    f"""SELECT product_id, dt, n_stores * holiday_flag AS stores_holiday, n_stores * activity_flag AS stores_activity,
    avg_temperature * avg_humidity AS temp_humidity, CAST(dow * holiday_flag AS INTEGER) AS dow_holiday_interaction,
    CAST(is_cold * holiday_flag AS INTEGER) AS cold_holiday, CAST(is_hot * activity_flag AS INTEGER) AS hot_activity,
    CAST(is_rainy * holiday_flag AS INTEGER) AS rainy_holiday, CAST(is_windy * activity_flag AS INTEGER) AS windy_activity,
    CASE WHEN n_stores + 1.0 > 0 THEN ln(n_stores + 1.0) END * dow AS log_stores_dow,
    avg_temperature * precpt AS temp_precpt_interaction, avg_humidity * avg_wind_level AS humidity_wind_interaction
    FROM (SELECT *, {_FLAG_SQL} FROM current_history) AS f"""
)

_PAIR_NAMES = list(weather.PAIRWISE_MEASURE_NAMES)


def pairwise_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [f"{a}_x_{b}" for i, a in enumerate(_PAIR_NAMES) for b in _PAIR_NAMES[i + 1 :]]
    return weather.pairwise_interactions(_history(spark, base_dir, CONTEXT_COLUMNS)).select(*KEY, *cols)


_PAIR_SQL = {
    "width": "(price_p95 - price_p05)",
    "n_stores": "n_stores",
    "temp": "avg_temperature",
    "humidity": "avg_humidity",
    "precpt": "precpt",
    "wind": "avg_wind_level",
    "log_width": "(CASE WHEN price_p95 - price_p05 + 1e-6 > 0 THEN ln(price_p95 - price_p05 + 1e-6) END)",
}
PAIRWISE_INTERACTIONS_SQL = W(
    "SELECT product_id, dt, "
    + ", ".join(
        f"{_PAIR_SQL[a]} * {_PAIR_SQL[b]} AS {a}_x_{b}" for i, a in enumerate(_PAIR_NAMES) for b in _PAIR_NAMES[i + 1 :]
    )
    + " FROM current_history"
)


def polynomial_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.polynomial_features(_history(spark, base_dir, ["avg_temperature", "avg_humidity"])).select(
        *KEY, "poly_t", "poly_h", "poly_t2", "poly_th", "poly_h2"
    )


POLYNOMIAL_FEATURES_SQL = W(
    """SELECT product_id, dt, avg_temperature AS poly_t, avg_humidity AS poly_h,
    avg_temperature * avg_temperature AS poly_t2, avg_temperature * avg_humidity AS poly_th,
    avg_humidity * avg_humidity AS poly_h2 FROM current_history"""
)


def repair_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervals.repair_interval(_history(spark, base_dir, [])).select(*KEY, "price_p05", "price_p95")


_REPAIRED_SQL = """SELECT product_id, dt, lo2 AS price_p05, greatest(price_p95, lo2 + 0.01::DOUBLE, 0.02::DOUBLE) AS price_p95
    FROM (SELECT *, greatest(least(price_p05, price_p95), 0.01::DOUBLE) AS lo2 FROM current_history) AS r"""
REPAIR_INTERVAL_SQL = W(_REPAIRED_SQL)


def apply_calibration(spark: SparkSession, base_dir: str, shift: float = 0.05, mult: float = 0.6) -> DataFrame:
    repaired = intervals.repair_interval(_history(spark, base_dir, []))
    return intervals.apply_calibration(repaired, shift, mult).select(*KEY, "price_p05", "price_p95")


APPLY_CALIBRATION_SQL = W(
    f"""SELECT product_id, dt, lo3 AS price_p05, greatest(c + h, lo3 + 0.01::DOUBLE) AS price_p95 FROM (
      SELECT *, greatest(c - h, 0.01::DOUBLE) AS lo3 FROM (
        SELECT product_id, dt, (price_p05 + price_p95) / 2 * (1.0::DOUBLE + 0.05::DOUBLE) AS c,
               (price_p95 - price_p05) * 0.6::DOUBLE / 2 AS h
        FROM ({_REPAIRED_SQL}) AS rep) AS a) AS b"""
)

# ---------------------------------------------------------------- statistics


def price_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.price_quality_counts(_history(spark, base_dir, []))


PRICE_QUALITY_COUNTS_SQL = W(
    """SELECT count(*) AS rows, count(*) FILTER (WHERE price_p05 <= 0) AS p05_nonpositive,
    count(*) FILTER (WHERE price_p95 <= 0) AS p95_nonpositive, count(*) FILTER (WHERE price_p95 = price_p05) AS zero_width,
    CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE price_p95 = price_p05) * 100.0 / count(*) END AS zero_width_pct
    FROM current_history"""
)


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    out = stats.product_stats(_history(spark, base_dir, []))
    return out.select("product_id", "rows", *[f"{m}_{f}" for m in stats.BAND_MEASURES for f in ("mean", "std", "min", "max")])


_STAT_SQL = ", ".join(
    f"avg({e}) AS {m}_mean, stddev_samp({e}) AS {m}_std, min({e}) AS {m}_min, max({e}) AS {m}_max"
    for m, e in (("price_p05", "price_p05"), ("price_p95", "price_p95"), ("price_width", "price_p95 - price_p05"))
)
PRODUCT_STATS_SQL = W(f"SELECT product_id, count(*) AS rows, {_STAT_SQL} FROM current_history GROUP BY product_id")


def attach_product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    from bandwise.operators.joins import attach_product_stats as attach

    hist = _history(spark, base_dir, [])
    cols = [f"{m}_{f}" for m in stats.BAND_MEASURES for f in ("mean", "std", "min", "max")]
    return attach(hist.select(*KEY), stats.product_stats(hist).drop("rows")).select(*KEY, *cols)


ATTACH_PRODUCT_STATS_SQL = W(
    "SELECT h.product_id, h.dt, "
    + ", ".join(f"coalesce(s.{m}_{f}, 0) AS {m}_{f}" for m in stats.BAND_MEASURES for f in ("mean", "std", "min", "max"))
    + f" FROM current_history AS h LEFT JOIN (SELECT product_id, {_STAT_SQL} FROM current_history GROUP BY product_id) AS s"
    + " ON h.product_id = s.product_id"
)


def category_width_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.category_width_table(_history(spark, base_dir, ["third_category_id"]))


_AFTER_FIRST_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt) AS rn
    FROM current_history) AS x WHERE rn > 1)"""

CATEGORY_WIDTH_TABLE_SQL = W(
    f"""SELECT third_category_id, median(price_p95 - price_p05) AS median_width, count(*) AS rows
    FROM {_AFTER_FIRST_SQL} AS t WHERE third_category_id IS NOT NULL GROUP BY third_category_id"""
)


def global_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.global_medians(_history(spark, base_dir, []))


GLOBAL_MEDIANS_SQL = W(
    f"""SELECT median(price_p95 - price_p05) AS median_width, median(price_p05) AS median_p05,
    median(price_p95) AS median_p95, count(*) AS rows FROM {_AFTER_FIRST_SQL} AS t"""
)


def mean_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.mean_by_flag(_history(spark, base_dir, ["activity_flag", "holiday_flag"]))


MEAN_BY_FLAG_SQL = W(
    """SELECT 'activity_flag' AS flag, activity_flag AS value, avg(price_p05) AS mean_p05, avg(price_p95) AS mean_p95,
    avg(price_p95 - price_p05) AS mean_width, count(*) AS rows FROM current_history GROUP BY activity_flag
    UNION ALL
    SELECT 'holiday_flag', holiday_flag, avg(price_p05), avg(price_p95), avg(price_p95 - price_p05), count(*)
    FROM current_history GROUP BY holiday_flag"""
)


def daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.daily_means(_history(spark, base_dir, []))


DAILY_MEANS_SQL = W(
    """SELECT dt, avg(price_p05) AS mean_p05, avg(price_p95) AS mean_p95, avg(price_p95 - price_p05) AS mean_width,
    count(*) AS rows FROM current_history GROUP BY dt"""
)


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.seasonal_profile(_history(spark, base_dir, []))


SEASONAL_PROFILE_SQL = W(
    """SELECT 'dow' AS part, CAST(isodow(dt) - 1 AS INTEGER) AS value, avg(price_p95 - price_p05) AS mean_width,
    count(*) AS rows FROM current_history GROUP BY 2
    UNION ALL SELECT 'month', CAST(month(dt) AS INTEGER), avg(price_p95 - price_p05), count(*) FROM current_history GROUP BY 2"""
)

_HIST_MEASURES = [
    ("price_p05", "price_p05"),
    ("price_p95", "price_p95"),
    ("price_mid", "(price_p05 + price_p95) / 2"),
    ("price_range", "price_p95 - price_p05"),
]


def price_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    hist = _history(spark, base_dir, [])
    measures = [
        ("price_p05", F.col("price_p05")),
        ("price_p95", F.col("price_p95")),
        ("price_mid", intervals.midpoint("price_p05", "price_p95")),
        ("price_range", intervals.width("price_p05", "price_p95")),
    ]
    return stats.histogram(hist, measures, bins)


def _binned_sql(x: str, lo: str, hi: str, bins: int) -> str:
    return f"least(greatest(CAST(floor(({x} - {lo}) / (({hi} - {lo}) / {bins})) AS INTEGER), 0), {bins - 1})"


PRICE_HISTOGRAM_SQL = W(
    f"""
, stacked AS ({' UNION ALL '.join(f"SELECT '{m}' AS measure, {e} AS x FROM current_history" for m, e in _HIST_MEASURES)}),
spans AS (SELECT measure, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                 CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS hi
          FROM stacked WHERE x IS NOT NULL GROUP BY measure),
counted AS (SELECT s.measure, {_binned_sql('x', 'lo', 'hi', 100)} AS bin, count(*) AS rows
            FROM stacked AS s JOIN spans AS p ON s.measure = p.measure WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT p.measure, CAST(b.bin AS INTEGER) AS bin, p.lo + b.bin * ((p.hi - p.lo) / 100) AS lo,
       p.lo + (b.bin + 1) * ((p.hi - p.lo) / 100) AS hi, coalesce(c.rows, 0) AS rows
FROM spans AS p CROSS JOIN (SELECT range AS bin FROM range(100)) AS b
LEFT JOIN counted AS c ON c.measure = p.measure AND c.bin = b.bin
"""
)

_SCATTER_PAIRS_SQL = [
    ("temp_price", "avg_temperature", "price_p05"),
    ("stores_width", "n_stores", "price_p95 - price_p05"),
    ("p05_p95", "price_p05", "price_p95"),
]


def scatter_density(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    hist = _history(spark, base_dir, ["n_stores", "avg_temperature"])
    pairs = [
        ("temp_price", F.col("avg_temperature"), F.col("price_p05")),
        ("stores_width", F.col("n_stores"), intervals.width("price_p05", "price_p95")),
        ("p05_p95", F.col("price_p05"), F.col("price_p95")),
    ]
    return stats.scatter_density(hist, pairs, bins)


SCATTER_DENSITY_SQL = W(
    f"""
, stacked AS ({' UNION ALL '.join(f"SELECT '{n}' AS pair, {x} AS x, {y} AS y FROM current_history" for n, x, y in _SCATTER_PAIRS_SQL)}),
kept AS (SELECT * FROM stacked WHERE x IS NOT NULL AND y IS NOT NULL),
spans AS (SELECT pair,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo, CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS xhi,
    CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo, CASE WHEN min(y) = max(y) THEN min(y) + 0.5 ELSE max(y) END AS yhi
    FROM kept GROUP BY pair)
SELECT k.pair, {_binned_sql('x', 'xlo', 'xhi', 20)} AS x_bin, {_binned_sql('y', 'ylo', 'yhi', 20)} AS y_bin, count(*) AS rows
FROM kept AS k JOIN spans AS s ON k.pair = s.pair GROUP BY 1, 2, 3
"""
)


def hierarchy_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.hierarchy_stats(_history(spark, base_dir, ["n_stores", *CATEGORY_COLUMNS]))


def category_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median band width per third-level category and its change on the week before."""
    return stats.category_drift(_history(spark, base_dir, ["third_category_id"]))


CATEGORY_DRIFT_SQL = W(
    """, weekly AS (SELECT third_category_id, CAST(date_trunc('week', dt) AS DATE) AS week_start,
           count(*) AS rows, median(price_p95 - price_p05) AS median_width
    FROM current_history WHERE third_category_id IS NOT NULL GROUP BY 1, 2)
    SELECT a.third_category_id, a.week_start, a.rows, a.median_width, b.median_width AS prev_median_width,
           a.median_width - b.median_width AS width_change,
           CASE WHEN b.median_width <> 0 THEN (a.median_width - b.median_width) / b.median_width END AS width_change_pct
    FROM weekly AS a LEFT JOIN weekly AS b
      ON a.third_category_id = b.third_category_id AND CAST(b.week_start + INTERVAL 7 DAY AS DATE) = a.week_start"""
)


HIERARCHY_STATS_SQL = W(
    " UNION ALL ".join(
        f"""SELECT '{lv}' AS level, {lv} AS category_id, avg(price_p05) AS price_05_mean, stddev_samp(price_p05) AS price_05_std,
        avg(price_p95) AS price_95_mean, stddev_samp(price_p95) AS price_95_std, avg(n_stores) AS n_stores_mean, count(*) AS rows
        FROM current_history WHERE {lv} IS NOT NULL GROUP BY {lv}"""
        for lv in stats.HIERARCHY_LEVELS
    )
)


def describe_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """n_stores of history rows beside n_stores of scoring rows whose product has no history.

    Both cohorts are always listed; one without rows has a count of 0 and null statistics.
    """
    hist = _history(spark, base_dir, ["n_stores"])
    scoring = _scoring(spark, base_dir)
    new_rows = scoring.join(sets.distinct_keys(hist), "product_id", "left_anti")
    both = hist.select(F.lit("history").alias("cohort"), "n_stores").unionByName(
        new_rows.select(F.lit("new_products").alias("cohort"), "n_stores")
    )
    described = stats.describe_values(both, "n_stores", "cohort")
    cohorts = spark.createDataFrame([("history",), ("new_products",)], "cohort string")
    return cohorts.join(described, "cohort", "left").select(
        "cohort", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


DESCRIBE_COHORTS_SQL = W(
    """, cohort_rows AS (
      SELECT 'history' AS cohort, n_stores FROM current_history
      UNION ALL SELECT 'new_products', n_stores FROM price_scoring
      WHERE product_id NOT IN (SELECT product_id FROM current_history))
    SELECT c.cohort, count(n_stores) AS count, avg(n_stores) AS mean, stddev_samp(n_stores) AS std, min(n_stores) AS min,
    quantile_cont(n_stores, 0.25) AS q25, quantile_cont(n_stores, 0.5) AS q50, quantile_cont(n_stores, 0.75) AS q75,
    max(n_stores) AS max FROM (VALUES ('history'), ('new_products')) AS c (cohort) LEFT JOIN cohort_rows AS r
    ON r.cohort = c.cohort GROUP BY c.cohort"""
)


def approx_category_width(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_category_width(_history(spark, base_dir, ["third_category_id"]))


def approx_band_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_band_quantiles(_history(spark, base_dir, ["management_group_id"]))


def approx_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_product_counts(ing.read_feed(spark, base_dir))


# ---------------------------------------------------------------- series and order


def last_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.last_observation(_history(spark, base_dir, []))


LAST_OBSERVATION_SQL = W(
    """SELECT product_id, max(dt) AS last_dt, arg_max(price_p05, dt) AS price_p05_last,
    arg_max(price_p95, dt) AS price_p95_last, count(*) AS rows FROM current_history GROUP BY product_id"""
)


def product_trace(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """One product's lower bound beside its previous row's; by default the product with most rows."""
    hist = _history(spark, base_dir, [])
    if product_id is None:
        product_id = cleaning.most_frequent(hist, "product_id")
    return series.product_trace(hist, product_id)


PRODUCT_TRACE_SQL = W(
    """SELECT product_id, dt, price_p05, lag(price_p05) OVER (ORDER BY dt) AS price_p05_lag1 FROM current_history
    WHERE product_id = (SELECT product_id FROM current_history GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)"""
)


def sort_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each history row in (product_id as text, dt) order, without a global window."""
    return ranking.dense_positions(_history(spark, base_dir, []).select(*KEY), KEY)


SORT_PANEL_SQL = W("SELECT product_id, dt, row_number() OVER (ORDER BY product_id, dt) - 1 AS position FROM current_history")


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based positions of scoring rows in row_id order."""
    return ranking.dense_positions(_scoring(spark, base_dir).select("row_id"), ["row_id"])


ASSIGN_ROW_IDS_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM price_scoring"

# ---------------------------------------------------------------- key sets


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.distinct_keys(_history(spark, base_dir, []))


DISTINCT_KEYS_SQL = W("SELECT DISTINCT product_id FROM current_history")


def common_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.common_products(_history(spark, base_dir, []), _scoring(spark, base_dir))


COMMON_PRODUCTS_SQL = W("SELECT product_id FROM current_history INTERSECT SELECT product_id FROM price_scoring")


def exclusive_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.exclusive_products(_history(spark, base_dir, []), _scoring(spark, base_dir))


EXCLUSIVE_PRODUCTS_SQL = W(
    """SELECT product_id, 'history_only' AS side FROM (SELECT product_id FROM current_history EXCEPT SELECT product_id FROM price_scoring) AS a
    UNION ALL
    SELECT product_id, 'scoring_only' FROM (SELECT product_id FROM price_scoring EXCEPT SELECT product_id FROM current_history) AS b"""
)


def product_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sets.product_overlap_report(_history(spark, base_dir, []), _scoring(spark, base_dir))


PRODUCT_OVERLAP_REPORT_SQL = W(
    """, h AS (SELECT DISTINCT product_id FROM current_history), s AS (SELECT DISTINCT product_id FROM price_scoring),
    c AS (SELECT
      (SELECT count(*) FROM h) AS history_products, (SELECT count(*) FROM s) AS scoring_products,
      (SELECT count(*) FROM h JOIN s USING (product_id)) AS common,
      (SELECT count(*) FROM h WHERE product_id NOT IN (SELECT product_id FROM s)) AS history_only,
      (SELECT count(*) FROM s WHERE product_id NOT IN (SELECT product_id FROM h)) AS new_products)
    SELECT *, CASE WHEN scoring_products = 0 THEN NULL ELSE common * 100.0 / scoring_products END AS common_pct,
    CASE WHEN scoring_products = 0 THEN NULL ELSE new_products * 100.0 / scoring_products END AS new_pct FROM c"""
)


def flag_new_products(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = sets.flag_new_products(_scoring(spark, base_dir), _history(spark, base_dir, []))
    return flagged.select("row_id", "product_id", "is_new_product")


FLAG_NEW_PRODUCTS_SQL = W(
    """SELECT row_id, product_id, product_id NOT IN (SELECT product_id FROM current_history) AS is_new_product
    FROM price_scoring"""
)
