"""Jobs about categories and unfamiliar data: bands for new products, dated category periods, input drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.intervals import repair_bounds
from bandwise.operators.joins import sized_broadcast
from bandwise.operators.quantiles import exact_quantiles
from bandwise.operators.ranking import checkpointed
from bandwise.operators.series import drop_first_row
from bandwise.sources import ingest as ing
from bandwise.sources.tables import read_table

#: Category levels, closest first.
LEVELS = ["third_category_id", "second_category_id", "first_category_id", "management_group_id"]
NUMERIC_INPUTS = ["n_stores", "activity_flag", "holiday_flag", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level"]


# ---------------------------------------------------------------- bands for new products


def _levels() -> Column:
    """A row's category at each level, closest first, and ``all`` with a null id."""
    ids = [*[(c, F.col(c)) for c in LEVELS], ("all", F.lit(None))]
    return F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("level"), c.cast("long").alias("category_id")) for i, (name, c) in enumerate(ids)])


def typical_bands(history: DataFrame) -> DataFrame:
    """Exact medians of both bounds and their row count per ``level`` and ``category_id``; level ``all`` has id null."""
    rows = history.select("price_p05", "price_p95", F.explode(_levels()).alias("l")).select("l.level", "l.category_id", "price_p05", "price_p95")
    rows = checkpointed(rows.where("category_id IS NOT NULL OR level = 'all'"))
    low, high = (exact_quantiles(rows, c, [0.5], ["level", "category_id"], names=[c]) for c in ("price_p05", "price_p95"))
    high = high.select(F.col("level").alias("l"), F.col("category_id").alias("c"), "price_p95")
    return low.join(high, (F.col("level") == F.col("l")) & F.col("category_id").eqNullSafe(F.col("c"))).select("level", "category_id", "price_p05", "price_p95", F.col("n").alias("history_rows"))


def cold_start(history: DataFrame, scoring: DataFrame) -> DataFrame:
    """The typical band of the closest category with history, for scoring rows whose product has none.

    ``history`` should lack each product's first row, as the forecasts' state does. A row whose
    categories are all unknown gets the medians of the whole history, and nulls if that is empty.
    """
    new = scoring.join(history.select("product_id").distinct(), "product_id", "left_anti")
    asked = new.select("row_id", F.explode(_levels()).alias("a")).select("row_id", "a.*")
    bands = typical_bands(history).select(F.col("level").alias("l"), F.col("category_id").alias("c"), "price_p05", "price_p95", "history_rows")
    met = asked.join(sized_broadcast(checkpointed(bands)), (F.col("level") == F.col("l")) & F.col("category_id").eqNullSafe(F.col("c")), "left")
    met = met.where("history_rows IS NOT NULL OR level = 'all'")
    best = met.groupBy("row_id").agg(F.min_by(F.struct("level", "category_id", "price_p05", "price_p95", "history_rows"), "step").alias("b")).select("row_id", "b.*")
    lo, hi = repair_bounds("price_p05", "price_p95")
    return best.select("row_id", "level", "category_id", lo.alias("price_p05"), hi.alias("price_p95"), F.coalesce("history_rows", F.lit(0).cast("long")).alias("history_rows"))


def cold_start_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """``cold_start`` for the scoring rows under ``base_dir``."""
    history = checkpointed(drop_first_row(ing.current_history(spark, base_dir, LEVELS)))
    return cold_start(history, read_table(spark, base_dir, "price_scoring").select("row_id", "product_id", *LEVELS))


_KEPT_SQL = "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt) AS place FROM current_history) AS k WHERE place > 1)"

COLD_START_BANDS_SQL = ing.with_current_history(
    f", {_KEPT_SQL}, bands AS ("
    + " UNION ALL ".join(f"SELECT {i} AS step, '{c}' AS level, {c} AS id, median(price_p05) AS lo, median(price_p95) AS hi, count(*) AS n FROM kept WHERE {c} IS NOT NULL GROUP BY {c}" for i, c in enumerate(LEVELS))
    + " UNION ALL SELECT 4, 'all', NULL, median(price_p05), median(price_p95), count(*) FROM kept),"
    " new AS (SELECT * FROM price_scoring WHERE product_id NOT IN (SELECT product_id FROM kept)),"
    " met AS (SELECT row_id, b.*, row_number() OVER (PARTITION BY row_id ORDER BY step) AS place FROM new AS s JOIN bands AS b ON b.level = 'all'"
    + "".join(f" OR (b.level = '{c}' AND b.id = s.{c})" for c in LEVELS)
    + "), low AS (SELECT *, greatest(least(lo, hi), 0.01::DOUBLE) AS a FROM met WHERE place = 1)"
    " SELECT row_id, level, id AS category_id, a AS price_p05, greatest(hi, a + 0.01::DOUBLE, 0.02::DOUBLE) AS price_p95, n AS history_rows FROM low"
)


# ---------------------------------------------------------------- dated category periods


def category_periods(feed: DataFrame) -> DataFrame:
    """Each product's unbroken periods in the same four categories.

    A day's categories are those delivered last; ties go to the greater ids, the third level first.
    Days without a record don't end a period. Each period but the last ends the day before the next begins.
    """
    ids = ["third_category_id", "second_category_id", "first_category_id", "management_group_id"]
    records = feed.where("dt IS NOT NULL AND third_category_id IS NOT NULL")
    daily = records.groupBy("product_id", "dt").agg(F.max(F.struct("ingested_at", *ids)).alias("w")).select("product_id", "dt", F.struct(*[f"w.{c}" for c in ids]).alias("ids"))
    by_day = Window.partitionBy("product_id").orderBy("dt")
    before = F.lag("ids").over(by_day)
    daily = daily.withColumn("starts", F.when(before.eqNullSafe(F.col("ids")), 0).otherwise(1))
    daily = daily.withColumn("version", F.sum("starts").over(by_day).cast("int"))
    periods = daily.groupBy("product_id", "version").agg(F.first("ids").alias("ids"), F.min("dt").alias("valid_from"), F.count(F.lit(1)).alias("days"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return periods.select("product_id", "version", *[f"ids.{c}" for c in reversed(ids)], "valid_from", F.date_sub(following, 1).alias("valid_to"), "days")


def product_category_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """``category_periods`` of the band feed under ``base_dir``."""
    return category_periods(ing.read_feed(spark, base_dir))


PRODUCT_CATEGORY_HISTORY_SQL = """
WITH daily AS (
  SELECT product_id, dt, {'m': management_group_id, 'f': first_category_id, 's': second_category_id, 't': third_category_id} AS ids
  FROM price_history WHERE dt IS NOT NULL AND third_category_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY ingested_at DESC, third_category_id DESC,
                             second_category_id DESC, first_category_id DESC, management_group_id DESC) = 1),
marked AS (SELECT *, lag(ids) OVER (PARTITION BY product_id ORDER BY dt) IS DISTINCT FROM ids AS starts FROM daily),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY dt) AS version FROM marked),
periods AS (SELECT product_id, version, any_value(ids) AS ids, min(dt) AS valid_from, count(*) AS days FROM numbered GROUP BY ALL)
SELECT product_id, version::INT AS version, ids.m AS management_group_id, ids.f AS first_category_id, ids.s AS second_category_id,
       ids.t AS third_category_id, valid_from, (lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) - 1)::DATE AS valid_to, days
FROM periods
"""


# ---------------------------------------------------------------- input drift


def _running_shares(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """For each distinct value, the shares of both tables' values up to it.

    Values are range-partitioned and summed per partition, so no input's values meet in one task.
    """
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = checkpointed(counts.repartitionByRange(parts, "feature", "value").withColumn("part", F.spark_partition_id()))
    sides = ["history", "scoring"]
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides])
    offsets = offsets.select("feature", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides])
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumns({s: F.sum(s).over(within) for s in sides}).join(F.broadcast(offsets), ["feature", "part"]).join(F.broadcast(totals), "feature")
    return running.select("feature", *[F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_values")).alias(s) for s in sides])


def drift(history: DataFrame, scoring: DataFrame) -> DataFrame:
    """How far each context column's values differ between two tables.

    ``distance`` is the greatest gap between both cumulative distributions for numbers, and half the
    summed gaps between shares for categories. ``new_share`` is the share of ``scoring`` values outside
    the range, or the categories, of ``history``. Both are null when a side has no value.
    """
    features = [*NUMERIC_INPUTS, *LEVELS]

    def values(df: DataFrame, own: str, other: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) if c in LEVELS else F.lit(None)).cast("long").alias("id"),
                                   (F.col(c) if c in NUMERIC_INPUTS else F.lit(None)).cast("double").alias("value")) for c in features])
        counted = df.select(F.explode(pairs).alias("p")).groupBy("p.feature", "p.id", "p.value").agg(F.count(F.lit(1)).alias(own))
        return counted.withColumn(other, F.lit(0).cast("long"))

    both = values(history, "history", "scoring").unionByName(values(scoring, "scoring", "history"))
    counts = checkpointed(both.groupBy("feature", "id", "value").agg(F.sum("history").alias("history"), F.sum("scoring").alias("scoring")))
    missing = F.col("id").isNull() & F.col("value").isNull()
    held = [F.sum(F.when(~missing, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in ("history", "scoring")]
    nulls = [F.try_divide(F.sum(F.when(missing, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_null_share") for s in ("history", "scoring")]
    seen = F.when(F.col("history") > 0, F.col("value"))
    totals = checkpointed(counts.groupBy("feature").agg(*held, *nulls, F.min(seen).alias("least"), F.max(seen).alias("most")))
    present = counts.where(~missing).join(F.broadcast(totals), "feature")

    gap = F.abs(F.col("history") - F.col("scoring"))
    numeric = _running_shares(counts.where("value IS NOT NULL"), totals).groupBy("feature").agg(F.max(gap).alias("distance"))
    shares = F.abs(F.try_divide("history", "history_values") - F.try_divide("scoring", "scoring_values"))
    categories = present.where("id IS NOT NULL").groupBy("feature").agg((F.sum(shares) / 2).alias("distance"))
    unseen = F.when(F.col("id").isNotNull(), F.col("history") == 0).otherwise((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")))
    new = present.groupBy("feature").agg(F.sum(F.when(unseen, F.col("scoring")).otherwise(0)).alias("new"))
    usable = (F.col("history_values") > 0) & (F.col("scoring_values") > 0)
    out = totals.join(numeric.unionByName(categories), "feature", "left").join(new, "feature", "left")
    return out.select(
        "feature", "history_values", "scoring_values", "history_null_share", "scoring_null_share",
        F.when(usable, F.col("distance")).alias("distance"), F.when(usable, F.try_divide("new", "scoring_values")).alias("new_share"),
    )


def input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """``drift`` between all delivered history records and the scoring rows under ``base_dir``."""
    return drift(ing.read_feed(spark, base_dir), read_table(spark, base_dir, "price_scoring"))


def _drift_sql(c: str, numeric: bool) -> str:
    clean = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
    distance = "max(abs(hc - sc))" if numeric else "sum(abs(h - s)) / 2"
    new = "x < (SELECT min(x) FROM h) OR x > (SELECT max(x) FROM h)" if numeric else "x NOT IN (SELECT x FROM h WHERE x IS NOT NULL)"
    return f"""SELECT * FROM (WITH h AS (SELECT {clean} AS x FROM price_history), s AS (SELECT {clean} AS x FROM price_scoring),
 n AS (SELECT (SELECT count(x) FROM h) AS hn, (SELECT count(x) FROM s) AS sn),
 v AS (SELECT x, sum(a) / any_value(hn) AS h, sum(b) / any_value(sn) AS s FROM (SELECT x, 1 AS a, 0 AS b FROM h UNION ALL SELECT x, 0, 1 FROM s), n WHERE x IS NOT NULL GROUP BY x),
 r AS (SELECT *, sum(h) OVER (ORDER BY x) AS hc, sum(s) OVER (ORDER BY x) AS sc FROM v)
SELECT '{c}' AS feature, hn AS history_values, sn AS scoring_values, 1 - hn / (SELECT count(*) FROM h) AS history_null_share,
 1 - sn / (SELECT count(*) FROM s) AS scoring_null_share, (SELECT {distance} FROM r) AS distance, (SELECT count(*) FROM s WHERE {new}) / sn AS new_share FROM n)"""


INPUT_DRIFT_SQL = " UNION ALL ".join([*[_drift_sql(c, True) for c in NUMERIC_INPUTS], *[_drift_sql(c, False) for c in LEVELS]])
