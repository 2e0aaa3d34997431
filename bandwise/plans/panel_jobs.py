"""Jobs that follow products through time: a gapless daily panel, a price index per category, changes between two moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.intervals import midpoint
from bandwise.operators.ranking import checkpointed
from bandwise.operators.stats import HIERARCHY_LEVELS
from bandwise.plans.repair_jobs import BOUNDS, corrected_bounds, mark_unit_errors
from bandwise.sources import ingest as ing

# ---------------------------------------------------------------- daily panel


def fill_days(history: DataFrame) -> DataFrame:
    """One row per product and day from its first date to its last; missing days carry the last known band.

    ``age_days`` tells how old a row's band is. Lags and means count days of this panel and look only back.
    """
    by_day = Window.partitionBy("product_id").orderBy("dt")
    last = F.coalesce(F.date_sub(F.lead("dt").over(by_day), 1), F.col("dt"))
    known = history.select("product_id", F.col("dt").alias("known"), *BOUNDS, F.sequence("dt", last).alias("days"))
    panel = known.select("product_id", F.explode("days").alias("dt"), "known", *BOUNDS)
    week = by_day.rowsBetween(-7, -1)
    return panel.select(
        "product_id", "dt", (F.col("dt") == F.col("known")).alias("observed"), F.datediff("dt", "known").alias("age_days"), *BOUNDS,
        *[F.lag(c).over(by_day).alias(f"{c}_lag1") for c in BOUNDS], *[F.avg(c).over(week).alias(f"{c}_7d") for c in BOUNDS],
    )


def daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """``fill_days`` of the current history under ``base_dir``."""
    return fill_days(ing.current_history(spark, base_dir, []))


DAILY_PANEL_SQL = ing.with_current_history(
    """, ends AS (SELECT product_id, min(dt) AS a, max(dt) AS b FROM current_history GROUP BY 1),
    days AS (SELECT product_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dt FROM ends),
    panel AS (SELECT d.product_id, d.dt, d.dt = h.dt AS observed, CAST(d.dt - h.dt AS INTEGER) AS age_days, h.price_p05, h.price_p95
              FROM days AS d ASOF JOIN current_history AS h ON d.product_id = h.product_id AND d.dt >= h.dt)
    SELECT *, lag(price_p05) OVER w AS price_p05_lag1, lag(price_p95) OVER w AS price_p95_lag1,
           avg(price_p05) OVER week AS price_p05_7d, avg(price_p95) OVER week AS price_p95_7d
    FROM panel WINDOW w AS (PARTITION BY product_id ORDER BY dt),
                      week AS (PARTITION BY product_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""
)


# ---------------------------------------------------------------- price index


def chained_index(history: DataFrame) -> DataFrame:
    """Weekly price index of every category at each level, from products priced in two successive weeks.

    A product is compared only with itself, so products that come or go don't move the index. Weeks
    are those in which the category has rows. Rows with a crossed band or a bound of 0 or less don't count.
    """
    rows = history.where("0 < price_p05 AND price_p05 <= price_p95")
    week = F.date_sub("dt", F.weekday("dt"))
    weekly = rows.groupBy("product_id", week.alias("week"), *HIERARCHY_LEVELS).agg(F.sum(F.log(midpoint(*BOUNDS))).alias("logs"), F.count(F.lit(1)).alias("n"))
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).cast("long").alias("category_id")) for c in HIERARCHY_LEVELS]))
    category = ["level", "category_id"]
    prices = weekly.select("product_id", "week", "logs", "n", levels).where("category_id IS NOT NULL")
    prices = prices.groupBy(*category, "product_id", "week").agg((F.sum("logs") / F.sum("n")).alias("price"))
    own = Window.partitionBy(*category, "product_id").orderBy("week")
    moves = prices.select(*category, "week", F.lag("week").over(own).alias("since"), (F.col("price") - F.lag("price").over(own)).alias("move"))
    # From here on there is one row per category and pair of weeks.
    moves = moves.groupBy(*category, "week", "since").agg(F.sum("move").alias("moved"), F.count(F.lit(1)).alias("products"))
    day = F.unix_date("week")
    before = F.max("week").over(Window.partitionBy(*category).orderBy(day).rangeBetween(Window.unboundedPreceding, -1))
    matched = F.col("since") == F.col("before")
    steps = moves.withColumn("before", before).groupBy(*category, "week").agg(
        F.coalesce(F.sum(F.when(matched, F.col("products"))), F.lit(0).cast("long")).alias("matched"), F.sum(F.when(matched, F.col("moved"))).alias("moved")
    )
    steps = steps.select(*category, "week", "matched", F.when(F.col("matched") > 0, F.col("moved") / F.col("matched")).alias("change"))
    total = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy(*category).orderBy("week"))
    return steps.withColumn("price_index", 100 * F.exp(total))


def price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """``chained_index`` of the current history under ``base_dir``, with unit errors corrected."""
    history = checkpointed(ing.current_history(spark, base_dir, HIERARCHY_LEVELS))
    return chained_index(mark_unit_errors(history).withColumns(corrected_bounds()))


PRICE_INDEX_SQL = ing.with_current_history(
    """, m AS (SELECT *, median((price_p05 + price_p95) / 2) OVER (PARTITION BY product_id) AS med FROM current_history),
    f AS (SELECT * REPLACE (price_p05 / u AS price_p05, price_p95 / u AS price_p95)
          FROM (SELECT *, CASE WHEN med > 0 AND (price_p05 + price_p95) / 2 > 10 * med THEN 100 ELSE 1 END AS u FROM m)),
    s AS ("""
    + " UNION ALL ".join(f"SELECT '{c}' AS level, {c} AS category_id, * FROM f WHERE {c} IS NOT NULL" for c in HIERARCHY_LEVELS)
    + """), p AS (SELECT level, category_id, CAST(date_trunc('week', dt) AS DATE) AS week, product_id, avg(ln((price_p05 + price_p95) / 2)) AS price
          FROM s WHERE 0 < price_p05 AND price_p05 <= price_p95 GROUP BY ALL),
    w AS (SELECT level, category_id, week, lag(week) OVER (PARTITION BY level, category_id ORDER BY week) AS before
          FROM (SELECT DISTINCT level, category_id, week FROM p)),
    c AS (SELECT w.level, w.category_id, w.week, count(b.price) AS matched, avg(a.price - b.price) AS change
          FROM w JOIN p AS a USING (level, category_id, week)
          LEFT JOIN p AS b ON b.level = w.level AND b.category_id = w.category_id AND b.week = w.before AND b.product_id = a.product_id GROUP BY ALL)
    SELECT *, 100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY level, category_id ORDER BY week)) AS price_index FROM c"""
)


# ---------------------------------------------------------------- changes between two moments


def changes_between(feed: DataFrame, since: str, until: str) -> DataFrame:
    """Bands that were added (``new``) or got other bounds (``revised``) after ``since`` and up to ``until``.

    Both states come from one aggregation of the feed, so nothing is joined. Raises ``ValueError`` if ``since`` is later.
    """
    since_time, until_time = (F.lit(t).cast("timestamp_ntz") for t in (since, until))
    if not feed.sparkSession.range(1).select(since_time <= until_time).first()[0]:
        raise ValueError(f"since ({since}) must not be later than until ({until})")
    record = F.struct(*ing.ORDERING)
    states = feed.where(ing.is_usable() & (F.col("ingested_at") <= until_time)).groupBy(*ing.KEY)
    both = states.agg(F.max(F.when(F.col("ingested_at") <= since_time, record)).alias("old"), F.max(record).alias("new"))
    change = F.when(F.col("old").isNull(), "new").when((F.col("old.price_p05") != F.col("new.price_p05")) | (F.col("old.price_p95") != F.col("new.price_p95")), "revised")
    bounds = [F.col(f"{state}.{c}").alias(c.replace("price", state)) for state in ("old", "new") for c in BOUNDS]
    return both.select(*ing.KEY, change.alias("change"), *bounds, "new.ingested_at").where("change IS NOT NULL")


def history_changes(spark: SparkSession, base_dir: str, since: str = "2024-06-01 00:00:00", until: str = "2024-06-08 00:00:00") -> DataFrame:
    """``changes_between`` two moments in the band feed under ``base_dir``."""
    return changes_between(ing.read_feed(spark, base_dir), since, until)


def _known_sql(moment: str) -> str:
    return (
        f"(SELECT * FROM ({ing.FEED_SQL}) AS f WHERE ingested_at <= TIMESTAMP '{moment}' AND dt IS NOT NULL AND price_p05 IS NOT NULL AND price_p95 IS NOT NULL"
        f" QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY {ing.WINNER_ORDER_SQL}) = 1)"
    )


HISTORY_CHANGES_SQL = f"""
SELECT a.product_id, a.dt, CASE WHEN b.dt IS NULL THEN 'new' ELSE 'revised' END AS change,
       b.price_p05 AS old_p05, b.price_p95 AS old_p95, a.price_p05 AS new_p05, a.price_p95 AS new_p95, a.ingested_at
FROM {_known_sql('2024-06-08 00:00:00')} AS a LEFT JOIN {_known_sql('2024-06-01 00:00:00')} AS b ON a.product_id = b.product_id AND a.dt = b.dt
WHERE b.dt IS NULL OR a.price_p05 <> b.price_p05 OR a.price_p95 <> b.price_p95
"""
