"""Grouped statistics and reports over the curated history.

Reports that look at several groupings (flags, calendar parts, hierarchy levels, measures)
stack the groupings with ``inline`` and aggregate once, so the table is scanned once and
every aggregate is combined map-side before its shuffle. A grouping with only a handful of
values (a 0/1 flag) therefore never piles its rows onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwise.operators.quantiles import exact_median_values, exact_quantiles
from bandwise.operators.ranking import checkpointed
from bandwise.operators.series import drop_first_row

BAND_MEASURES = ("price_p05", "price_p95", "price_width")
HIERARCHY_LEVELS = ("management_group_id", "first_category_id", "second_category_id", "third_category_id")


def _width() -> Column:
    return F.col("price_p95") - F.col("price_p05")


def _stack(df: DataFrame, name_col: str, value_col: str, items: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """One row per (input row, item) with the item's name and value."""
    structs = [F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in items]
    return df.select(*keep, F.inline(F.array(*structs)))


def product_stats(df: DataFrame) -> DataFrame:
    """Per product: row count, and mean, sample std, min and max of both bounds and the width."""
    src = df.withColumn("price_width", _width())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in BAND_MEASURES:
        aggs += [
            F.avg(m).alias(f"{m}_mean"),
            F.stddev_samp(m).alias(f"{m}_std"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    return src.groupBy("product_id").agg(*aggs)


def category_width_table(df: DataFrame, key: str = "third_category_id", drop_first: bool = True) -> DataFrame:
    """Exact median band width per non-null category, over rows left after each product's first."""
    rows = drop_first_row(df) if drop_first else df
    rows = rows.where(F.col(key).isNotNull()).withColumn("_width", _width())
    med = exact_quantiles(rows, "_width", [0.5], [key], names=["median_width"])
    return med.select(key, "median_width", F.col("n").alias("rows"))


def global_medians(df: DataFrame, drop_first: bool = True) -> DataFrame:
    """One row of exact medians of the width and both bounds, and the row count."""
    rows = drop_first_row(df) if drop_first else df
    rows = checkpointed(rows.select(_width().alias("_width"), "price_p05", "price_p95"))
    meds = exact_median_values(rows, ["_width", "price_p05", "price_p95"], materialize=False)
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(meds["_width"]).cast("double").alias("median_width"),
        F.lit(meds["price_p05"]).cast("double").alias("median_p05"),
        F.lit(meds["price_p95"]).cast("double").alias("median_p95"),
        "rows",
    )


def split_summary(labelled: DataFrame) -> DataFrame:
    """First and last date, rows and distinct products of each labelled split."""
    return (
        labelled.where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def price_quality_counts(df: DataFrame) -> DataFrame:
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_p05") <= 0).alias("p05_nonpositive"),
        F.count_if(F.col("price_p95") <= 0).alias("p95_nonpositive"),
        F.count_if(F.col("price_p95") == F.col("price_p05")).alias("zero_width"),
    )
    return agg.withColumn("zero_width_pct", F.try_divide(F.col("zero_width") * 100.0, F.col("rows")))


def _band_means(keys: list[str]) -> list[Column]:
    return [
        F.avg("price_p05").alias("mean_p05"),
        F.avg("price_p95").alias("mean_p95"),
        F.avg("_width").alias("mean_width"),
        F.count(F.lit(1)).alias("rows"),
    ]


def mean_by_flag(df: DataFrame, flags=("activity_flag", "holiday_flag")) -> DataFrame:
    """Mean bounds and width per value of each flag, each flag on its own, in one scan."""
    src = df.withColumn("_width", _width())
    stacked = _stack(src, "flag", "value", [(f, F.col(f).cast("int")) for f in flags], ["price_p05", "price_p95", "_width"])
    return stacked.groupBy("flag", "value").agg(*_band_means([]))


def daily_means(df: DataFrame) -> DataFrame:
    return df.withColumn("_width", _width()).groupBy("dt").agg(*_band_means([]))


def seasonal_profile(df: DataFrame) -> DataFrame:
    """Mean width by weekday (Monday = 0) and by month, both taken from ``dt``."""
    src = df.withColumn("_width", _width())
    parts = [("dow", F.weekday("dt").cast("int")), ("month", F.month("dt").cast("int"))]
    stacked = _stack(src, "part", "value", parts, ["_width"])
    return stacked.groupBy("part", "value").agg(F.avg("_width").alias("mean_width"), F.count(F.lit(1)).alias("rows"))


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of ``x`` over ``[lo, hi]``; the top edge falls in the last bin."""
    raw = F.floor((x - lo) / ((hi - lo) / F.lit(bins))).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def _span(mn: Column, mx: Column) -> tuple[Column, Column]:
    """The binning span: ``[min, max]``, or ``[min - 0.5, min + 0.5]`` when constant."""
    same = mn == mx
    return F.when(same, mn - 0.5).otherwise(mn), F.when(same, mn + 0.5).otherwise(mx)


def histogram(df: DataFrame, measures: list[tuple[str, Column]], bins: int = 100) -> DataFrame:
    """Equal-width histograms of several measures, empty bins kept.

    The data is stacked by measure and joined to one row of span per measure (a table
    whose size is the number of measures), then counted per bin. The full list of bins is
    generated from the span table with ``sequence``, so empty bins appear with count 0.
    """
    stacked = _stack(df, "measure", "x", measures, []).where(F.col("x").isNotNull())
    spans = stacked.groupBy("measure").agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    lo, hi = _span(F.col("_mn"), F.col("_mx"))
    spans = spans.select("measure", lo.alias("_lo"), hi.alias("_hi"))
    counted = (
        stacked.join(F.broadcast(spans), "measure")
        .select("measure", _bin_index(F.col("x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    step = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    all_bins = spans.select("measure", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    all_bins = all_bins.select(
        "measure", "bin", (F.col("_lo") + F.col("bin") * step).alias("lo"), (F.col("_lo") + (F.col("bin") + 1) * step).alias("hi")
    )
    return all_bins.join(counted, ["measure", "bin"], "left").select(
        "measure", F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def scatter_density(df: DataFrame, pairs: list[tuple[str, Column, Column]], bins: int = 20) -> DataFrame:
    """Binned joint counts of (x, y) pairs; each pair's axes span its own kept values."""
    structs = [F.struct(F.lit(n).alias("pair"), x.alias("x"), y.alias("y")) for n, x, y in pairs]
    return joint_counts(df.select(F.inline(F.array(*structs))), [], bins)


def joint_counts(points: DataFrame, segments: list[str], bins: int = 20) -> DataFrame:
    """Binned counts of points (``pair``, ``x``, ``y``), split by ``segments``; all points of a pair share its bins."""
    stacked = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    spans = stacked.groupBy("pair").agg(
        F.min("x").alias("_xmn"), F.max("x").alias("_xmx"), F.min("y").alias("_ymn"), F.max("y").alias("_ymx")
    )
    xlo, xhi = _span(F.col("_xmn"), F.col("_xmx"))
    ylo, yhi = _span(F.col("_ymn"), F.col("_ymx"))
    spans = spans.select("pair", xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    binned = stacked.join(F.broadcast(spans), "pair").select(
        "pair",
        *segments,
        _bin_index(F.col("x"), F.col("_xlo"), F.col("_xhi"), bins).alias("x_bin"),
        _bin_index(F.col("y"), F.col("_ylo"), F.col("_yhi"), bins).alias("y_bin"),
    )
    return binned.groupBy("pair", *segments, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"))


def describe_values(df: DataFrame, value: str, key: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``value`` per ``key``."""
    vals = df.where(F.col(value).isNotNull())
    moments = vals.groupBy(key).agg(
        F.count(F.col(value)).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quarts = exact_quantiles(vals, value, [0.25, 0.5, 0.75], [key], names=["q25", "q50", "q75"]).drop("n")
    return moments.join(quarts, key, "left").select(key, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def hierarchy_stats(df: DataFrame, levels=HIERARCHY_LEVELS) -> DataFrame:
    """Band and coverage statistics per category id at each hierarchy level, one scan."""
    items = [(lv, F.col(lv)) for lv in levels if lv in df.columns]
    stacked = _stack(df, "level", "category_id", items, ["price_p05", "price_p95", "n_stores"])
    return (
        stacked.where(F.col("category_id").isNotNull())
        .groupBy("level", "category_id")
        .agg(
            F.avg("price_p05").alias("price_05_mean"),
            F.stddev_samp("price_p05").alias("price_05_std"),
            F.avg("price_p95").alias("price_95_mean"),
            F.stddev_samp("price_p95").alias("price_95_std"),
            F.avg("n_stores").alias("n_stores_mean"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_category_width(df: DataFrame, key: str = "third_category_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate median width per category with a bounded sketch per group."""
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_width", _width())
        .groupBy(key)
        .agg(F.percentile_approx("_width", 0.5, accuracy).alias("approx_median_width"), F.count(F.lit(1)).alias("rows"))
    )


BAND_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_band_quantiles(df: DataFrame, key: str = "management_group_id", probs=BAND_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of width and relative width per group; one row per (group, measure, q)."""
    w = _width()
    mid = (F.col("price_p05") + F.col("price_p95")) / 2 + F.lit(1e-6)
    rel = F.when(mid != 0, F.try_divide(w, mid))
    stacked = _stack(df, "measure", "_v", [("width", w), ("rel_width", rel)], [key]).where(F.col("_v").isNotNull())
    agg = stacked.groupBy(key, "measure").agg(
        F.percentile_approx("_v", list(probs), accuracy).alias("_qs"), F.count(F.lit(1)).alias("rows")
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(key, "measure", "rows", F.arrays_zip(qs.alias("q"), F.col("_qs").alias("value")).alias("_z")).select(
        key, "measure", F.inline("_z"), "rows"
    ).select(key, "measure", "q", "value", "rows")


def approx_product_counts(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per (category, date) over raw records (HyperLogLog++)."""
    return (
        feed.where(F.col("dt").isNotNull() & F.col("third_category_id").isNotNull())
        .groupBy("third_category_id", "dt")
        .agg(F.approx_count_distinct("product_id", rsd).alias("approx_products"), F.count(F.lit(1)).alias("records"))
    )


def category_drift(df: DataFrame, key: str = "third_category_id") -> DataFrame:
    """Median band width per category and calendar week, beside the previous week's.

    Weeks start on Monday (``week_start``). The exact median per (category, week) is an
    aggregate over the full rows; everything after it works on one row per category and
    week, so a category holding most rows costs no more than any other. The previous
    week is the calendar week before, found by an equi-join on the shifted week, so a
    week after a gap has no previous median. ``width_change`` is the difference of the
    medians and ``width_change_pct`` that difference over the previous median (null when
    the previous median is zero or missing).
    """
    rows = df.where(F.col(key).isNotNull()).select(
        key, F.to_date(F.date_trunc("week", F.col("dt"))).alias("week_start"), _width().alias("_width")
    )
    weekly = exact_quantiles(rows, "_width", [0.5], [key, "week_start"], names=["median_width"])
    weekly = checkpointed(weekly.select(key, "week_start", F.col("n").alias("rows"), "median_width"))
    prev = weekly.select(
        F.col(key).alias("_pk"), F.date_add("week_start", 7).alias("_pw"), F.col("median_width").alias("prev_median_width")
    )
    joined = weekly.join(prev, (weekly[key] == prev["_pk"]) & (weekly["week_start"] == prev["_pw"]), "left")
    change = F.col("median_width") - F.col("prev_median_width")
    return joined.select(
        key,
        "week_start",
        "rows",
        "median_width",
        "prev_median_width",
        change.alias("width_change"),
        F.when(F.col("prev_median_width") != 0, change / F.col("prev_median_width")).alias("width_change_pct"),
    )
