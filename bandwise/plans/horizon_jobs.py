"""Forecasts up to two weeks ahead by models that are trained the way they serve.

A training example is a history row as seen from an earlier day, its origin, 1 to 14 days before.
Its inputs are the days ahead, the row's own context, and what bands dated up to the origin tell
about its product and categories; its own band is only the label. Rows to forecast get the same
inputs, seen from the last day of the history. So the holdout shows the quality that a forecast will have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.intervals import calibrate_bounds, repair_bounds
from bandwise.operators import boosting
from bandwise.operators import calibration as cal
from bandwise.operators.cleaning import DEFAULT_CUTOFF
from bandwise.operators.joins import sized_broadcast
from bandwise.operators.ranking import checkpointed
from bandwise.plans.grading import HISTORY_END
from bandwise.session import work_dir
from bandwise.sources import ingest as ing
from bandwise.sources.csv_io import write_submission
from bandwise.sources.tables import CATEGORY_COLUMNS, read_table

#: Days ahead that examples and forecasts span.
HORIZON_DAYS = 14
BOUNDS = ["price_p05", "price_p95"]
CONTEXT = ["n_stores", "activity_flag", "holiday_flag", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", *CATEGORY_COLUMNS]
#: Where a product without a band by the origin takes its typical band from, closest first.
LEVELS = ["third_category_id", "second_category_id", "everything"]

_KNOWN = [f"{b}_{x}" for x in ("last", "recent", "usual") for b in BOUNDS]
_TYPICAL = [f"{level}_{b}" for level in LEVELS for b in BOUNDS]
INPUTS = ["days_ahead", "band_age", "bands_seen", *_KNOWN, *_TYPICAL, "dow", "day_of_month", *CONTEXT]


def training_examples(history: DataFrame) -> DataFrame:
    """Every history row but those of the first date, with an ``origin`` 1 to 14 days before, by hash, and no earlier than that date."""
    first = history.agg(F.min("dt")).first()[0]
    most = F.least(F.lit(HORIZON_DAYS), F.datediff("dt", F.lit(first)))
    ahead = 1 + F.pmod(F.xxhash64("product_id", "dt"), most).cast("int")
    return history.where(F.col("dt") > F.lit(first)).withColumn("origin", F.date_sub("dt", ahead))


def _known_bands(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row with its product's last band by ``origin``, the means of its last seven and of all, their number and the last one's date."""
    by_day = Window.partitionBy("product_id").orderBy("dt")
    spans = {"last": by_day.rowsBetween(0, 0), "recent": by_day.rowsBetween(-6, 0), "usual": by_day.rowsBetween(Window.unboundedPreceding, 0)}
    known = F.struct(
        F.col("dt").alias("band_date"),
        F.count(F.lit(1)).over(spans["usual"]).alias("bands_seen"),
        *[F.avg(b).over(span).alias(f"{b}_{name}") for name, span in spans.items() for b in BOUNDS],
    )
    row = F.struct(*rows.columns)
    bands = history.select("product_id", F.col("dt").alias("day"), F.lit(False).alias("asks"), known.alias("known"), F.lit(None).cast(rows.select(row).schema[0].dataType).alias("row"))
    asked = rows.select("product_id", F.col("origin").alias("day"), F.lit(True).alias("asks"), F.lit(None).cast(bands.schema["known"].dataType).alias("known"), row.alias("row"))
    so_far = Window.partitionBy("product_id").orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, 0)
    met = bands.unionByName(asked).withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    return met.where("asks").select("row.*", "known.*")


def _typical_bands(history: DataFrame, level: str, last_day: Column) -> DataFrame:
    """The mean band of each category over all rows up to each day, on a logarithmic scale: one row per category and day."""
    names = [f"{level}_{b}" for b in BOUNDS]
    daily = history.groupBy(F.col(level).alias("id"), F.col("dt").alias("day")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.asinh(b)).alias(c) for b, c in zip(BOUNDS, names, strict=True)])
    days = daily.groupBy("id").agg(F.explode(F.sequence(F.min("day"), last_day)).alias("day"))
    so_far = Window.partitionBy("id").orderBy("day")
    means = [F.sinh(F.sum(c).over(so_far) / F.sum("n").over(so_far)).alias(c) for c in names]
    return days.join(daily, ["id", "day"], "left").select(F.col("id").alias(f"{level}_known"), F.col("day").alias(f"{level}_day"), *means)


def horizon_features(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Model inputs of ``rows`` as seen from their ``origin``, with ``base_p05`` and ``base_p95`` to start from.

    The base is the product's last band by then, or the typical one of its closest category with a
    band. Only bands dated up to the origin have a part in either.
    """
    history, rows = (d.withColumn("everything", F.lit(0).cast("long")) for d in (history, rows))
    last_day = F.lit(rows.agg(F.max("origin")).first()[0])
    out = _known_bands(history, rows)
    for level in LEVELS:
        typical = sized_broadcast(_typical_bands(history.where(F.col(level).isNotNull()), level, last_day))
        out = out.join(typical, (F.col(level) == F.col(f"{level}_known")) & (F.col("origin") == F.col(f"{level}_day")), "left")
    base = {f"base_{b[-3:]}": F.coalesce(f"{b}_last", *[f"{level}_{b}" for level in LEVELS]) for b in BOUNDS}
    return out.withColumns(
        {**base, "days_ahead": F.datediff("dt", "origin"), "band_age": F.datediff("origin", "band_date"), "dow": F.weekday("dt"), "day_of_month": F.dayofmonth("dt")}
    )


def fit_horizon_models(examples: DataFrame, **params):
    """Models of the median of each bound: the band that overlaps most lies amid the likely ones."""
    return boosting.fit_bounds(examples, INPUTS, low_alpha=0.5, high_alpha=0.5, low_offset="base_p05", high_offset="base_p95", **params)


def _predicted(rows: DataFrame, models) -> DataFrame:
    low, high = models
    rows = high.predict(low.predict(rows, "pred_p05"), "pred_p95")
    lo, hi = repair_bounds("pred_p05", "pred_p95")
    return rows.withColumns({"pred_p05": lo, "pred_p95": hi})


def horizon_forecast(spark: SparkSession, base_dir: str, out_path: str | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One calibrated band per scoring row, from what is known on the last day of the history.

    Models fitted on examples before ``cutoff`` choose the calibration on later ones, then both are
    fitted again on all. The submission is written as CSV to ``out_path``.
    """
    history = ing.materialized_history(spark, base_dir, CONTEXT)
    keep = ["dt", *BOUNDS, "base_p05", "base_p95", *[c for c in INPUTS if c != "dt"]]
    examples = checkpointed(horizon_features(history, training_examples(history)).select(keep))
    split = F.lit(cutoff).cast("date")
    holdout = _predicted(examples.where(F.col("dt") >= split), fit_horizon_models(examples.where(F.col("dt") < split)))
    grid = checkpointed(cal.calibration_grid(holdout))
    chosen = cal.robust_candidate(grid).first()
    scoring = read_table(spark, base_dir, "price_scoring").withColumn("origin", F.lit(HISTORY_END).cast("date"))
    served = horizon_features(history, scoring.select("row_id", "product_id", "dt", "origin", *CONTEXT))
    pred = _predicted(served, fit_horizon_models(examples))
    shift, mult = (chosen["mid_shift"], chosen["width_mult"]) if chosen else (0.0, 1.0)
    lo, hi = calibrate_bounds("pred_p05", "pred_p95", float(shift), float(mult))
    out = checkpointed(pred.select("row_id", lo.alias("price_p05"), hi.alias("price_p95")))
    write_submission(out, out_path or f"{work_dir(spark, 'horizon_forecast')}/submission")
    return out
