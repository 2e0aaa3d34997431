"""Naive forecasting from each product's last known band, calibrated on a time holdout.

The history is split at a fixed date. Each product's first training row is dropped (its
lags would be missing in the model pipeline), the last remaining row gives the product's
band, and products without one fall back to the exact medians of each bound. Validation
rows are predicted by that band, repaired into a valid interval and scored for all 451
calibration candidates in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.intervals import calibrate_bounds, repair_bounds
from bandwise.operators import calibration as cal
from bandwise.operators.cleaning import DEFAULT_CUTOFF, train_rows, validation_rows
from bandwise.operators.quantiles import exact_median_values
from bandwise.operators.ranking import checkpointed
from bandwise.operators.series import drop_first_row, last_observation
from bandwise.sources import ingest as ing
from bandwise.sources.csv_io import write_submission
from bandwise.sources.tables import read_table


@dataclass
class LastBandState:
    """Per-product last bands and the bound medians used for products without one."""

    last: DataFrame
    median_p05: float | None
    median_p95: float | None


def fit_last_band(history: DataFrame) -> LastBandState:
    kept = drop_first_row(history)
    last = last_observation(kept).select("product_id", "price_p05_last", "price_p95_last")
    meds = exact_median_values(kept, ["price_p05", "price_p95"])
    return LastBandState(last, meds["price_p05"], meds["price_p95"])


def predict_last_band(rows: DataFrame, state: LastBandState) -> DataFrame:
    """Add repaired ``pred_p05`` and ``pred_p95`` from the product's last band or the medians."""
    joined = rows.join(state.last, "product_id", "left")
    lo = F.coalesce(F.col("price_p05_last"), F.lit(state.median_p05).cast("double"))
    hi = F.coalesce(F.col("price_p95_last"), F.lit(state.median_p95).cast("double"))
    rlo, rhi = repair_bounds(lo, hi)
    return joined.withColumns({"pred_p05": rlo, "pred_p95": rhi}).drop("price_p05_last", "price_p95_last")


def last_band_grid(history: DataFrame, cutoff: str = DEFAULT_CUTOFF, decimals: int | None = None) -> DataFrame:
    state = fit_last_band(train_rows(history, cutoff))
    val = predict_last_band(validation_rows(history, cutoff).select("product_id", "price_p05", "price_p95"), state)
    return cal.calibration_grid(val, decimals=decimals)


def calibration_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout IoU of the last-band forecast for all 451 candidates."""
    grid = last_band_grid(ing.materialized_history(spark, base_dir))
    return grid.select("i", "j", "mid_shift", "width_mult", "iou")


def last_band_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best and the robust calibration of the last-band forecast (IoU to 6 decimals).

    The 451-row grid is materialised once; both choices read it.
    """
    grid = checkpointed(last_band_grid(ing.materialized_history(spark, base_dir), decimals=6))
    return cal.chosen_calibrations(grid)


def last_band_forecast(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecast every scoring row from its product's last band, with the robust calibration.

    The submission is written as CSV under ``out_path`` (a fresh folder under the shared
    checkpoint folder by default) and the forecast is returned.
    """
    from bandwise.session import work_dir

    history = ing.materialized_history(spark, base_dir)
    grid = checkpointed(last_band_grid(history, decimals=6))
    chosen = cal.robust_candidate(grid).first()
    state = fit_last_band(history)
    scoring = read_table(spark, base_dir, "price_scoring").select("row_id", "product_id")
    pred = predict_last_band(scoring, state)
    lo, hi = calibrate_bounds("pred_p05", "pred_p95", float(chosen["mid_shift"]), float(chosen["width_mult"]))
    out = pred.select("row_id", lo.alias("price_p05"), hi.alias("price_p95"))
    write_submission(out, out_path or f"{work_dir(spark, 'last_band_forecast')}/submission")
    return out


def _grid_sql(rows: str) -> str:
    """DuckDB statement of the 451-candidate grid over a relation with tlo, thi, plo, phi."""
    return f"""
grid AS (SELECT i, j, (i - 5) / 100.0 AS mid_shift, 0.6::DOUBLE + 0.02::DOUBLE * j AS width_mult
         FROM range(11) AS a(i), range(41) AS b(j)),
cal AS (SELECT g.i, g.j, g.mid_shift, g.width_mult, r.tlo, r.thi,
               (r.plo + r.phi) / 2 * (1.0::DOUBLE + g.mid_shift) AS c, (r.phi - r.plo) * g.width_mult / 2 AS h
        FROM {rows} AS r, grid AS g),
cal2 AS (SELECT *, greatest(c - h, 0.01::DOUBLE) AS clo FROM cal),
cal3 AS (SELECT i, j, mid_shift, width_mult, tlo - 1e-6 AS a, thi + 1e-6 AS b,
                clo - 1e-6 AS c, greatest(c + h, clo + 0.01::DOUBLE) + 1e-6 AS d FROM cal2),
scored AS (SELECT i, j, mid_shift, width_mult,
                  greatest(0.0, least(b, d) - greatest(a, c)) AS inter, (b - a) + (d - c) AS tot FROM cal3),
ious AS (SELECT i, j, mid_shift, width_mult, avg(inter / greatest(tot - inter, 1e-6)) AS iou
         FROM scored GROUP BY i, j, mid_shift, width_mult)"""


_LAST_BAND_PRED_SQL = """
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt) AS rn FROM {train}) AS k WHERE rn > 1),
last AS (SELECT product_id, arg_max(price_p05, dt) AS lo, arg_max(price_p95, dt) AS hi FROM kept GROUP BY product_id),
med AS (SELECT median(price_p05) AS mlo, median(price_p95) AS mhi FROM kept),
pred AS (SELECT v.*, coalesce(l.lo, m.mlo) AS plo0, coalesce(l.hi, m.mhi) AS phi0
         FROM {rows} AS v LEFT JOIN last AS l ON v.product_id = l.product_id CROSS JOIN med AS m),
repaired AS (SELECT *, greatest(least(plo0, phi0), 0.01::DOUBLE) AS plo FROM pred),
predicted AS (SELECT *, greatest(phi0, plo + 0.01::DOUBLE, 0.02::DOUBLE) AS phi FROM repaired)"""

_VALIDATION_SQL = (
    ", train AS (SELECT * FROM current_history WHERE dt < DATE '2024-05-09'),"
    " val AS (SELECT product_id, price_p05 AS tlo, price_p95 AS thi FROM current_history WHERE dt >= DATE '2024-05-09'),"
    + _LAST_BAND_PRED_SQL.format(train="train", rows="val")
    + ","
    + _grid_sql("predicted")
)

CALIBRATION_GRID_SQL = ing.with_current_history(
    _VALIDATION_SQL + " SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, mid_shift, width_mult, iou FROM ious"
)

_CHOICE_SQL = """, rounded AS (SELECT i, j, mid_shift, width_mult, round(iou, 6) AS iou FROM ious),
best AS (SELECT * FROM rounded ORDER BY iou DESC, i, j LIMIT 1),
robust AS (SELECT * FROM rounded WHERE iou >= (SELECT max(iou) FROM rounded) - 0.001
           ORDER BY abs(i - 5) + 2 * abs(j - 20), iou DESC, i, j LIMIT 1)"""

LAST_BAND_CALIBRATION_SQL = ing.with_current_history(
    _VALIDATION_SQL
    + _CHOICE_SQL
    + """ SELECT 'best' AS rule, mid_shift, width_mult, iou FROM best
    UNION ALL SELECT 'robust', mid_shift, width_mult, iou FROM robust"""
)

LAST_BAND_FORECAST_SQL = ing.with_current_history(
    _VALIDATION_SQL
    + _CHOICE_SQL
    + ", full_kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt) AS rn"
    " FROM current_history) AS k WHERE rn > 1),"
    " full_last AS (SELECT product_id, arg_max(price_p05, dt) AS lo, arg_max(price_p95, dt) AS hi FROM full_kept GROUP BY product_id),"
    " full_med AS (SELECT median(price_p05) AS mlo, median(price_p95) AS mhi FROM full_kept),"
    " sp AS (SELECT s.row_id, coalesce(l.lo, m.mlo) AS plo0, coalesce(l.hi, m.mhi) AS phi0 FROM price_scoring AS s"
    " LEFT JOIN full_last AS l ON s.product_id = l.product_id CROSS JOIN full_med AS m),"
    " sr AS (SELECT *, greatest(least(plo0, phi0), 0.01::DOUBLE) AS plo FROM sp),"
    " sr2 AS (SELECT row_id, plo, greatest(phi0, plo + 0.01::DOUBLE, 0.02::DOUBLE) AS phi FROM sr),"
    " sc AS (SELECT row_id, (plo + phi) / 2 * (1.0::DOUBLE + r.mid_shift) AS c, (phi - plo) * r.width_mult / 2 AS h"
    " FROM sr2, robust AS r),"
    " sc2 AS (SELECT row_id, c, h, greatest(c - h, 0.01::DOUBLE) AS lo FROM sc)"
    " SELECT row_id, lo AS price_p05, greatest(c + h, lo + 0.01::DOUBLE) AS price_p95 FROM sc2"
)
