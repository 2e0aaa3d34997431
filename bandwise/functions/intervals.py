"""Interval arithmetic on price bands ``[lo, hi]``.

All functions build JVM-side column expressions, so they stay inside whole-stage codegen.
Nulls propagate explicitly: ``least``/``greatest`` would otherwise skip a null argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest lower bound and smallest width of a repaired or calibrated band.
MIN_PRICE = 0.01
MIN_WIDTH = 0.01
# Relative-range divisor offset and IoU padding.
MID_EPS = 1e-6
IOU_EPS = 1e-6


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _any_null(*cols: Column) -> Column:
    cond = cols[0].isNull()
    for c in cols[1:]:
        cond = cond | c.isNull()
    return cond


def midpoint(lo, hi) -> Column:
    return (_c(lo) + _c(hi)) / 2


def width(lo, hi) -> Column:
    return _c(hi) - _c(lo)


def relative_width(lo, hi) -> Column:
    """``width / (mid + 1e-6)``; null when the divisor is exactly zero."""
    return F.try_divide(width(lo, hi), midpoint(lo, hi) + F.lit(MID_EPS))


def interval_geometry(df: DataFrame, lo: str = "price_p05", hi: str = "price_p95") -> DataFrame:
    """Add ``price_mid``, ``price_range`` and ``rel_price_range``; bounds are used as given."""
    return df.withColumns(
        {"price_mid": midpoint(lo, hi), "price_range": width(lo, hi), "rel_price_range": relative_width(lo, hi)}
    )


def repair_bounds(lo, hi) -> tuple[Column, Column]:
    """``lo' = max(min(lo, hi), 0.01)``, then ``hi' = max(hi, lo' + 0.01, 0.02)``.

    Crossed bounds are not swapped: the upper bound is compared with the already lowered
    lower bound, so ``(2, 1)`` becomes ``(1, 1.01)``.
    """
    lo, hi = _c(lo), _c(hi)
    nul = _any_null(lo, hi)
    lo2 = F.greatest(F.least(lo, hi), F.lit(MIN_PRICE))
    hi2 = F.greatest(hi, lo2 + F.lit(MIN_WIDTH), F.lit(MIN_PRICE + MIN_WIDTH))
    none = F.lit(None).cast("double")
    return F.when(nul, none).otherwise(lo2), F.when(nul, none).otherwise(hi2)


def repair_interval(df: DataFrame, lo: str = "price_p05", hi: str = "price_p95") -> DataFrame:
    """Replace the bounds by their repaired values."""
    lo2, hi2 = repair_bounds(lo, hi)
    return df.withColumns({lo: lo2, hi: hi2})


def calibrate_bounds(lo, hi, shift, mult) -> tuple[Column, Column]:
    """Shift the midpoint by ``(1 + shift)`` and scale the width by ``mult``.

    ``c = mid * (1 + shift)``, ``h = width * mult / 2``, ``lo' = max(c - h, 0.01)``,
    ``hi' = max(c + h, lo' + 0.01)``. ``shift`` and ``mult`` may be columns or numbers.
    """
    lo, hi = _c(lo), _c(hi)
    s = shift if isinstance(shift, Column) else F.lit(float(shift))
    m = mult if isinstance(mult, Column) else F.lit(float(mult))
    centre = midpoint(lo, hi) * (F.lit(1.0) + s)
    half = width(lo, hi) * m / 2
    nul = _any_null(lo, hi)
    none = F.lit(None).cast("double")
    lo2 = F.greatest(centre - half, F.lit(MIN_PRICE))
    hi2 = F.greatest(centre + half, lo2 + F.lit(MIN_WIDTH))
    return F.when(nul, none).otherwise(lo2), F.when(nul, none).otherwise(hi2)


def apply_calibration(
    df: DataFrame, shift: float = 0.05, mult: float = 0.6, lo: str = "price_p05", hi: str = "price_p95"
) -> DataFrame:
    lo2, hi2 = calibrate_bounds(lo, hi, shift, mult)
    return df.withColumns({lo: lo2, hi: hi2})


def iou(true_lo, true_hi, pred_lo, pred_hi, eps: float = IOU_EPS) -> Column:
    """Row-level intersection over union of two bands, each padded outward by ``eps``.

    ``I = max(0, min(b, d) - max(a, c))``, ``U = (b - a) + (d - c) - I`` and the result is
    ``I / max(U, eps)``. Null when any bound is null. Symmetric in the two bands.
    """
    a = _c(true_lo) - F.lit(eps)
    b = _c(true_hi) + F.lit(eps)
    c = _c(pred_lo) - F.lit(eps)
    d = _c(pred_hi) + F.lit(eps)
    inter = F.greatest(F.lit(0.0), F.least(b, d) - F.greatest(a, c))
    union = (b - a) + (d - c) - inter
    nul = _any_null(a, b, c, d)
    return F.when(nul, F.lit(None).cast("double")).otherwise(inter / F.greatest(union, F.lit(eps)))
