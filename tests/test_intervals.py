"""Interval arithmetic: hand-worked cases and properties."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwise.functions.intervals import calibrate_bounds, iou, repair_bounds


def _eval(spark, rows, fn, schema="a double, b double"):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*fn()).collect()]


@pytest.mark.parametrize(
    "lo,hi,want",
    [((1.0), 2.0, (1.0, 2.0)), (2.0, 1.0, (1.0, 1.01)), (3.0, 3.0, (3.0, 3.01)), (-1.0, -0.5, (0.01, 0.02))],
)
def test_repair_cases(spark, lo, hi, want):
    got = _eval(spark, [(lo, hi)], lambda: repair_bounds("a", "b"))[0]
    assert got == pytest.approx(want)


@pytest.mark.parametrize(
    "band,shift,mult,want",
    [((1.0, 3.0), 0.05, 0.6, (1.5, 2.7)), ((0.01, 1.01), -0.05, 1.4, (0.01, 1.1845))],
)
def test_calibration_cases(spark, band, shift, mult, want):
    got = _eval(spark, [band], lambda: calibrate_bounds("a", "b", shift, mult))[0]
    assert got == pytest.approx(want)


@pytest.mark.parametrize(
    "t,p,want",
    [((1, 3), (2, 4), 0.333334), ((1, 2), (3, 4), 0.0), ((1, 1), (1, 1), 1.0), ((1, 1), (0.5, 1.5), 0.000002)],
)
def test_iou_cases(spark, t, p, want):
    df = spark.createDataFrame([(float(t[0]), float(t[1]), float(p[0]), float(p[1]))], "a double, b double, c double, d double")
    got = df.select(iou("a", "b", "c", "d")).first()[0]
    assert round(got, 6) == pytest.approx(want)


def test_iou_null_band_is_null(spark):
    df = spark.createDataFrame([(1.0, None, 1.0, 2.0)], "a double, b double, c double, d double")
    assert df.select(iou("a", "b", "c", "d")).first()[0] is None


finite = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(finite, finite, finite, finite), min_size=1, max_size=20))
def test_iou_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(iou("a", "b", "c", "d").alias("x"), iou("c", "d", "a", "b").alias("y")).collect()
    for r in out:
        assert 0.0 <= r["x"] <= 1.0 + 1e-12
        assert math.isclose(r["x"], r["y"], rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=20))
def test_repair_idempotent_and_valid(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    lo, hi = repair_bounds("a", "b")
    once = df.select(lo.alias("a"), hi.alias("b"))
    lo2, hi2 = repair_bounds("a", "b")
    twice = once.select("a", "b", lo2.alias("a2"), hi2.alias("b2")).collect()
    for r in twice:
        assert r["a"] >= 0.01 and r["b"] >= r["a"] + 0.01 - 1e-9
        assert r["a2"] == r["a"] and r["b2"] == pytest.approx(r["b"])


def test_neutral_calibration_returns_band(spark):
    df = spark.createDataFrame([(1.0, 3.0), (0.01, 0.02), (5.0, 5.5)], "a double, b double")
    lo, hi = calibrate_bounds("a", "b", 0.0, 1.0)
    for r, src in zip(df.select(lo.alias("x"), hi.alias("y")).collect(), df.collect()):
        assert (r["x"], r["y"]) == pytest.approx((src["a"], src["b"]))
