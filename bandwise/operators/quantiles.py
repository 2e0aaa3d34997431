"""Exact and approximate quantiles that stay safe when one group holds a large share of rows.

Repeated values are collapsed into frequencies before they are shuffled. Spark's exact ``percentile``
holds all distinct values of a group in one task, so only groups with few of them go there. For
others, a first pass sketches the quantiles, which gives
each a narrow span of values that must hold it. A second pass counts the values below the span and
collects those inside, a few ten-thousandths of the group, and the exact ranks are picked from these.
No pass sorts or moves the whole group. Both paths interpolate linearly between order
statistics at position ``p * (n - 1)``, so the median of an even count is the mean of the
two middle values.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.operators.ranking import checkpointed, ranked_runs

# Largest number of distinct values of one group, by estimate, handed to a single task by the buffering path.
DEFAULT_MAX_GROUP_VALUES = 500_000
# A sketched quantile is off by at most one part in so many of its group's values.
SKETCH_ACCURACY = 10_000


def _qname(p: float) -> str:
    return "q" + f"{p:.6f}".rstrip("0").rstrip(".").replace(".", "_")


def quantile_names(probs: list[float]) -> list[str]:
    return [_qname(p) for p in probs]


def _value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, value, _freq``: each distinct non-null value of each group with its count."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_freq"))


def _buffered(vals: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    aggs = [F.sum("_freq").alias("n")]
    for p, name in zip(probs, names):
        aggs.append(F.percentile(F.col(value), F.lit(p), F.col("_freq")).alias(name))
    return vals.groupBy(*keys).agg(*aggs)


def _rank_selected(
    vals: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], num_partitions: int | None
) -> DataFrame:
    ranked = ranked_runs(vals, [value], keys, weight_col="_freq", num_partitions=num_partitions)
    n1 = F.col("_rank_total") - 1
    conds = []
    cols = {}
    for p, name in zip(probs, names):
        pos = n1 * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        cols[f"{name}_pos"] = pos
        cols[f"{name}_lo"] = lo
        cols[f"{name}_hi"] = hi
    ranked = ranked.withColumns(cols)
    start, end = F.col("_rank_start"), F.col("_rank_end")
    for name in names:
        for edge in ("lo", "hi"):
            conds.append((start <= F.col(f"{name}_{edge}")) & (F.col(f"{name}_{edge}") <= end))
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    picked = ranked.where(keep)
    aggs = [F.first("_rank_total").alias("n")]
    for name in names:
        for edge in ("lo", "hi"):
            hit = (start <= F.col(f"{name}_{edge}")) & (F.col(f"{name}_{edge}") <= end)
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"{name}_v{edge}"))
        aggs.append(F.first(F.col(f"{name}_pos") - F.col(f"{name}_lo")).alias(f"{name}_frac"))
    grouped = picked.groupBy(*keys).agg(*aggs)
    out = [*keys, "n"]
    for name in names:
        vlo, vhi, frac = F.col(f"{name}_vlo"), F.col(f"{name}_vhi"), F.col(f"{name}_frac")
        out.append(F.when(frac == 0, vlo).otherwise(vlo + frac * (vhi - vlo)).alias(name))
    return grouped.select(*out)


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Whether the ``keys`` of ``a`` equal those of ``b``, there named ``_of_<key>``; nulls are equal."""
    return functools.reduce(Column.__and__, [a[k].eqNullSafe(b[f"_of_{k}"]) for k in keys], F.lit(True))


def _span_selected(
    rows: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], least: int, num_partitions: int | None
) -> DataFrame:
    """Quantiles of groups that all have about ``least`` values or more, none of them null."""
    # Ranks are whole numbers, so a span reaches a few values further than the sketch's error.
    margin = 2 / SKETCH_ACCURACY + 3 / max(least, 1)
    edges = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, edges, SKETCH_ACCURACY).alias("_edges"))
    sketch = checkpointed(sketch.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "n", "_edges"))
    spans = F.array(*[F.struct(F.lit(i).alias("i"), F.col("_edges")[2 * i].alias("lo"), F.col("_edges")[2 * i + 1].alias("hi")) for i in range(len(probs))])
    # Few groups are this large, so their spans are few as well.
    met = rows.join(F.broadcast(sketch), _same_keys(rows, sketch, keys)).select(*[rows[k] for k in keys], rows[value].alias("_v"), "n", F.explode(spans).alias("_s"))
    # All values below a span count as one null, which sorts first.
    inside = met.where(F.col("_v") <= F.col("_s.hi")).groupBy(*keys, "n", F.col("_s.i").alias("_i"), F.when(F.col("_v") >= F.col("_s.lo"), F.col("_v")).alias("_v"))
    so_far = Window.partitionBy(*keys, "_i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.agg(F.count(F.lit(1)).alias("_freq")).withColumn("_end", F.sum("_freq").over(so_far))
    pos = (F.col("n") - 1) * F.array(*[F.lit(float(p)) for p in probs])[F.col("_i")]

    def at(rank: Column, i: int) -> Column:
        return F.max(F.when((F.col("_i") == i) & (F.col("_end") - F.col("_freq") <= rank) & (rank < F.col("_end")), F.col("_v")))

    picked = ranked.groupBy(*keys, "n").agg(
        *[c for i in range(len(probs)) for c in (at(F.floor(pos), i).alias(f"_lo{i}"), at(F.ceil(pos), i).alias(f"_hi{i}"))]
    )
    out = []
    for i, (p, name) in enumerate(zip(probs, names, strict=True)):
        lo, hi, place = F.col(f"_lo{i}"), F.col(f"_hi{i}"), (F.col("n") - 1) * F.lit(float(p))
        out.append((lo + (place - F.floor(place)) * (hi - lo)).alias(name))
    found = checkpointed(picked.select(*keys, "n", *out))
    if found.where(functools.reduce(Column.__or__, [F.col(c).isNull() for c in names])).isEmpty():
        return found
    # A sketch missed its accuracy: rank all values instead.
    return _rank_selected(_value_counts(rows, keys, value), keys, value, probs, names, num_partitions)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    keys: list[str] | None = None,
    names: list[str] | None = None,
    max_group_values: int = DEFAULT_MAX_GROUP_VALUES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (nulls left out, null keys kept).

    Returns ``keys..., n`` and one column per probability (named by ``names`` or
    ``q0_5``-style defaults). Groups with no non-null value are absent. Groups with more
    than about ``max_group_values`` distinct values are never gathered in one task.
    """
    keys = list(keys or [])
    names = list(names) if names else quantile_names(probs)
    rows = checkpointed(df.where(F.col(value).isNotNull()).select(*keys, value))
    sizes = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.approx_count_distinct(value).alias("_distinct"))
    large = checkpointed(sizes.where(F.col("_distinct") > max_group_values))
    if large.isEmpty():
        return _buffered(_value_counts(rows, keys, value), keys, value, probs, names)
    same = _same_keys(rows, large, keys)
    selected = _span_selected(rows.join(F.broadcast(large), same, "left_semi"), keys, value, probs, names, max_group_values, num_partitions)
    if not keys:
        return selected
    others = rows.join(F.broadcast(large), same, "left_anti")
    return selected.unionByName(_buffered(_value_counts(others, keys, value), keys, value, probs, names))


def exact_median_values(
    df: DataFrame, columns: list[str], max_group_values: int = DEFAULT_MAX_GROUP_VALUES, materialize: bool = True
) -> dict[str, float | None]:
    """Exact medians of several columns over the whole frame, as driver-side scalars.

    The listed columns are checkpointed once, so every later pass reads that narrow copy
    instead of re-running the input's plan. Columns with few distinct values share one pass that
    counts these, the others share two that gather none of them in one task. Pass ``materialize=False``
    when ``df`` is already a materialised table.
    """
    if materialize:
        df = checkpointed(df.select(*columns))
    distinct = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()

    def stacked(names: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in names]))).where("x IS NOT NULL")

    large = [c for c in columns if distinct[c] > max_group_values]
    found = []
    if small := [c for c in columns if c not in large]:
        found += _buffered(_value_counts(stacked(small), ["name"], "x"), ["name"], "x", [0.5], ["m"]).collect()
    if large:
        found += _span_selected(stacked(large), ["name"], "x", [0.5], ["m"], max_group_values, None).collect()
    medians = {r["name"]: r["m"] for r in found}
    return {c: None if medians.get(c) is None or math.isnan(medians[c]) else float(medians[c]) for c in columns}


def approx_quantiles(
    df: DataFrame, value: str, probs: list[float], keys: list[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles with bounded memory per group (Greenwald-Khanna sketches).

    The rank error is at most ``count / accuracy``; sketches merge map-side, so a hot
    group costs no more memory than any other.
    """
    keys = list(keys or [])
    v = F.col(value)
    return (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(v, list(probs), accuracy).alias("_qs"), F.count(v).alias("n"))
    )
