"""Global ranks without a global window.

A window with no partition key moves every row into one task. Instead the rows are
range-partitioned on the sort key (Spark samples the key to choose balanced bounds),
each task numbers its own rows in order, and a small table of per-task totals gives each
task its offset. The offset table has one row per (task, group), so it stays small, and a
group that spans many tasks (a hot key) is split across them rather than piled into one.

A task lost with its executor is recomputed to the same numbers, or the numbered rows are
read again where they were written.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bandwise.session import checkpoint_root

_PID = "_rank_pid"
_CUM = "_rank_cum"
_GROUP = "_rank_group"


def _local_cumulative(group_col: str | None, weight_col: str | None):
    """Per-task running weight within each group, rows arriving in sorted order."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_group, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf[group_col] if group_col else pd.Series(0, index=pdf.index)
            weights = pdf[weight_col].astype("int64") if weight_col else pd.Series(1, index=pdf.index, dtype="int64")
            cum = weights.groupby(groups, sort=False).cumsum()
            first = groups.iloc[0]
            if last_group is not None and first == last_group:
                cum = cum.where(groups != first, cum + carry)
            last_group = groups.iloc[-1]
            carry = int(cum.iloc[-1])
            pdf[_PID] = pid
            pdf[_CUM] = cum.astype("int64")
            yield pdf

    return run


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranked_runs(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    weight_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows with their 0-based global rank range ``[_rank_start, _rank_end]`` per group.

    Rows are ordered by ``group_cols`` then ``order_cols``; each row stands for
    ``weight_col`` copies (1 when absent). Adds ``_rank_group`` (the group as text),
    ``_rank_start``, ``_rank_end`` and ``_rank_total`` (the group's total weight).
    """
    group_cols = list(group_cols or [])
    sort_cols = group_cols + list(order_cols)
    n = _num_partitions(df, num_partitions)
    base = df
    group_col = None
    if group_cols:
        base = base.withColumn(_GROUP, F.to_json(F.struct(*group_cols)))
        group_col = _GROUP
    ranged = base.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = T.StructType(ranged.schema.fields + [T.StructField(_PID, T.IntegerType()), T.StructField(_CUM, T.LongType())])
    local = ranged.mapInPandas(_local_cumulative(group_col, weight_col), schema)
    part_keys = [_PID] + ([_GROUP] if group_col else [])
    totals = local.groupBy(*part_keys).agg(F.max(_CUM).alias("_rank_part_total"))
    by_group = Window.partitionBy(*([_GROUP] if group_col else [])).orderBy(_PID)
    offsets = totals.select(
        *part_keys,
        F.coalesce(
            F.sum("_rank_part_total").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rank_offset"),
        F.sum("_rank_part_total")
        .over(Window.partitionBy(*([_GROUP] if group_col else [])))
        .alias("_rank_total"),
    )
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    joined = local.join(offsets, part_keys)
    end = F.col("_rank_offset") + F.col(_CUM) - 1
    return joined.withColumns({"_rank_start": end - weight + 1, "_rank_end": end}).drop(
        _PID, _CUM, "_rank_offset"
    )


def dense_positions(df: DataFrame, order_cols: list[str], name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order_cols`` order, without gaps, independent of partitioning.

    Rows tied on every order column get distinct positions in an unspecified order, so
    pass a unique key for a fully determined numbering. The sorted rows are written once: Spark's
    row ids give each row's task and its place there, and the tasks' row counts the rest.
    """
    ranged = df.repartitionByRange(_num_partitions(df, num_partitions), *order_cols).sortWithinPartitions(*order_cols)
    # A row id holds the task's number above its lower 33 bits and the place of the row below.
    row_id = F.monotonically_increasing_id()
    rows = checkpointed(ranged.withColumn(_CUM, row_id)).withColumns({_PID: F.shiftright(_CUM, 33), _CUM: F.col(_CUM).bitwiseAND((1 << 33) - 1)})
    before = F.coalesce(F.sum("_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = rows.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows")).select(_PID, before.alias("_before"))
    # One row per task, so the broadcast is bounded by the number of partitions.
    return rows.join(F.broadcast(offsets), _PID).withColumn(name, F.col("_before") + F.col(_CUM)).drop(_PID, _CUM, "_before")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage; later passes read only the columns and row groups they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
