"""The trie of conversation prefixes: which conversations start alike, and for how long.

A conversation becomes rows of turn ids in fixed columns, one column per position. ROLLUP over
these columns aggregates the prefixes of every length in one pass, and ``grouping_id`` tells how
long each is. Turns beyond the last column continue in a further row of the same columns, keyed
by the node that the row before ends at, so any length fits. Sums over whole subtrees come from a
second ROLLUP: every node is credited to its smallest conversation, and a node's subtree holds
just what is credited to its members, less what its own conversation earned above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.llm.common import stored

#: Turns in a row of columns.
COLUMNS = 8
POSITIONS = [f"t{i + 1}" for i in range(COLUMNS)]
#: Id of the root: the node that no turn leads to.
ROOT = (0, 0)


def _turn_rows(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation and COLUMNS turns: ``conv_id``, ``above`` (the node the row starts from), ``block``, ``end`` and the turn ids.

    A turn's id holds two hashes of its position, role and text, and its length. The id of a node is
    the exclusive or of the hashes on the way to it: 128 bits, so that different nodes stay apart.
    """
    flat = turns.select(
        turns[f"`{conv_col}`"].alias("conv_id"),
        turns[f"`{turn_col}`"].alias("turn"),
        F.coalesce(turns[f"`{role_col}`"], F.lit("")).alias("role"),
        F.coalesce(turns[f"`{text_col}`"], F.lit("")).alias("text"),
    ).where("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in enumerate("ab")]
    flat = flat.withColumn("place", F.row_number().over(order) - 1)
    flat = flat.withColumn("t", F.struct(*hashes, F.char_length("text").alias("chars")))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    here = order.rowsBetween(0, COLUMNS - 1)

    def node(frame) -> Column:
        return F.struct(*[F.coalesce(F.bit_xor(f"t.{x}").over(frame), F.lit(0)).alias(x) for x in "ab"])

    ids = [F.lead("t", i).over(order).alias(name) if i else F.col("t").alias(name) for i, name in enumerate(POSITIONS)]
    rows = flat.select("conv_id", "place", node(before).alias("above"), node(here).alias("part"), *ids).where(f"place % {COLUMNS} = 0")
    end = F.struct(*[F.col(f"above.{x}").bitwiseXOR(F.col(f"part.{x}")).alias(x) for x in "ab"])
    last = F.lead("conv_id").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    return rows.select("conv_id", "above", (F.col("place") / COLUMNS).cast("int").alias("block"), F.when(last, end).alias("end"), *POSITIONS)


def _rolled_up(rows: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` for every prefix: ``node``, ``parent``, ``level`` (turns since ``above``) and ``chars`` of its last turn."""
    ids = ", ".join(POSITIONS)
    grouped = rows.sparkSession.sql(
        f"SELECT above, {ids}, {COLUMNS} - bit_count(grouping_id()) AS level, {aggregates} FROM {{rows}} GROUP BY above, ROLLUP({ids})",
        rows=rows,
    )
    # A conversation that ended earlier has no turn at this level; level 0 is the end of the row before.
    grouped = grouped.withColumn("last", F.get(F.array(*POSITIONS), F.col("level") - 1)).where("level > 0 AND last IS NOT NULL")

    def node(*others: Column) -> Column:
        way = [[F.coalesce(F.col(f"{t}.{x}"), F.lit(0)) for t in POSITIONS] for x in "ab"]
        return F.struct(*[reduce(Column.bitwiseXOR, [F.col(f"above.{x}"), *w, *[o[x] for o in others]]).alias(x) for x, w in zip("ab", way, strict=True)])

    return grouped.withColumns({"node": node(), "parent": node(F.col("last")), "chars": F.col("last.chars")}).drop("above", "last", *POSITIONS)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` holds one row per turn; turns are ordered by number, null first, and on ties by role
    and text. Null roles and texts count as empty, repeated rows as turns of their own; rows without
    a conversation are left out. ``conversations`` may name more conversations (in ``conv_col``),
    which then have no turns.

    Nodes have ``node``, ``parent`` (null for the root), ``depth`` (turns from the root),
    ``conv_id`` (the smallest conversation that starts with this prefix), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included) and
    ``saved_chars``: the characters in the subtree that needn't be processed again when each
    prefix is processed once. Ends have ``conv_id`` and ``node``. Without conversations both are empty.
    """
    rows = stored(_turn_rows(turns, conv_col, turn_col, role_col, text_col), "turn-ids")
    named = rows.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select(conversations[f"`{conv_col}`"].alias("conv_id")).where("conv_id is not null"))
    named = named.distinct()

    root = F.struct(*[F.lit(x).cast("long").alias(n) for x, n in zip(ROOT, "ab", strict=True)])
    columns = ["node", "parent", "depth", "chars", "conv_id", "n_convs"]
    nodes = _rolled_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs, min(block) AS block")
    nodes = nodes.withColumn("depth", (F.col("block") * COLUMNS + F.col("level")).cast("long")).select(columns)
    top = named.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = top.select(root.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), "conv_id", "n_convs")
    nodes = nodes.unionByName(top)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "prefixes")

    credit = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _rolled_up(rows.join(credit, "conv_id"), "sum(saved) AS below, sum(leaves) AS n_leaves").select("node", "below", "n_leaves")
    below = below.unionByName(credit.agg(F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves")).select(root.alias("node"), "below", "n_leaves"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.withColumn("earned_above", F.coalesce(F.sum("saved").over(above), F.lit(0))).join(below, "node").join(parents, "parent", "left")
    out = out.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("earned_above")).alias("saved_chars"))

    last = rows.where("end IS NOT NULL").select("conv_id", F.col("end").alias("node"))
    return out, named.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's identifiers, comma-joined; rows arrive sorted, and only a digest is held."""
    node, digest = None, hashlib.sha256()

    def found(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, text = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "ends_sha256"])

    for batch in batches:
        done = []
        for a, b, name in zip(*(batch[c].to_pylist() for c in ("a", "b", "name")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(name.encode())
        yield found(done)
    if node is not None:
        yield found([(*node, digest.hexdigest())])


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there.

    A digest can only be taken in order, so the identifiers of one node pass through one task, as a sorted stream.
    """
    nodes, ends = prefix_trie(turns, conversations)
    ordered = ends.select("node.a", "node.b", "conv_id", F.col("conv_id").cast("string").alias("name")).repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    digests = ordered.mapInArrow(_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
