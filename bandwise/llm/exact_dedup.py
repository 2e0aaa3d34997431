"""Exact deduplication by sorting contents.

Texts are range-partitioned by sampled splitters on the first bytes of their normalised content
and its hash, and sorted externally, so equal texts end up side by side in one partition, where
neighbours are compared in full. The splitters' sample thus doesn't grow with the texts. A text that fills more than one thousandth of all rows would overload
its range; such texts (at most a thousand) are found by a count first and resolved with
map-side aggregation instead. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.common import ascii_lower, packed, read_corpus_table

#: A text is hot when it fills more than one in so many rows; so there are fewer hot texts than this.
HOT_SHARE = 1000
#: Characters of the content that the splitters see.
PREFIX = 16
#: Rows of a hot text are dealt over so many groups by their identifier.
SALTS = 256


def content_groups(df: DataFrame, id_col: str, text_col: str, keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``row`` (the input row), ``keep_id`` (the smallest or
    largest identifier of the group, by ``keep``), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Null texts count as empty. Exactly one row per
    group is kept: repeated rows with one identifier lose all but one, and null
    identifiers stay only where a group has no other. An empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    rows = packed(df, text_col).withColumn("id", F.col(f"row.`{id_col}`"))

    # Full lower-casing only merges groups further, so every hot text is in a hot group.
    coarse = F.xxhash64(F.lower("text"))
    counts = rows.groupBy(coarse.alias("coarse")).count()
    hot = counts.where(F.col("count") * HOT_SHARE > max(df.count(), HOT_SHARE)).select("coarse").collect()
    is_hot = coarse.isin([r["coarse"] for r in hot])
    content = ascii_lower(F.col("text")).alias("content")
    digest = F.coalesce(F.sha2(content, 256), F.lit("")).alias("text_sha256")  # declared non-null, so joins need no filter on it

    place = [F.substring(ascii_lower(F.col("text")), 1, PREFIX).alias("prefix"), F.xxhash64(ascii_lower(F.col("text"))).alias("hash")]
    cold = rows.where(~is_hot).select("row", "id", *place).repartitionByRange("prefix", "hash")
    cold = cold.withColumn("content", ascii_lower(F.coalesce(F.col(f"row.`{text_col}`").cast("string"), F.lit(""))))
    same = Window.partitionBy("prefix", "hash", "content")
    cold = cold.select(
        "row",
        "id",
        F.first("id").over(same.orderBy(order)).alias("keep_id"),
        F.count(F.lit(1)).over(same.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
        (F.row_number().over(same.orderBy(order)) == 1).alias("kept"),
        F.sha2("content", 256).alias("text_sha256"),
    )

    crowded = rows.where(is_hot).select("row", "id", digest)
    groups = F.broadcast(crowded.groupBy("text_sha256").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    salted = Window.partitionBy("text_sha256", F.pmod(F.xxhash64("id"), F.lit(SALTS))).orderBy(order)
    crowded = crowded.withColumn("place", F.row_number().over(salted)).join(groups, "text_sha256")
    crowded = crowded.withColumn("kept", (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id")))
    out = ["row", "keep_id", "group_size", "kept", "text_sha256"]
    return cold.select(out).unionByName(crowded.select(out))


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``df`` without exact copies, with its own columns."""
    return content_groups(df, id_col, text_col, keep).where("kept").select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: the copy that stays (largest id), its group's size and its digest."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return content_groups(docs, "doc_id", "text", keep="largest").select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
