"""Nearest neighbours of vectors by an inverted multi-index.

Both halves of a vector are quantised on their own, so few centroids span many cells: one for each
pair of a first and a second centroid. A query visits cells by the sum of its squared distances to
both centroids, which a heap yields in order, until it has seen a given share of all vectors.
Their distances are then computed exactly. How large that share must be depends on the data:
well-separated clusters need little, evenly spread vectors a lot. It is measured on the sample that
the centroids are learnt from, so that a stated part of the true neighbours is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.common import read_corpus_table, stored

#: At most so many vectors, spread evenly, teach the centroids and the share to visit.
SAMPLE_ROWS = 20_000
#: So many of them serve as queries when that share is measured.
SAMPLE_QUERIES = 400
#: Centroids per half: the fourth root of the number of vectors, at most so many.
MAX_CENTROIDS = 256
LEARNING_PASSES = 12
#: Vectors, and queries, that meet in one task at most, about.
BLOCK_ROWS = 50_000
#: Distances held at once.
DISTANCES = 4_000_000

_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T)


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def learn_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """K-means from evenly spaced rows; a centroid that attracts nothing stays where it is."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(LEARNING_PASSES):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        count = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        centroids[count > 0] = sums[count > 0] / count[count > 0, None]
    return centroids


def cells_of(vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b = halves(vectors)
    return squared_distances(a, first).argmin(axis=1), squared_distances(b, second).argmin(axis=1)


def nearest_cells(near_first: np.ndarray, near_second: np.ndarray, sizes: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """Cells by the sum of both distances until they hold ``visits`` vectors; empty ones are left out."""
    one, two = np.argsort(near_first, kind="stable"), np.argsort(near_second, kind="stable")
    near_first, near_second, one, two = near_first[one].tolist(), near_second[two].tolist(), one.tolist(), two.tolist()
    heap, out = [(near_first[0] + near_second[0], 0, 0)], []
    while heap and visits > 0:
        _, i, j = heapq.heappop(heap)
        if size := int(sizes[one[i], two[j]]):
            out.append((one[i], two[j]))
            visits -= size
        if j + 1 < len(two):
            heapq.heappush(heap, (near_first[i] + near_second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (near_first[i + 1] + near_second[0], i + 1, 0))
    return out


def share_to_visit(sample: np.ndarray, first: np.ndarray, second: np.ndarray, k: int, recall: float) -> float:
    """The share of vectors to visit so that ``recall`` of the ``k`` nearest ones in the sample is among them."""
    cell = np.ravel_multi_index(cells_of(sample, first, second), (len(first), len(second)))
    sizes = np.bincount(cell, minlength=len(first) * len(second))
    needed = []
    for query in sample[:: max(1, len(sample) // SAMPLE_QUERIES)]:
        a, b = halves(query[None])
        order = (squared_distances(first, a) + squared_distances(second, b).T).ravel().argsort(kind="stable")
        seen = np.empty_like(order)
        seen[order] = sizes[order].cumsum()
        needed.append(seen[cell[squared_distances(query[None], sample)[0].argsort()[1 : k + 1]]])
    needed = np.concatenate(needed)
    return float(np.quantile(needed, recall, method="higher")) / len(sample) if needed.size else 1.0


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all its components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def nearest_in_block(queries: tuple[np.ndarray, np.ndarray], entries: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, entry and distance of each query's ``k`` nearest entries, ties to the smaller id, itself left out."""
    (query_ids, q), (ids, x) = queries, entries
    step = max(1, DISTANCES // max(1, len(ids)))
    for at in range(0, len(query_ids), step):
        own = query_ids[at : at + step]
        apart = squared_distances(q[at : at + step], x)
        apart[own[:, None] == ids] = np.inf
        # These distances are rounded; all that may be among the nearest are computed exactly.
        limit = np.partition(apart, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        scale = (q[at : at + step] ** 2).sum(axis=1) + (x * x).sum(axis=1).max()
        row, column = np.nonzero((apart <= (limit + 1e-12 * scale)[:, None]) & (apart < np.inf))
        score = np.sqrt(((q[at + row] - x[column]) ** 2).sum(axis=1))
        order = np.lexsort((ids[column], score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        yield own[row[place < k]], ids[column[place < k]], score[place < k]


def nearest_vectors(df: DataFrame, queries: Column, id_col: str, vector_col: str, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the exact distance; ties go to the
    smaller id. A query isn't its own neighbour, and gets all others if they are fewer than ``k``. Neighbours are
    found among the share of rows in which a sample of at most SAMPLE_ROWS finds ``recall`` of them. Rows without an
    id and vectors that are null, zero or hold a component that is null or not finite take no part, nor do
    vectors of another length than most. Repeated rows count once. Without vectors the result is empty.
    """
    spark = df.sparkSession
    rows = df.select(df[f"`{id_col}`"].cast("long").alias("id"), df[f"`{vector_col}`"].alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    dimensions, total = common
    rows = rows.where(F.size("vector") == dimensions)

    share = int(min(1.0, 0.9 * SAMPLE_ROWS / total) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share + 1).limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = _matrix(sample["vector"], dimensions) if len(sample) else np.zeros((1, dimensions))
    size = max(1, min(MAX_CENTROIDS, len(sample), round(total**0.25)))
    first, second = (learn_centroids(half, size) for half in halves(sample))
    visited = share_to_visit(sample, first, second, k, recall)

    def cells(vectors: pa.Array) -> pa.Array:
        one, two = cells_of(_matrix(vectors, dimensions), first, second)
        return pa.StructArray.from_arrays([pa.array(one.astype(np.int32)), pa.array(two.astype(np.int32))], ["one", "two"])

    cell = F.arrow_udf(cells, "struct<one: int, two: int>").asNondeterministic()
    indexed = stored(rows.select("id", "vector", "asks", cell("vector").alias("cell")).select("id", "vector", "asks", "cell.*"), "vector-cells")

    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest, so a vector that
    # fills much of the table doesn't fill its cell.
    same = Window.partitionBy("vector").orderBy("id")
    entries = indexed.dropDuplicates(["id", "vector"]).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    entries = stored(entries.select("one", "two", "id", "vector"), "vector-entries")
    sizes = np.zeros((size, size), np.int64)
    for one, two, n in entries.groupBy("one", "two").count().collect():  # at most MAX_CENTROIDS squared
        sizes[one, two] = n
    known = spark.sparkContext.broadcast((first, second, sizes, max(k + 1, int(np.ceil(visited * sizes.sum())))))

    def visits(vectors: pa.Array) -> pa.Array:
        first, second, sizes, enough = known.value
        a, b = halves(_matrix(vectors, dimensions))
        out = []
        for near_first, near_second in zip(squared_distances(a, first), squared_distances(b, second), strict=True):
            lists: dict[int, list[int]] = {}
            for one, two in nearest_cells(near_first, near_second, sizes, enough):
                lists.setdefault(one, []).append(two)
            out.append([{"one": one, "twos": twos} for one, twos in lists.items()])
        return pa.array(out, pa.list_(pa.struct([("one", pa.int32()), ("twos", pa.list_(pa.int32()))])))

    # All cells with one first centroid form a list. Long lists, and many queries, are dealt into blocks, and each pair of blocks meets once.
    visit = F.arrow_udf(visits, "array<struct<one: int, twos: array<int>>>").asNondeterministic()
    asking = indexed.where("asks").dropDuplicates(["id", "vector"])
    query_blocks = asking.count() // BLOCK_ROWS + 1
    blocks = F.array(*[F.lit(int(n)) for n in sizes.sum(axis=1) // BLOCK_ROWS + 1])
    asking = asking.select("id", "vector", F.explode(visit("vector")).alias("v")).select(F.col("id").alias("query_id"), "vector", "v.*")
    asking = asking.withColumn("query_block", F.pmod(F.hash("query_id"), F.lit(query_blocks))).withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("one")) - 1)))
    entries = entries.withColumn("block", F.pmod(F.hash("id"), F.get(blocks, F.col("one")))).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(asked: pa.Table, listed: pa.Table) -> pa.Table:
        if not len(asked) or not len(listed):
            return _FOUND.empty_table()
        query_ids, q = asked["query_id"].to_numpy(), _matrix(asked["vector"], dimensions)
        ids, x, two = listed["id"].to_numpy(), _matrix(listed["vector"], dimensions), listed["two"].to_numpy()
        twos = asked["twos"].combine_chunks()
        owner = np.repeat(np.arange(len(asked)), twos.value_lengths().to_numpy())
        wanted = twos.flatten().to_numpy()
        found = []
        for cell in np.unique(two):
            ask, entry = owner[wanted == cell], np.flatnonzero(two == cell)
            found += nearest_in_block((query_ids[ask], q[ask]), (ids[entry], x[entry]), k)
        return pa.table([np.concatenate([f[i] for f in found]) for i in range(3)], schema=_FOUND) if found else _FOUND.empty_table()

    keys = ["one", "block", "query_block"]
    found = asking.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_corpus_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    found = nearest_vectors(table, table.vec_id % 100 == 0, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
