"""SimHash near-duplicates found through Golay-code fuzzy hashing.

A document's 64-bit fingerprint takes a majority vote over the hashes of its shingles. To
find fingerprints that differ in a few bits without comparing all pairs, each is cut into
four segments of 16 bits. The binary Golay code (23 bits, 12 of data) is perfect: every
segment lies within 3 bits of exactly one codeword, whose index serves as a key that
survives errors. Of two fingerprints that differ in at most 4 bits,

- either some segment agrees exactly; then of its two next segments, or those of another
  exact segment, one differs in at most 1 bit, so the codeword nearest to the one lies
  within 3 + 1 bits of the other;
- or every segment differs in exactly 1 bit, which the same argument covers for any two.

So one side looks up nearest codewords, the other files itself under all codewords within
4 bits, and every true pair meets under a common key. The exact bit distance is checked after.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table, stored
from bandwise.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
SEGMENT_BITS = 16


@functools.lru_cache(maxsize=1)
def codeword_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 16-bit segment: the index of its nearest codeword; and, as a list that starts
    at ``start[segment]``, the indexes of all codewords within 4 bits."""
    words = np.zeros(1 << 12, np.int64)
    for bit in range(12):
        words ^= np.where(np.arange(1 << 12) >> bit & 1, GOLAY_POLYNOMIAL << bit, 0)
    errors = [sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(SEGMENT_BITS), n)]
    low, high = words & 0xFFFF, np.bitwise_count(words >> SEGMENT_BITS).astype(np.int64)
    found = []
    for e in errors:
        index = np.flatnonzero(high + e.bit_count() <= 4)
        found.append(np.stack([low[index] ^ e, index, high[index] + e.bit_count()]))
    segment, index, distance = np.concatenate(found, axis=1)
    order = np.lexsort((index, segment))
    segment, index, distance = segment[order], index[order], distance[order]
    nearest = np.full(1 << SEGMENT_BITS, -1)
    nearest[segment[distance <= 3]] = index[distance <= 3]
    return nearest, index, np.searchsorted(segment, np.arange((1 << SEGMENT_BITS) + 1))


def _spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers repeated by ``lengths``, and the place within each repeat."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lookup_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys under which fingerprints look for partners (nine each)."""
    nearest, _, _ = codeword_tables()
    seg = [(prints >> np.uint64(SEGMENT_BITS * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    keys = [_exact_key(i, j, seg[i], nearest[seg[j]]) for i in range(4) for j in ((i + 1) % 4, (i + 2) % 4)]
    keys.append(_pair_key(nearest[seg[0]], nearest[seg[1]]))
    return np.tile(np.arange(len(prints)), len(keys)), np.concatenate(keys)


def filing_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys under which fingerprints are found (about seventy each)."""
    _, index, start = codeword_tables()
    seg = [(prints >> np.uint64(SEGMENT_BITS * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    size = [start[s + 1] - start[s] for s in seg]
    rows, keys = [], []
    for i in range(4):
        for j in ((i + 1) % 4, (i + 2) % 4):
            r, k = _spread(size[j])
            rows.append(r)
            keys.append(_exact_key(i, j, seg[i][r], index[start[seg[j][r]] + k]))
    r, k = _spread(size[0] * size[1])
    a, b = np.divmod(k, size[1][r])
    rows.append(r)
    keys.append(_pair_key(index[start[seg[0][r]] + a], index[start[seg[1][r]] + b]))
    return np.concatenate(rows), np.concatenate(keys)


def _exact_key(i: int, j: int, exact: np.ndarray, codeword: np.ndarray) -> np.ndarray:
    return ((1 + 4 * i + j) << 40) + (exact << 16) + codeword


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a << 16) + b


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority vote of the shingles' hashes; 0 without words, the whole text if it is short."""
    words = text.lower().split()  # bytes: lower-cases A-Z only and splits at ASCII white space only
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    hashed = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist(), strict=False)]
    hashed = hashed or [xxhash.xxh64_intdigest(line, SEED)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashed), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text_col: str, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] | None = None) -> DataFrame:
    """``row`` (the input row) and ``fingerprint`` (its 64 bits as a long)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts], pa.int64())

    return packed(df, text_col, keep).select("row", prints.asNondeterministic()("text").alias("fingerprint"))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one column ``fingerprint`` without repeats; ``max_bits`` is at most 4.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the codeword keys find distances of 0 to 4 bits")

    def keyed(make):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(0).to_numpy()
                for at in range(0, len(own), 4096):
                    part = own[at : at + 4096]
                    row, key = make(part.view(np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fingerprint"])

        return prints.select("fingerprint").mapInArrow(rows, "key long, fingerprint long")

    looking = keyed(lookup_keys).withColumnRenamed("fingerprint", "a")
    filed = keyed(filing_keys).withColumnRenamed("fingerprint", "b")
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (F.col("a") != F.col("b"))
    return looking.join(filed.hint("merge"), "key").where(near).select("a", "b").distinct()


def near_duplicate_groups(
    df: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Put rows whose fingerprints are linked, directly or through others, in one group.

    Returns one row per input row: ``row`` (all its columns, or those in ``keep``,
    which must hold the identifier), ``fingerprint`` (long) and ``component_id``, the
    smallest identifier in the group (null if the group has none). Null, empty and blank
    texts have fingerprint zero and are linked like any other. Copies share a fingerprint, so
    they are compared once, however many there are.
    """
    found = stored(with_fingerprints(df, text_col, shingle_words, keep), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min(f"row.`{id_col}`").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    prints = stored(prints.join(groups.hint("merge"), "root").select("fingerprint", "component_id"), "components")
    return found.join(prints.hint("merge"), "fingerprint").select("row", "fingerprint", "component_id")


def drop_near_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest identifier."""
    groups = near_duplicate_groups(df, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(f"row.`{id_col}`").eqNullSafe(F.col("component_id")))
    # Few rows are left in a group: repeats of one identifier, or rows without any.
    place = F.row_number().over(Window.partitionBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).orderBy("fingerprint"))
    return first.withColumn("place", place).where("place = 1").select("row.*")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its fingerprint and the smallest document id reachable by links."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, "doc_id", "text", keep=["doc_id"]).select(
        "row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
