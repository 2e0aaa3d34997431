"""Removal of long byte strings that already occur earlier in the corpus.

Every string of 100 bytes holds exactly one smallest hash among its short substrings. Texts
are cut into stretches whose strings share that hash, so equal strings always meet in the
same bucket, and a stretch without partner is dropped there at once. The rest are indexed in
shards: each shard is sorted once by suffix and keeps its Burrows-Wheeler transform. The
shards are merged by refining their interleaving: starting from any order, each round
stably sorts it by the symbols that precede the suffixes, which makes it right for one more
symbol. Where the order within a round splits, common prefixes end; after as many rounds as
the strings are long, what was never split is a repeated string. No suffix is sorted again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table, text_bytes

#: Length of the strings that count as repeated, in bytes.
LENGTH = 100
#: Length of the substrings whose smallest hash decides where a string goes (a power of two).
GRAM = 16
#: Equal strings agree in at least so many bytes before or after that substring.
SIDE = (LENGTH - GRAM) // 2
#: Suffixes in a shard. Shards only bound the size of one sort.
SHARD_SUFFIXES = 1 << 18
#: Bytes that one round of the merge may cover; all divide LENGTH.
WIDTHS = (5, 4, 2)
#: Bytes of text whose hashes are computed at once.
SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(17)
_BYTE_HASHES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)

_STRETCH = pa.schema([("hash", pa.uint32()), ("id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("strings", pa.int32()), ("gram", pa.int8()), ("periodic", pa.bool_()), ("bytes", pa.large_binary())])
_SPAN = "id long, version int, start int, stop int"


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size, n = 1, len(x) - width + 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[:n], x[width - size : width - size + n])


def _mixed(h: np.ndarray) -> np.ndarray:
    return (h ^ h >> np.uint64(32)) * _FACTORS[7]


def smallest_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of LENGTH bytes the smallest hash of the GRAM-byte substrings in it; for
    every run of strings with one such hash the place of its substring; and the places where
    such a substring comes again within the same string."""
    h, size, step = _BYTE_HASHES[raw], 1, 0
    while size < GRAM:
        h = h[:-size] * _FACTORS[step] + h[size:]
        size, step = 2 * size, step + 1
    h = _mixed(h)
    width = LENGTH - GRAM + 1
    least = _sliding(np.minimum, h, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(np.maximum, padded, width) == h)
    same = h[chosen[1:]] == h[chosen[:-1]]
    return least, chosen[np.append(True, ~same)], chosen[1:][same]


def _with_hashes(table: pa.Table) -> pa.Table:
    """Received stretches with their smallest hash, which is only sent for periodic ones."""
    data = table["bytes"].combine_chunks()
    raw, at = np.frombuffer(data.buffers()[2], np.uint8), np.frombuffer(data.buffers()[1], np.int64)[data.offset :][: len(data)]
    h, step = _BYTE_HASHES[raw[(at + table["gram"].to_numpy())[:, None] + np.arange(GRAM)]], 0
    while h.shape[1] > 1:
        h, step = h[:, ::2] * _FACTORS[step] + h[:, 1::2], step + 1
    h = _mixed(h[:, 0]) >> np.uint64(32)
    return table.set_column(0, "hash", pa.array(np.where(table["periodic"].to_numpy(), table["hash"].to_numpy(), h).astype(np.uint32)))


def stretches(texts: pa.Array, ids: np.ndarray, versions: np.ndarray) -> Iterator[pa.Table]:
    """Stretches of strings with one smallest hash, for texts taken a few megabytes at a time."""
    raw, at = text_bytes(texts)
    first = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        part, ends = raw[at[first] : at[last]], at[first : last + 1] - at[first]
        if len(part) >= LENGTH:
            h, gram, again = smallest_hashes(part)
            run = np.cumsum(np.append(False, h[1:] != h[:-1]))
            doc = np.repeat(np.arange(first, last), np.diff(ends))[: len(h)]
            whole = np.arange(len(h)) + LENGTH <= ends[doc - first + 1]  # the string ends in its text
            new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])]))
            stop = np.append(new[1:], len(h))
            new, stop = new[whole[new]], stop[whole[new]]
            periodic = np.searchsorted(again, stop + LENGTH - GRAM) > np.searchsorted(again, new)
            data = part.tobytes()
            own = doc[new]
            gram = np.where(periodic, 0, gram[run[new]] - new).astype(np.int8)
            yield pa.table(
                [(h[new] >> np.uint64(32)).astype(np.uint32), ids[own], versions[own], (new - ends[own - first]).astype(np.int32), (stop - new).astype(np.int32), gram, periodic,
                 pa.array([data[a:b] for a, b in zip(new.tolist(), (stop + LENGTH - 1).tolist(), strict=True)], pa.large_binary())],
                schema=_STRETCH,
            )
        first = last


def settle_copies(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Of stretches that are equal in full, the earliest, and those that repeat it."""
    order = table.select(["id", "start"])
    order = np.lexsort((order["start"].to_numpy(), order["id"].to_numpy()))
    table = table.take(pa.array(order))
    seen: dict[bytes, tuple[int, int]] = {}
    first = np.zeros(len(table), bool)
    places = zip(table["id"].to_pylist(), table["start"].to_pylist(), strict=True)
    for i, (data, place) in enumerate(zip(table["bytes"].to_pylist(), places, strict=True)):
        # A row delivered twice has the same place, and doesn't count as a copy of itself.
        first[i] = seen.setdefault(data, place) == place
    return table.filter(pa.array(first)), table.filter(pa.array(~first))


def _strings(texts: list[bytes]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Each text as several strings of wide symbols, one from each of its first bytes on.

    Returns the symbols' width, all symbols with a 0 after each string, and for each its text and
    offset. A round of the merge thus covers ``width`` bytes. The width is the largest with so few
    different symbols that the fast sort of 16-bit numbers still takes them.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    for width in WIDTHS:
        wide = raw[: len(raw) - width + 1].copy()
        for k in range(1, width):
            wide = wide << 8 | raw[k : len(raw) - width + 1 + k]
        known, wide = np.unique(wide, return_inverse=True)
        if len(known) < 1 << 16:
            break
    else:
        raise ValueError("texts in UTF-8 hold fewer than 65,535 different byte pairs")
    phases = np.arange(width)
    starts = ends - [len(t) for t in texts]
    count = np.maximum(0, (ends - starts)[:, None] - phases) // width + 1  # and one for the end
    string = np.repeat(np.arange(count.size), count.ravel())
    text, phase = np.divmod(string, width)
    place = np.arange(len(string)) - np.repeat(np.cumsum(count) - count.ravel(), count.ravel())
    offset = phase + place * width
    closing = place == count.ravel()[string] - 1
    symbols = np.where(closing, 0, wide[np.minimum(starts[text] + offset, len(wide) - 1)] + 1).astype(np.uint16)
    return width, symbols, text, offset


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ordered by at least ``depth`` symbols; 0 ends a string, earlier strings first."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + ends.sum())
    length = 1
    while length < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:] + 1
        rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
        length *= 2
    return np.argsort(rank, kind="stable")


def merge_shards(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted shards, given as preceding symbols (the transform) and suffix order.

    Returns for each merged place its shard and the number of its block: suffixes in a block
    agree in their first ``depth`` symbols. A shard's suffixes keep their order.
    """
    sizes = [len(b) for b, _ in shards]
    ends = [int((b == 0).sum()) for b, _ in shards]
    kind = np.uint8 if len(shards) < 256 else np.uint32
    closing = np.repeat(np.arange(len(shards), dtype=kind), ends)
    merged = np.concatenate([closing, np.repeat(np.arange(len(shards), dtype=kind), np.subtract(sizes, ends))])
    # String ends come first and are all different from the first round on.
    block = np.zeros(len(merged), np.int32)
    transform = np.concatenate([b for b, _ in shards])
    for _ in range(depth):
        places = np.empty(len(merged), np.int64)
        places[np.argsort(merged, kind="stable")] = np.arange(len(merged))
        before = transform[places]
        order = np.argsort(before, kind="stable")[len(closing) :]
        symbol, above = before[order], block[order]
        split = np.append(True, (symbol[1:] != symbol[:-1]) | (above[1:] != above[:-1]))
        merged = np.concatenate([closing, merged[order]])
        block = np.append(np.arange(len(closing), dtype=np.int32), len(closing) - 1 + np.cumsum(split, dtype=np.int32))
    return merged, block


def repeated_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, offset and block of every string of LENGTH bytes in ``texts``; equal strings share a block."""
    shards, owners, at = [], [], 0
    width, symbols, text, offset = _strings(texts)
    ends = np.flatnonzero(symbols == 0)
    while at < len(symbols):
        stop = int(ends[min(np.searchsorted(ends, at + SHARD_SUFFIXES), len(ends) - 1)]) + 1
        part = symbols[at:stop]
        suffixes = sort_suffixes(part, LENGTH // width)
        shards.append((np.where(suffixes > 0, part[suffixes - 1], 0).astype(np.uint16), suffixes))
        owners.append(suffixes + at)
        at = stop
    merged, block = merge_shards(shards, LENGTH // width)
    suffix = np.empty(len(merged), np.int64)
    suffix[np.argsort(merged, kind="stable")] = np.concatenate(owners)
    sizes = np.array([len(t) for t in texts])
    whole = offset[suffix] + LENGTH <= sizes[text[suffix]]
    return text[suffix][whole], offset[suffix][whole], block[whole]


def _spans(table: pa.Table, start: np.ndarray, strings: np.ndarray) -> pa.Table:
    """Byte spans that runs of repeated strings cover."""
    start = start.astype(np.int32)
    return pa.table({"id": table["id"], "version": table["version"], "start": start, "stop": (start + strings + LENGTH - 1).astype(np.int32)})


def _with_partners(table: pa.Table) -> pa.Table:
    """Stretches that share their hash with another one, or that may repeat themselves."""
    _, group, n = np.unique(table["hash"].to_numpy(), return_inverse=True, return_counts=True)
    return table.filter(pa.array((n[group] > 1) | table["periodic"].to_numpy()))


def _with_shared_side(table: pa.Table) -> pa.Table:
    """Stretches that may share a whole string with another one, or repeat themselves.

    Short phrases are common, so most stretches with the same smallest hash differ close by.
    """
    hashes, periodic = table["hash"].to_numpy(), table["periodic"].to_numpy()
    sides = [
        (text[at : at + GRAM + SIDE], text[max(at - SIDE, 0) : at + GRAM])
        for text, at in zip(table["bytes"].to_pylist(), table["gram"].to_pylist(), strict=True)
    ]
    seen = Counter(side for both in sides for side in both if len(side) == GRAM + SIDE)
    shared = np.fromiter((seen[after] > 1 or seen[before] > 1 for after, before in sides), bool, len(sides))
    return table.filter(pa.array(shared | np.isin(hashes, hashes[periodic])))


def resolve_bucket(table: pa.Table) -> pa.Table:
    """The spans of all strings in a bucket that start earlier elsewhere."""
    first, copies = settle_copies(_with_partners(table))
    out = [_spans(copies, copies["start"].to_numpy(), copies["strings"].to_numpy())]
    first = _with_shared_side(first)
    if len(first):
        text, offset, block = repeated_starts(first["bytes"].to_pylist())
        ids, start = first["id"].to_numpy()[text], first["start"].to_numpy()[text] + offset
        order = np.lexsort((start, ids, block))
        new = np.append(True, block[order][1:] != block[order][:-1])
        earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again = order[(ids[order] != ids[earliest]) | (start[order] != start[earliest])]
        again = again[np.lexsort((offset[again], text[again]))]
        t, o = text[again], offset[again]
        new = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (o[1:] != o[:-1] + 1))) if len(t) else np.zeros(0, np.int64)
        own = first.select(["id", "version"]).take(pa.array(t[new]))
        out.append(_spans(own, start[again][new], np.diff(np.append(new, len(t)))))
    return pa.concat_tables(out)


def _sent(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Stretches of texts by bucket, compressed; full copies within a slice are settled at once."""
    for batch in batches:
        ids, versions = batch["id"].to_numpy(zero_copy_only=False), batch["version"].to_numpy()
        for table in stretches(batch["text"], ids, versions):
            first, copies = settle_copies(table)
            bucket = (first["hash"].to_numpy() % np.uint32(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            first = first.set_column(0, "hash", pa.array(np.where(first["periodic"].to_numpy(), first["hash"].to_numpy(), 0).astype(np.uint32)))
            first, bucket = first.take(pa.array(order)), bucket[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
            rows = [(int(bucket[a]), _written(first[a:b])) for a, b in zip(starts, np.append(starts[1:], len(bucket)), strict=True)] if len(bucket) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int32()), pa.array([d for _, d in rows], pa.binary()), pa.nulls(len(rows), pa.binary())], ["bucket", "stretches", "spans"]
            )
            if len(copies):
                spans = _written(_spans(copies, copies["start"].to_numpy(), copies["strings"].to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array([int(copies["hash"][0].as_py() % buckets)], pa.int32()), pa.nulls(1, pa.binary()), pa.array([spans], pa.binary())], ["bucket", "stretches", "spans"])


def _written(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _received(table: pa.Table) -> pa.Table:
    read = lambda name: [pa.ipc.open_stream(b.as_py()).read_all() for b in table[name] if b.is_valid]
    found, spans = read("stretches"), read("spans")
    return pa.concat_tables([*([resolve_bucket(pa.concat_tables([_with_hashes(f) for f in found]))] if found else []), *spans])


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate cuts."""
    kept, at, cuts = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > at or not cuts:
            kept.append(text[at:start])
            cuts += 1
        at = max(at, stop)
    return b"".join([*kept, text[at:]]), cuts


def remove_repeats(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in ``df``.

    Earlier means in a row with a smaller id (null ids come last) or further to the front
    of the same text. All strings are judged on the input. Returns ``row`` (the input row, or its columns ``keep``),
    ``kept`` (binary, as a cut may fall inside a character), ``n_bytes`` of the input and
    ``n_spans``, the number of separate cuts. Rows repeated in full don't count as copies of
    each other. Null texts count as empty; texts under 100 bytes stay as they are.
    """
    spark = df.sparkSession
    identity = F.coalesce(df[f"`{id_col}`"].cast("long"), F.lit((1 << 63) - 1))
    rows = packed(df, text_col, keep, id=identity).withColumn("version", F.hash("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = rows.select("id", "version", "text").mapInArrow(lambda b: _sent(b, buckets), "bucket int, stretches binary, spans binary")
    spans = sent.groupBy("bucket").applyInArrow(_received, _SPAN)
    spans = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.arrow_udf("struct<kept: binary, cuts: int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [_cut(t.as_buffer().to_pybytes(), s.as_py()) for t, s in zip(texts, spans, strict=True)]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int32())], ["kept", "cuts"])

    out = rows.join(spans, ["id", "version"], "left").select("row", F.octet_length("text").cast("long").alias("n_bytes"), cut.asNondeterministic()("text", "spans").alias("c"))
    return out.select("row", "n_bytes", "c.kept", F.col("c.cuts").cast("long").alias("n_spans"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document how much of it repeats earlier text, and a digest of the rest."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, "doc_id", "text", keep=["doc_id"]).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
