"""Runs of periodically repeated words, and texts without the repeats.

Periods are searched by octave: under 8 words, 8 to 15, 16 to 31 and so on. For each octave a text
is cut into overlapping tiles a few periods long, so that no repeat is split by every tile. A
tile is solved on its own: wherever words agree with those one period on, Z-functions on both
sides of that boundary tell how far the agreement reaches. What tiles found is then shuffled by
document and period, where fragments that overlap by a period or more are stitched into runs.
Only tiles that hold some agreement are made at all, which one comparison of short hashes tells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwise.llm.common import packed, text_bytes

#: A run is at least so many words long, and at least two periods.
SHORTEST_RUN = 12
#: Tiles of the lowest octaves are this long, in words, as shorter ones would cost more to handle.
SHORTEST_TILE = 2048
#: Bytes of text that are searched at once.
SLICE_BYTES = 4 << 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Octave:
    """Periods from ``low`` to below ``high``, and how they are looked for.

    Each run of such a period holds a multiple of ``step`` from where ``gram`` words agree
    with those one period on.
    """

    def __init__(self, number: int):
        self.low, self.high = (1, 8) if number == 0 else (4 << number, 8 << number)
        self.gram = max(4, self.low // 2)
        self.step = self.gram if number else 3
        self.tile = max(SHORTEST_TILE, 4 * self.high)
        #: Tiles overlap by two periods, so each stretch of that length stands whole in one.
        self.stride = self.tile - 2 * self.high


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, equal for equal words, and the n + 1 offsets of the texts' words."""
    raw, at = text_bytes(texts)
    blank = np.concatenate([[True], _BLANK[raw], [True]])
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(~blank[1:-1] & (blank[:-2] | edge[:-1]))
    stops = np.flatnonzero(~blank[1:-1] & (blank[2:] | edge[1:])) + 1
    ends = np.append(0, np.cumsum(stops - starts))
    letters = raw[~blank[1:-1]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int32), np.searchsorted(starts, at)


def _longer(grams: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``2 * width`` words from those of ``width`` words."""
    h = grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:]
    h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all strings of 1, 2, 4 and so on to ``longest`` words."""
    out = [(words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)]
    while 2 << (len(out) - 1) <= min(longest, len(words)):
        out.append(_longer(out[-1], 1 << (len(out) - 1)))
    return out


def agreements(grams: np.ndarray, octave: Octave, first: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places, multiples of the octave's step, and periods such that the grams there and one period on agree.

    With ``first``, of places that follow each other with one period only the first is named.
    """
    nothing = np.arange(octave.high, dtype=np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([grams, nothing]), octave.high - octave.low)[octave.low :: octave.step]
    here = grams[:: octave.step][: len(windows)]
    same = windows[: len(here)] == here[:, None]
    if first:
        same[1:] &= ~same[:-1]
    place, period = np.nonzero(same)
    place, period = place * octave.step, period + octave.low
    inside = place + period < len(grams)
    return place[inside], period[inside]


def marked_tiles(texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Tiles that may hold a run: text, octave, first word and the words' numbers."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        words, ends = word_codes(texts.slice(first, last - first))
        longest = int(np.diff(ends).max())
        grams, width, number = gram_hashes(words, 4)[-1], 4, 0
        while longest >= max(SHORTEST_RUN, 2 * (octave := Octave(number)).low):
            if octave.gram > width:
                grams, width = _longer(grams, width), 2 * width
            place, period = agreements(grams, octave)
            text = np.searchsorted(ends, place, "right") - 1
            stop = place + period + octave.gram
            inside = stop <= ends[text + 1]
            text, start, stop = text[inside], (place - ends[text])[inside], (stop - ends[text])[inside]
            # A stretch lies in the tile that begins last before it, and perhaps in the one before that.
            tile = start // octave.stride
            before = np.flatnonzero((tile > 0) & (stop <= (tile - 1) * octave.stride + octave.tile))
            found = np.unique(np.stack([np.append(text, text[before]), np.append(tile, tile[before] - 1)]), axis=1)
            for t, k in found.T.tolist():
                begin = ends[t] + k * octave.stride
                yield first + t, number, k * octave.stride, words[begin : min(begin + octave.tile, ends[t + 1])]
            number += 1
        first = last


def agreement_length(grams: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
    """How many words from ``a`` and from ``b`` (above ``a``) on agree, or how many before them.

    With ``a`` fixed these are values of the Z-function of the words from ``a`` on.
    """
    size = len(grams[0])
    length = np.zeros(len(a), np.int64)
    level = len(grams) - 1
    while level >= 0:
        width, table = 1 << level, grams[level]
        x, y = (a + length, b + length) if forward else (a - length - width, b - length - width)
        more = (y + width <= size) & (x >= 0)
        more[more] = table[x[more]] == table[y[more]]
        length[more] += width
        if level < len(grams) - 1 or not more.any():
            level -= 1
    return length


def _prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def solve_tile(words: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods, starts and stops of the longest stretches in a tile that repeat with a smallest period of the octave."""
    octave = Octave(number)
    grams = gram_hashes(words, octave.high)
    place, period = agreements(grams[octave.gram.bit_length() - 1], octave, first=True)
    start = place - agreement_length(grams, place, place + period, forward=False)
    stop = place + period + agreement_length(grams, place, place + period)
    found = np.unique(np.stack([period, start, stop])[:, stop - start >= np.maximum(SHORTEST_RUN, 2 * period)], axis=1)
    period, start, stop = found
    # A period that repeats a shorter one isn't the smallest.
    factors = {p: _prime_factors(p) for p in set(period.tolist())}
    parts = [(i, p // f) for i, p in enumerate(period.tolist()) for f in factors[p]]
    own, shorter = np.array(parts, np.int64).reshape(-1, 2).T
    repeats = agreement_length(grams, start[own], start[own] + shorter) >= period[own] - shorter
    smallest = np.ones(len(period), bool)
    smallest[own[repeats]] = False
    return period[smallest], start[smallest], stop[smallest]


def without_repeats(text: bytes, runs: list[dict]) -> bytes:
    """The words of ``text``, joined by one space, without those that repeat a run's first period."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        gone[r["start"] + r["period"]] += 1
        gone[r["start"] + r["length"]] -= 1
    return b" ".join([w for w, g in zip(words, np.cumsum(gone[:-1]).tolist(), strict=True) if not g]) if runs else b" ".join(words)


def _tiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        out: list[list[tuple[int, int, bytes]]] = [[] for _ in range(len(batch))]
        for text, number, offset, words in marked_tiles(batch):
            out[text].append((number, offset, words.tobytes()))
        kind = pa.list_(pa.struct([("octave", pa.int32()), ("offset", pa.int64()), ("words", pa.binary())]))
        yield pa.array(out, kind)


def _may_repeat(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        marked = np.zeros(len(batch), bool)
        marked[[text for text, *_ in marked_tiles(batch)]] = True
        yield pa.array(marked)


def _fragments(octaves: pa.Array, tiles: pa.Array) -> pa.Array:
    solved = [solve_tile(np.frombuffer(t.as_buffer(), np.int32), o.as_py()) for o, t in zip(octaves, tiles, strict=True)]
    sizes = np.cumsum([0, *[len(p) for p, _, _ in solved]])
    columns = [pa.array(np.concatenate([s[i] for s in solved] or [np.zeros(0)]).astype(np.int64)) for i in range(3)]
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, ["period", "start", "stop"]))


def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    found = [without_repeats(t.as_buffer().to_pybytes(), r.as_py() or []) for t, r in zip(texts, runs, strict=True)]
    return pa.array(found, pa.binary()).cast(pa.string())


def find_runs(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Find every run of repeated words in each whole text of ``df``, and drop the repeats.

    A run is a longest stretch of words that repeats with a smallest period, at least two periods
    and SHORTEST_RUN words long. Returns ``row`` (the input row, or its columns ``keep``), ``runs`` (an array of ``start``, counted
    in words from 0, ``length`` and ``period``, ordered by start, then period) and ``collapsed``:
    the words, joined by one space, without those of any run beyond its first period. Words are
    separated by ASCII white space. Null, empty and short texts have no runs. Repeated rows, and rows that share an id or have none, each get their own result.
    """
    tiles_of = F.arrow_udf(_tiles, "array<struct<octave: int, offset: bigint, words: binary>>").asNondeterministic()
    fragments_of = F.arrow_udf(_fragments, "array<struct<period: bigint, start: bigint, stop: bigint>>").asNondeterministic()
    may_repeat = F.arrow_udf(_may_repeat, "boolean").asNondeterministic()
    collapsed = F.arrow_udf(_collapsed, "string").asNondeterministic()

    rows = packed(df, text_col, keep, id=df[f"`{id_col}`"]).withColumn("version", F.xxhash64("text"))
    key = ["id", "version"]
    tiles = rows.select(*key, F.explode(tiles_of("text")).alias("tile")).select(*key, "tile.*")
    found = tiles.select(*key, "offset", F.explode(fragments_of("octave", "words")).alias("f"))
    found = found.select(*key, "f.period", (F.col("f.start") + F.col("offset")).alias("start"), (F.col("f.stop") + F.col("offset")).alias("stop"))

    # Two runs of one period never share a whole period of words, while parts of one run do.
    order = Window.partitionBy(*key, "period").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.when(reach >= F.col("start") + F.col("period"), 0).otherwise(1))
    found = found.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = found.groupBy(*key, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    run = F.struct("start", "period", (F.col("stop") - F.col("start")).alias("length"))
    by_text = runs.groupBy(*key).agg(F.sort_array(F.collect_list(run)).alias("runs"))
    by_text = by_text.select(*[F.col(k).alias(f"of_{k}") for k in key], F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(_RUN).alias("runs"))

    # Only texts that may repeat are shuffled; the rest have no runs.
    marked = may_repeat("text")
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    repeating = rows.where(marked).join(by_text, same, "left").select("row", "text", F.coalesce("runs", F.array().cast(_RUN)).alias("runs"))
    plain = rows.where(~marked).select("row", "text", F.array().cast(_RUN).alias("runs"))
    return repeating.unionByName(plain).select("row", "runs", collapsed("text", "runs").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the text without repeats."""
    found = find_runs(docs, "doc_id", "text", keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
