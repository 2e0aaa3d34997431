"""Benchmark decontamination by templates.

Texts are reduced to templates: words that are numbers, names or units become typed
placeholders, so a question keeps its template when only its values change. Windows of five
template words are matched by hash. A capital may mark a name, the start of a sentence or a
title, and copies in other case lack it, so a capitalised word counts both as a name and as
the word itself. A benchmark item counts as leaked when at least 80 % of
its windows stand in the document in the item's own order and the values that
fill the placeholders there can be swapped one for one with those of the item.
"""

from __future__ import annotations

import string
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table

WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Benchmark text broadcast at once; larger benchmarks are matched in several blocks.
BLOCK_CHARS = 32 << 20
#: Units of measure that become placeholders after a number.
UNITS = frozenset("mm cm m km in ft mi mg g kg t lb oz ml l s sec min h hr hours minutes days miles meters grams liters dollars euros usd eur percent %".split())

#: Numbers written as words. "One" is left out, as it is mostly a pronoun.
NUMBER_WORDS = {
    w: n
    for n, w in [
        (0, "zero"),
        *enumerate("two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split(), 2),
        *((10 * k, w) for k, w in enumerate("twenty thirty forty fifty sixty seventy eighty ninety".split(), 2)),
    ]
}

#: Words whose identities a task keeps; beyond that it starts anew.
KNOWN_WORDS = 1 << 19

NUMBER, NAME, UNIT = 1, 2, 3
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW_WORDS)], np.uint64)


class Words(dict):
    """Numbers words as they come and keeps an identity and a few marks for each.

    Marks are bits: 1 number, 2 capital first, 4 unit, 8 ends a sentence.
    """

    def __init__(self) -> None:
        super().__init__()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.identities, self.marks = array("Q"), array("B")

    def __missing__(self, word: str) -> int:
        identity, marks = _word(word)
        self[word] = n = len(self)
        self.identities.append(identity)
        self.marks.append(marks)
        return n

    def read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Identities and marks of the words of a text."""
        if len(self) > KNOWN_WORDS:
            self.forget()
        at = np.array([self[w] for w in words])
        return np.frombuffer(self.identities, np.uint64)[at], np.frombuffer(self.marks, np.uint8)[at]


_WORDS = Words()


def _word(word: str) -> tuple[int, int]:
    core = word.strip(string.punctuation.replace("%", "")) or word
    number = any(c.isdigit() for c in core) or _spelled(core.casefold()) is not None
    bits = number | (core[0].isupper() and any(c.islower() for c in core)) << 1 | (core.lower() in UNITS) << 2
    return xxhash.xxh64_intdigest(core.casefold()) | 4, bits | (word[-1] in ".!?:") << 3


def _spelled(core: str) -> str | None:
    """The digits of a number written as a word, such as twelve or twenty-five."""
    tens, _, ones = core.partition("-")
    if ones and not (NUMBER_WORDS.get(tens, 0) >= 20 and (ones == "one" or NUMBER_WORDS.get(ones, 10) < 10)):
        return None
    return str(NUMBER_WORDS[tens] + (NUMBER_WORDS.get(ones, 1) if ones else 0)) if tens in NUMBER_WORDS else None


def _value(word: str) -> str:
    core = word.strip(string.punctuation).casefold()
    return _spelled(core) or core


def template(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words as 64-bit numbers, 1 for a number and 3 for a unit; which may be names, and which of these stand inside a sentence."""
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, bool)
    ids, bits = _WORDS.read(words)
    number, ends = (bits & 1) > 0, (bits & 8) > 0
    after_number = np.concatenate([[False], number[:-1]])
    out = np.where(number, NUMBER, np.where((bits & 4 > 0) & after_number, UNIT, ids)).astype(np.uint64)
    names = (bits & 2 > 0) & (out > UNIT)
    return out, names, names & np.concatenate([[False], ~ends[:-1]])


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each window of five template words; a shorter text is one window."""
    return all_window_hashes(words, np.zeros(len(words), bool), np.ones(len(words), bool))[1]


@lru_cache(1 << 12)
def _choices(patterns: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Every choice of places, as bits and as a list, that lies within one of the ``patterns`` of bits."""
    return [(c, [k for k in range(WINDOW_WORDS) if c >> k & 1]) for c in range(1, 1 << WINDOW_WORDS) if any(p & c == c for p in patterns)]


def all_window_hashes(words: np.ndarray, names: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows whose words are all ``usable``, with each word in ``names`` both as itself and as a name."""
    if not len(words):
        return np.zeros(0, np.int64), words
    n, size = max(1, len(words) - WINDOW_WORDS + 1), min(WINDOW_WORDS, len(words))
    whole = usable[:n].copy()
    for k in range(1, size):
        whole &= usable[k : k + n]
    start = np.flatnonzero(whole)
    mixed = words ^ words >> np.uint64(29)
    sums, held = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint8)
    for k in range(size):
        sums += mixed[start + k] * _MULTIPLIERS[k]
        held |= names[start + k].view(np.uint8) << k
    places, hashes, change = [start], [sums], np.uint64(NAME) - mixed
    for chosen, ks in _choices(tuple(np.flatnonzero(np.bincount(held)).tolist())):
        some = np.flatnonzero(held & chosen == chosen)
        at, changed = start[some], sums[some]
        for k in ks:
            changed += change[at + k] * _MULTIPLIERS[k]
        places.append(at)
        hashes.append(changed)
    out = np.concatenate(hashes)
    return np.concatenate(places), out ^ out >> np.uint64(32)


@dataclass
class Benchmark:
    """Items by id, where each window hash stands in them, and filters for hashes and words that they hold."""

    words: dict[int, list[str]] = field(default_factory=dict)
    templates: dict[int, np.ndarray] = field(default_factory=dict)
    places: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << 22, bool))
    known: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, bool))

    def add(self, item: int, text: str) -> None:
        if words := text.split():
            plain, names, inside = template(words)
            self.known[plain >> np.uint64(44)] = True
            self.words[item], self.templates[item] = words, np.where(names, np.uint64(NAME), plain)
            # Without names, with those that are sure, and with words that only may be names.
            hashes = [window_hashes(np.where(x, np.uint64(NAME), plain)) for x in (names & False, inside, names)]
            for at, same in enumerate(zip(*(h.tolist() for h in hashes), strict=True)):
                for h in set(same):
                    self.places[h].append((item, at))
            self.seen[np.concatenate(hashes) & np.uint64(len(self.seen) - 1)] = True

    def leaks(self, text: str, min_share: float) -> list[tuple[int, float]]:
        """Items found in ``text`` and the share of their windows that stands there."""
        words = text.split()
        plain, names, _ = template(words)
        # A word that no item holds can only match as a name.
        known = self.known[plain >> np.uint64(44)]
        starts, hashes = all_window_hashes(np.where(names & ~known, np.uint64(NAME), plain), names & known, names | known)
        hits = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        found: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for at, h in zip(starts[hits].tolist(), hashes[hits].tolist(), strict=True):
            for item, place in self.places.get(h, ()):
                found[item][at - place].add(place)
        out = []
        for item, shifts in found.items():
            windows = max(1, len(self.words[item]) - WINDOW_WORDS + 1)
            if len({p for places in shifts.values() for p in places}) >= min_share * windows:
                share = self._consistent(item, words, shifts) / windows
                if share >= min_share:
                    out.append((item, share))
        return out

    def _consistent(self, item: int, words: list[str], shifts: dict[int, set[int]]) -> int:
        """The most windows that one passage of the text shares with the item, without those
        whose placeholders break the one-for-one exchange of values.

        A passage is all windows whose shift lies within a few words of the same shift, so that
        words put in or left out don't end it.
        """
        best, wanted = 0, self.words[item]
        size = min(WINDOW_WORDS, len(wanted))
        for centre in sorted(shifts, key=lambda s: -len(shifts[s]))[:1] + [s for s in shifts if len(shifts[s]) > 1]:
            places = {p: s for s, ps in shifts.items() if abs(s - centre) <= max(2, len(wanted) // 5) for p in ps}
            if len(places) <= best:
                continue
            votes: dict[int, dict[str, Counter]] = {NUMBER: defaultdict(Counter), NAME: defaultdict(Counter), UNIT: defaultdict(Counter)}
            slots = {(p + k, p + k + s) for p, s in places.items() for k in range(size) if self.templates[item][p + k] <= UNIT}
            value = {x: (int(self.templates[item][x[0]]), _value(wanted[x[0]]), _value(words[x[1]])) for x in slots}
            for kind, theirs, ours in value.values():
                votes[kind][theirs][ours] += 1
            swap = {(k, t): c.most_common(1)[0][0] for k, v in votes.items() for t, c in v.items()}
            taken = Counter((k, ours) for (k, _), ours in swap.items())
            broken = {x for x, (k, t, o) in value.items() if swap[k, t] != o or taken[k, o] > 1}
            best = max(best, sum(not any((p + k, p + k + s) in broken for k in range(size)) for p, s in places.items()))
        return best


def _leaks_in(items: Broadcast, min_share: float):
    """A function that finds the leaks of ``items``, pairs of id and text, in a column of texts."""
    kind = pa.list_(pa.struct([("item", pa.int64()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<item: bigint, share: double>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = Benchmark()
        for place, (_, text) in enumerate(items.value):
            benchmark.add(place, text)
        for batch in batches:
            out = []
            for text in batch:
                best: dict[int, float] = {}
                for place, share in benchmark.leaks(text.as_py(), min_share):
                    item = items.value[place][0]
                    best[item] = max(share, best.get(item, 0.0))
                out.append([{"item": i, "share": s} for i, s in sorted(best.items())])
            yield pa.array(out, kind)
        _WORDS.forget()  # the Python worker lives on and serves other steps

    return leaks.asNondeterministic()


def find_leaks(docs: DataFrame, text_col: str, items: DataFrame, item_col: str, item_text_col: str, min_share: float = MIN_SHARE, keep: Sequence[str] | None = None) -> DataFrame:
    """The benchmark items that stand in each text.

    Returns ``row`` (the input row, or its columns ``keep``) and ``leaks``, an array of ``item`` (long) and ``share``;
    it is empty for clean, null and empty texts. Items without an id or without words match
    nothing; of items that share an id, the one with the greatest share counts.
    """
    items = items.select(items[f"`{item_col}`"].cast("long").alias("item"), items[f"`{item_text_col}`"].alias("text")).dropna()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    out = packed(docs, text_col, keep).withColumn("leaks", F.array().cast("array<struct<item: bigint, share: double>>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows])
        out = out.withColumn("leaks", F.concat("leaks", _leaks_in(sent, min_share)("text")))
    return out.select("row", "leaks")


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns."""
    return find_leaks(docs, text_col, items, item_col, item_text_col).where(F.size("leaks") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the share of windows found."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, "text", read_corpus_table(spark, base_dir, "benchmark"), "item_id", "text", keep=["doc_id"])
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.share")
