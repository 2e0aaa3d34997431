"""Main text of HTML pages, with boilerplate found by a suffix array over each host.

A page's blocks inside its article or main element are its text, unless a menu, advert, form,
comment or the like holds them. Blocks elsewhere may be text too, on pages without such an
element. There the token streams of a host's pages are concatenated and sorted by suffix:
runs of tokens that stand on several distinct pages are boilerplate, and unique runs stay.
Large hosts are sorted in groups of pages, which exchange hashes of their runs.
Inside an article repeats don't count against a text, as copies of an article are text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table, stored

#: Tokens in a row that must be the same on two pages to count as boilerplate (a power of two).
REPEATED_TOKENS = 8
#: Pages of one host that are compared at once; larger hosts are dealt into groups by a hash.
GROUP_PAGES = 4000
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(REPEATED_TOKENS)], np.uint64)

MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset(["nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "figure", "head"])
#: Elements that hold nothing, so they have no end.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end without an end tag where one of these begins; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr br img".split())
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|comments?|replies|share|social|related|newsletter|subscribe|login)(?:$|[\s_-])"
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    # A quote that is never closed doesn't count, and the tag ends at the next bracket.
    r"|<(?P<broken_end>/?)(?P<broken>[a-z][a-z0-9:-]*)(?P<rest>[^>]*+)>?|<[!?/][^>]*+>?",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_other(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something else than the page's text."""
    if tag in OTHER_TAGS or tag == "header" and not in_main:
        return True
    return tag not in MAIN_TAGS and any(OTHER_NAMES.search("".join(m).lower()) for m in _NAMES.findall(attributes))


def page_blocks(source: str) -> tuple[list[str], list[tuple[str, bool]]]:
    """A page's text blocks inside its main elements, and all other blocks with whether markup
    rules them out. Broken markup ends where its parent does; text without markup is one block."""
    main: list[str] = []
    outside: list[tuple[str, bool]] = []
    boxes: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, in main, ruled out
    opened: Counter[str] = Counter()  # boxes by tag
    pieces: list[str] = []

    def leave() -> str:
        tag = boxes.pop()[0]
        opened[tag] -= 1
        return tag

    def finish() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            _, in_main, other = boxes[-1]
            if in_main and not other:
                main.append(text)
            else:
                outside.append((text, other))
        pieces.clear()

    at = 0
    for m in _MARKUP.finditer(source):
        pieces.append(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["broken"] or "").lower()
        if not tag or tag in INLINE_TAGS:
            if tag == "br":
                pieces.append(" ")
            continue
        finish()
        if tag in EMPTY_TAGS:
            continue
        if not (m["end"] or m["broken_end"]):
            while boxes[-1][0] == "p" or tag in ENDED_BY.get(boxes[-1][0], ()):
                leave()
            opened[tag] += 1
            _, in_main, other = boxes[-1]
            boxes.append((tag, in_main or tag in MAIN_TAGS, other or _is_other(tag, m["attributes"] or m["rest"] or "", in_main)))
        elif opened[tag]:
            while leave() != tag:
                pass
    pieces.append(source[at:])
    finish()
    return main, outside


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Which tokens lie in a run of REPEATED_TOKENS that stands on at least two pages.

    ``tokens`` are the concatenated streams, numbered from 0; ``pages`` the page of each. Suffixes are
    sorted by twice as many tokens in each round, as far as the run length.
    """
    rank, length = tokens.astype(np.int64), 1
    last = np.append(pages[1:] != pages[:-1], True)
    left = np.flatnonzero(last)[np.searchsorted(np.flatnonzero(last), np.arange(len(tokens)))] - np.arange(len(tokens)) + 1
    while length < REPEATED_TOKENS:
        after = np.full(len(rank), -1)
        after[:-length] = rank[length:]
        after[left <= length] = -1  # a run doesn't go on into the next page
        rank = np.unique(rank * (len(rank) + tokens.max(initial=0) + 2) + after + 1, return_inverse=True)[1]
        length *= 2
    whole = np.flatnonzero(left >= REPEATED_TOKENS)
    order = whole[np.lexsort((pages[whole], rank[whole]))]  # the suffix array, ties by page
    same = (rank[order][1:] == rank[order][:-1]) & (pages[order][1:] != pages[order][:-1])
    first, ends = np.unique(rank[order], return_index=True)
    on_many = np.isin(rank[order], first[np.add.reduceat(np.append(False, same).astype(int), ends) > 0]) if len(order) else order
    return _covered(order[on_many] if len(order) else order, len(tokens))


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a run that begins at one of ``starts``."""
    covered = np.zeros(n + REPEATED_TOKENS, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + REPEATED_TOKENS, -1)
    return np.cumsum(covered)[:n] > 0


def run_hashes(words: list[str], pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of REPEATED_TOKENS words within one page begin, and a hash of each run's words."""
    n = len(words) - REPEATED_TOKENS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.array([known[w] for w in words], np.uint64)
    hashes ^= hashes >> np.uint64(29)
    starts = np.flatnonzero(pages[:n] == pages[REPEATED_TOKENS - 1 :])
    out = np.zeros(len(starts), np.uint64)
    for k in range(REPEATED_TOKENS):
        out += hashes[starts + k] * _MULTIPLIERS[k]
    return starts, (out ^ out >> np.uint64(32)).view(np.int64)


def _words(table: pa.Table) -> list[tuple[int, int, str]]:
    """The words outside main elements, each with the numbers of its page and block."""
    return [(i, j, w) for i, page in enumerate(table["outside"].to_pylist()) for j, b in enumerate(page) for w in b["text"].split()]


def _group_runs(table: pa.Table) -> pa.Table:
    """The distinct run hashes of one group of a host's pages."""
    words = _words(table)
    runs = np.unique(run_hashes([w for _, _, w in words], np.array([i for i, _, _ in words]))[1])
    same = {c: pa.array([table[c][0].as_py()] * len(runs), table[c].type) for c in ("host", "group")}
    return pa.table(same | {"run": pa.array(runs, pa.int64())})


def _unique_runs(table: pa.Table, shared: pa.Table) -> pa.Table:
    """For a group of one host's pages: the blocks outside main elements without tokens repeated on other pages.

    ``shared`` has the hashes of runs that other groups of the host hold too.
    """
    keys, blocks = table["key"].to_pylist(), table["outside"].to_pylist()
    numbers: dict[str, int] = {}
    words = _words(table)
    tokens = np.array([numbers.setdefault(w, len(numbers)) for _, _, w in words], np.int64)
    pages = np.array([i for i, _, _ in words])
    repeated = repeated_tokens(tokens, pages) if words else np.zeros(0, bool)
    if shared.num_rows:
        starts, runs = run_hashes([w for _, _, w in words], pages)
        repeated |= _covered(starts[np.isin(runs, shared["run"].to_numpy())], len(words))
    kept: list[dict[int, list[str]]] = [{} for _ in keys]
    for (i, j, w), gone in zip(words, repeated, strict=True):
        if not gone and not blocks[i][j]["other"]:
            kept[i].setdefault(j, []).append(w)
    out = [[" ".join(ws) for ws in page.values()] for page in kept]
    rows = [(k, o) for k, o in zip(keys, out, strict=True) if o]
    return pa.table({"key": pa.array([k for k, _ in rows], pa.int64()), "runs": pa.array([o for _, o in rows], pa.list_(pa.string()))})


def extract_text(df: DataFrame, html_col: str, host: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """The main text of every page.

    ``host`` is an expression over ``df``. Returns ``row`` (the input row, or its columns ``keep``) and ``text``: blocks
    in page order, joined by an empty line; empty for null or empty pages. Character
    references are decoded and white space inside a block becomes one space. Pages with a
    main element consist of its blocks, others of their unique runs.
    """
    block = "struct<text: string, other: boolean>"

    @F.arrow_udf(f"struct<main: array<string>, outside: array<{block}>>")
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [page_blocks(p.as_py()) for p in batch]
            outside = pa.array([[{"text": t, "other": o} for t, o in x] for _, x in found], pa.list_(pa.struct([("text", pa.string()), ("other", pa.bool_())])))
            yield pa.StructArray.from_arrays([pa.array([m for m, _ in found], pa.list_(pa.string())), outside], ["main", "outside"])

    pages = packed(df, html_col, keep, host=F.coalesce(host, F.lit("")), key=F.monotonically_increasing_id())
    pages = pages.select("row", "host", "key", blocks.asNondeterministic()("text").alias("b"))
    pages = stored(pages.select("row", "host", "key", "b.*"), "page-blocks")
    sizes = pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups"))
    dealt = pages.select("host", "key", "outside").join(sizes, "host").withColumn("group", F.pmod(F.xxhash64("key"), "groups"))
    in_groups = dealt.where("groups > 1").groupBy("host", "group").applyInArrow(_group_runs, "host string, group long, run long")
    shared = in_groups.groupBy("host", "run").agg(F.collect_list("group").alias("held_by")).where(F.size("held_by") > 1)
    shared = shared.select("host", F.explode("held_by").alias("group"), "run")
    runs = dealt.groupBy("host", "group").cogroup(shared.groupBy("host", "group")).applyInArrow(_unique_runs, "key long, runs array<string>")
    # Runs outside count only where the page has no main element; only such pages are shuffled for them.
    has_main = F.size("main") > 0
    others = pages.where(~has_main).select("row", "key").join(runs, "key", "left")
    others = others.select("row", F.array_join(F.coalesce("runs", F.array()), "\n\n").alias("text"))
    return pages.where(has_main).select("row", F.array_join("main", "\n\n").alias("text")).unionAll(others)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_corpus_table(spark, base_dir, "pages").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    found = extract_text(pages, "html", host, keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
