"""URL filtering: host and path rules first, then a character language model of good and bad URLs.

Two variable-order Markov models, one of accepted and one of rejected URLs, give each
character the probability it has after the longest context they have seen. A URL is blocked
when the mean difference of the two log-likelihoods passes a calibrated threshold. The
models learn from all URLs: those whose host holds one of a few telling terms count as
rejected, the rest as accepted, so that variants without the terms are found too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import read_corpus_table

#: Parts of host names that mark a URL as a bad example for training.
REJECT_TERMS = ("adult", "bets", "casino", "porn", "spam", "xxx")
#: Longest sequence counted. Over 40 folded characters there are at most 40^4 such sequences.
MAX_ORDER = 4
#: Contexts that a model has seen fewer times say less than shorter ones.
MIN_SEEN = 5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


PAGE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path after the first ``://``; empty for null or without it."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The fitting rule with the longest text, as a struct of ``rule`` and ``verdict``, or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def folded(host: Column, path: Column) -> Column:
    """Host and path over 40 characters: a-z, ``0`` for any digit, ``. - _ / %``, ``~`` for others,
    and ``^`` and ``$`` at the ends."""
    body = F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0"), r"[^a-z0.\-_/%]", "~")
    return F.concat(F.lit("^"), body, F.lit("$"))


def sequence_counts(urls: DataFrame) -> DataFrame:
    """``bad``, ``seq`` and ``n``: how often each sequence of up to MAX_ORDER characters occurs.

    ``urls`` has ``bad`` and ``chars``. Counts are combined before the shuffle.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("chars"))).alias("at")
    ends = urls.groupBy("bad", "chars").count().select("bad", "chars", "count", at)
    tails = F.array(*[F.when(F.col("at") + k <= F.length("chars") + 1, F.expr(f"substring(chars, at, {k})")) for k in range(1, MAX_ORDER + 1)])
    return ends.select("bad", "count", F.explode(tails).alias("seq")).where("seq is not null").groupBy("bad", "seq").agg(F.sum("count").alias("n"))


def log_ratios(counts: list[tuple[bool, str, int]]) -> dict[str, float]:
    """For each sequence: log P(last character | those before) if rejected, less the same if accepted.

    Probabilities are smoothed by mixing each order with the next lower one, weighted by the
    number of different characters seen after the context.
    """
    seen: dict[bool, dict[str, int]] = {True: defaultdict(int), False: defaultdict(int)}
    total = {b: defaultdict(int) for b in seen}
    kinds = {b: defaultdict(int) for b in seen}
    for bad, seq, n in counts:
        seen[bad][seq] = n
        total[bad][seq[:-1]] += n
        kinds[bad][seq[:-1]] += 1

    def probability(bad: bool, seq: str) -> float:
        p = 1 / 40
        for k in range(len(seq) - 1, -1, -1):
            context = seq[k:-1]
            if total[bad][context] < MIN_SEEN:
                break
            p = (seen[bad][seq[k:]] + kinds[bad][context] * p) / (total[bad][context] + kinds[bad][context])
        return p

    return {s: math.log(probability(True, s) / probability(False, s)) for s in set(seen[True]) | set(seen[False])}


def with_scores(df: DataFrame, chars_col: str, ratios: dict[str, float]) -> DataFrame:
    """Adds ``score``: the mean log-likelihood difference per character; 0 for an untrained model."""
    model = df.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.value
        for batch in batches:
            out = []
            for s in batch.to_pylist():
                total = 0.0
                for end in range(2, len(s) + 1):
                    for start in range(max(0, end - MAX_ORDER), end):
                        if (r := table.get(s[start:end])) is not None:
                            total += r
                            break
                out.append(total / max(1, len(s) - 1))
            yield pa.array(out, pa.float64())

    return df.withColumn("score", score.asNondeterministic()(chars_col))


def middle_score(histogram: list[tuple[bool, float, int]]) -> float:
    """The score halfway between the medians of both kinds; ``histogram`` has (bad, score, count).

    Bad URLs without a telling term are among the accepted examples. They hardly move the
    median, whereas a threshold with the fewest errors would let them pass. Infinite if either
    kind is missing: nothing is blocked.
    """
    medians = []
    for kind in (True, False):
        points = sorted((score, n) for bad, score, n in histogram if bad == kind)
        if not points:
            return math.inf
        below = np.cumsum([n for _, n in points])
        medians.append(points[int(np.searchsorted(below, below[-1] / 2))][0])
    return sum(medians) / 2


def filter_urls(df: DataFrame, url_col: str, rules: Sequence[UrlRule] = (), reject_terms: Sequence[str] = REJECT_TERMS) -> DataFrame:
    """Judge every row's URL.

    Returns ``row`` (the input row), ``host``, ``path``, ``rule`` (null if none fits),
    ``score`` and ``verdict`` (``allow`` or ``block``). Null, empty and malformed URLs have
    an empty host and path, fit no rule and are allowed. Without any bad example nothing but
    rules blocks.
    """
    host, path = host_and_path(df[f"`{url_col}`"])
    urls = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("chars", folded(F.col("host"), F.col("path")))
    bad = F.col("host").rlike("|".join(re.escape(t) for t in reject_terms)) if reject_terms else F.lit(False)
    named = urls.where("host <> ''").select(bad.alias("bad"), "chars")
    ratios = log_ratios([tuple(r) for r in sequence_counts(named).collect()])
    shares = with_scores(named, "chars", ratios).groupBy("bad", F.round("score", 2).alias("score")).count()
    threshold = middle_score([tuple(r) for r in shares.collect()])
    judged = with_scores(urls, "chars", ratios).withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("host") != "") & (F.col("score") > threshold)
    verdict = F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.select("row", "host", "path", "fit.rule", "score", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rules for a few hosts and paths and by the model."""
    pages = read_corpus_table(spark, base_dir, "pages").select("page_id", "url")
    return filter_urls(pages, "url", PAGE_RULES).select("row.page_id", "host", "path", "rule", "verdict", "score")
