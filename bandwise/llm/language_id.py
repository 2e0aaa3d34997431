"""Language identification that fuses four kinds of evidence by Bayes' rule.

The language of a text follows from how likely its character sequences are in each
language, the language its markup declares, the country suffix of its address and what its
host publishes otherwise. A text whose character sequences are far rarer in every language than
those of unseen text in that language is in none of them. Host priors are counted over all rows and smoothed towards those
of the host's domain, and these towards the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table, stored, text_bytes

LANGUAGES = ("de", "en", "es", "fr")
#: At most so many rows with a declared language train the text model.
TRAINING_ROWS = 4000
#: A text's evidence counts as that of so many independent sequences at most.
EVIDENCE_LENGTH = 60
#: How far a text's mean log-likelihood per sequence may lie below the usual one of its
#: language, and what is added for short texts, divided by their number of sequences.
MAX_DEFICIT, SHORT_DEFICIT = 4.0, 10.0
DECLARED_RELIABILITY = 0.9
SUFFIX_RELIABILITY = 0.8
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "es": "es", "mx": "es", "ar": "es", "fr": "fr"}
#: The priors of at most so many hosts are sent to every task; those of more are joined by a shuffle.
BROADCAST_HOSTS = 200_000
#: Pseudo-rows that a host's counts are smoothed with, taken from the next level up.
SMOOTHING_ROWS = 10.0

_BUCKETS = 1 << 16
_SPREAD = np.random.default_rng(5).integers(0, _BUCKETS, (3, 256), dtype=np.uint16)
_SPREAD[:, 65:91] = _SPREAD[:, 97:123]  # A-Z count as a-z

_BYTES = np.arange(256)
_LETTERS = (_BYTES > 127) | (_BYTES > 64) & (_BYTES < 91) | (_BYTES > 96) & (_BYTES < 123)
_WORD_BYTES = _LETTERS | (_BYTES < 33)


def sequence_buckets(raw: np.ndarray) -> np.ndarray:
    """A hash bucket for every three bytes in a row."""
    return _SPREAD[0][raw[:-2]] ^ _SPREAD[1][raw[1:-1]] ^ _SPREAD[2][raw[2:]]


def train_text_model(rows: list[tuple[str, str]], languages: Sequence[str]) -> np.ndarray:
    """Log-probabilities of buckets, one column per language, from pairs of language and text."""
    counts = np.full((_BUCKETS, len(languages)), 0.1)
    for language, text in rows:
        if len(raw := np.frombuffer(text.encode(), np.uint8)) > 2:
            counts[:, languages.index(language)] += np.bincount(sequence_buckets(raw), minlength=_BUCKETS)
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def word_sequences(raw: np.ndarray) -> np.ndarray:
    """Marks, as 0 and 1, which three bytes in a row are letters, or a letter between blanks and letters."""
    words = _WORD_BYTES[raw]
    return (words[:-2] & _LETTERS[raw[1:-1]] & words[2:]).astype(np.float32)


def usual_likelihoods(rows: list[tuple[str, str]], languages: Sequence[str]) -> np.ndarray:
    """The median over texts of the mean log-likelihood per word sequence in their own language.

    It is taken on every fifth text with a model of the others. A language without such texts
    gets the lowest value of the rest, or minus infinity if there are none.
    """
    model = train_text_model([x for i, x in enumerate(rows) if i % 5], languages)
    means: dict[str, list[float]] = {x: [] for x in languages}
    for language, text in rows[::5]:
        raw = np.frombuffer(text.encode(), np.uint8)
        if len(raw) > 2 and (words := word_sequences(raw)).any():
            means[language].append(float(words @ model[sequence_buckets(raw), languages.index(language)] / words.sum()))
    lowest = min((float(np.median(x)) for x in means.values() if x), default=-np.inf)
    return np.array([np.median(means[x]) if means[x] else lowest for x in languages])


def text_likelihoods(texts: pa.Array, model: np.ndarray, usual: np.ndarray) -> list[list[float] | None]:
    """Tempered log-likelihood of each whole text per language; None for texts in none of them.

    These are texts under three bytes, those without words, and those much less likely in
    each language than is ``usual`` there.
    """
    raw, at = text_bytes(texts)
    out: list[list[float] | None] = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a < 3:
            out.append(None)
            continue
        total, in_words, n_words = np.zeros(model.shape[1]), np.zeros(model.shape[1]), 0
        for s in range(a, b - 2, 1 << 20):
            part = raw[s : min(b, s + (1 << 20) + 2)]
            found, words = model[sequence_buckets(part)], word_sequences(part)
            total += found.sum(axis=0, dtype=np.float64)
            in_words += words @ found
            n_words += np.count_nonzero(words)
        if not n_words or (in_words / n_words < usual - MAX_DEFICIT - SHORT_DEFICIT / n_words).all():
            out.append(None)
            continue
        total *= min(b - a - 2, EVIDENCE_LENGTH) / (b - a - 2)
        out.append((total - total.max()).tolist())
    return out


def markup_language(html: Column) -> Column:
    """The language that a page's html element declares, or null."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1))
    return F.when(found != "", found)


def _told(value: Column, language: str, reliability: float, languages: Sequence[str]) -> Column:
    """Log-probability of a statement if ``language`` is right; 0 without a known statement."""
    right, wrong = math.log(reliability), math.log((1 - reliability) / (len(languages) - 1))
    return F.when(~F.coalesce(value.isin(*languages), F.lit(False)), 0.0).when(value == language, right).otherwise(wrong)


def identify_languages(
    df: DataFrame,
    text_col: str,
    declared: Column,
    host: Column,
    languages: Sequence[str] = LANGUAGES,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Name each row's language.

    ``declared`` and ``host`` are expressions over ``df``; either may be null. Returns
    ``row`` (the input row, or its columns ``keep``), ``language``, its posterior ``probability`` and ``accepted``.
    Texts under three bytes, null ones included, texts without words and texts in none of the
    ``languages`` have no language and aren't accepted. The
    text model learns from at most TRAINING_ROWS rows with a declared language, spread evenly.
    """
    languages = list(languages)
    rows = packed(df, text_col, keep, declared=F.lower(declared), host=F.lower(F.coalesce(host, F.lit(""))))
    labelled = rows.where(F.col("declared").isin(*languages) & (F.length("text") > 2))
    share = int(min(1.0, 0.9 * TRAINING_ROWS / max(1, df.count())) * (1 << 30))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share).select("declared", "text").limit(TRAINING_ROWS)
    known = [tuple(r) for r in sample.toLocalIterator()]
    model = df.sparkSession.sparkContext.broadcast((train_text_model(known, languages), usual_likelihoods(known, languages)))

    @F.arrow_udf("array<double>")
    def likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(text_likelihoods(batch, *model.value), pa.list_(pa.float64()))

    seen = stored(rows.select("row", "declared", "host", likelihoods.asNondeterministic()("text").alias("likelihoods")), "languages")

    # Counts of the likeliest language by text, for hosts, their domains and the corpus.
    best = F.array_position("likelihoods", F.lit(0.0)).cast("int")
    domain = F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1)
    counts = [F.count_if(best == i + 1).cast("double") for i in range(len(languages))]
    by_host = seen.groupBy("host").agg(F.array(*counts).alias("host_counts")).withColumn("domain", F.when(domain == "", F.col("host")).otherwise(domain))
    total = seen.agg(F.array(*counts)).first()[0]
    overall = F.array(*[F.lit((n + 1) / (sum(total) + len(total))) for n in total])

    def smoothed(own: Column, above: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + SMOOTHING_ROWS
        return F.zip_with(own, above, lambda n, p: (n + SMOOTHING_ROWS * p) / size)

    sums = F.array(*[F.sum(F.col("host_counts")[i]) for i in range(len(languages))])
    by_domain = by_host.groupBy("domain").agg(sums.alias("domain_counts"))
    priors = by_host.join(by_domain, "domain").select("host", smoothed(F.col("host_counts"), smoothed(F.col("domain_counts"), overall)).alias("prior"))
    if by_host.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        priors = F.broadcast(priors)

    suffix_map = F.create_map(*[F.lit(x) for kv in SUFFIX_LANGUAGES.items() for x in kv])
    suffix = suffix_map[F.regexp_extract("host", r"\.([a-z]+)$", 1)]
    logs = [
        F.col("likelihoods")[i]
        + F.log(F.col("prior")[i])
        + _told(F.col("declared"), language, DECLARED_RELIABILITY, languages)
        + _told(suffix, language, SUFFIX_RELIABILITY, languages)
        for i, language in enumerate(languages)
    ]
    judged = seen.join(priors, "host", "left").select("row", F.array(*logs).alias("logs"))
    top = F.array_max("logs")
    mass = reduce(Column.__add__, [F.exp(F.col("logs")[i] - top) for i in range(len(languages))])
    names = F.array(*[F.lit(x) for x in languages])
    judged = judged.select("row", F.when(top.isNotNull(), names[F.array_position("logs", top).cast("int") - 1]).alias("language"), (1 / mass).alias("probability"))
    return judged.withColumn("accepted", F.coalesce(F.col("probability") >= min_probability, F.lit(False)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, its probability and whether the document is accepted."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(docs, "text", docs.lang, docs.source, keep=["doc_id"]).select("row.doc_id", "language", "probability", "accepted")
