"""Queries over whole tables against brute force, on small tables that the tests write.

All texts are made up. The tables hold nulls, empty and repeated texts and columns whose names clash with results.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bandwise.llm import bpe_chunks, decontaminate, exact_dedup, html_text, language_id, repeated_text, simhash, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, ids string, fingerprint string"


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = text(60), text(3000)
    out = [None, "", " \n ", "a", text(30), text(90) + shared + text(9), shared + text(50), "x" * 450, "ab" * 130 + "c", long, long.upper(), "É" + long, "é" + long]
    out += [text(40) for _ in range(30)]
    return dict(enumerate([*out, out[4], out[4].upper(), out[9].replace(" ", "\t", 1), long[:-1]], 3))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "s", 0, "r", "k", "i", "f") for i, t in texts.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_repeats(spark, folder, texts):
    seen, want = {}, {}
    for i, t in texts.items():
        raw = (t or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            if seen.setdefault(raw[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = True
        rest = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        want[i] = (len(raw), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), _digest(rest))
    assert {r[0]: tuple(r)[1:] for r in repeated_text.document_repeats(spark, folder).collect()} == want


def test_exact_copies(spark, folder, texts):
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in lower.items():
        groups[t].append(i)
    want = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), _digest(t.encode())) for i, t in lower.items()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.document_copies(spark, folder).collect()} == want


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    want = {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_copies(spark, folder).collect()} == want


def _tokens(text: str | None) -> tuple[list[int], str]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe_chunks.TOKENIZER_FILE))
    library.no_truncation()
    library.no_padding()
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_tokens(spark, folder, texts):
    coded = {i: _tokens(t) for i, t in texts.items()}
    want = {i: (len(ids), _digest(np.array(ids, "<u4").tobytes()), _digest(back.encode())) for i, (ids, back) in coded.items()}
    assert {r[0]: tuple(r)[1:] for r in bpe_chunks.document_tokens(spark, folder).collect()} == want


def test_pages(spark, tmp_path):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = ["https://A.Example.org/es/x?y", "http://example.org/en/12", "http://example.org/en/2", "http://badexample.org/es/", "x://b.com/de/#f", "http://com/fr/", "http://com/de", "http://c.net/fr/", "nothing", "", None]
    pages = [(i, u, f"<nav>m</nav><article><p>p{i} &amp;\n é<p class=ad>buy</article>" if i else None) for i, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"host": F.lit(1), "score": F.lit("s")}).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    for i, u in enumerate(urls):
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", u.split("://", 1)[1]).groups() if u and "://" in u else ("", "")
        host = host.lower()
        fit = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        rule = max(fit, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, rules.get(rule, "allow"))
    texts = {r.page_id: (r.url, r.text, r.n_chars) for r in html_text.page_texts(spark, str(tmp_path)).collect()}
    assert texts == {i: (u, f"p{i} & é" if i else "", len(f"p{i} & é") if i else 0) for i, u in enumerate(urls)}


def test_toxicity_columns(spark, sf0001):
    got = toxicity.document_toxicity(spark, sf0001).collect()
    assert len(got) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_empty_tables(spark, empty):
    for query in (
        repeated_text.document_repeats, exact_dedup.document_copies, simhash.document_near_copies, bpe_chunks.document_tokens, decontaminate.benchmark_leaks,
        url_filter.page_verdicts, html_text.page_texts, language_id.document_languages, toxicity.document_toxicity, corpus_pipeline.run,
    ):
        assert query(spark, empty).collect() == []


def test_pipeline(spark, sf0001, tmp_path):
    """Of each text one copy is left, without benchmark items; clean rows keep their columns and get their tokens."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs.withColumns({"token_ids": F.lit("own"), "row": F.lit("own")}).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "row", "token_ids", "n_tokens"]
    left, before = out.collect(), {r.doc_id: r.text for r in docs.collect()}
    assert len({r.text.lower() for r in left}) == len(left) > len({(t or "").lower() for t in before.values()}) / 2
    held = [r.text for r in items.collect() if r.text]
    for r in left:
        assert r.text == before[r.doc_id] and r.row == "own" and not any(h in r.text for h in held)
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == _tokens(r.text)[0]
