"""Exact copies, near copies and repeated strings against brute force over small tables."""

import hashlib

import numpy as np
import pytest
import xxhash

from bandwise.llm import repeated_text, simhash
from bandwise.llm.exact_dedup import content_groups, drop_exact_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, keep_id string, row int, fingerprint string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, ties, repeats, nulls and clashing column names."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeé"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(12)]
    near = [t.replace(t.split()[40], "Changed") for t in texts[:6]]
    odd = ["", None, " \n", "É", "é", "a", "A", "ab " * 200, "x" * 500, texts[0] + texts[1], " ".join(texts)]
    out = [(i * 7 % 101, t) for i, t in enumerate(texts + texts[:5] + [texts[2].upper()] + near + odd)]
    return [*out, out[3], (None, texts[3]), (None, "only here")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(docs, rows, keep):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    got = content_groups(docs, "doc_id", "text", keep).collect()
    assert len(got) == len(rows)
    for r in got:
        text = (r["row"]["text"] or "").translate(LOWER)
        ids = [i for i in groups[text] if i is not None]
        want = (min if keep == "smallest" else max)(ids) if ids else None
        assert (r["keep_id"], r["group_size"], r["text_sha256"]) == (want, len(groups[text]), hashlib.sha256(text.encode()).hexdigest())
    assert sum(r["kept"] for r in got) == len(groups)
    assert drop_exact_copies(docs).columns == docs.columns


def test_exact_groups_of_common_and_rare_texts(spark):
    """With more rows than hot texts are possible, both ways of grouping take part."""
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'Same', concat('t', id div 2)) as text")
    got = content_groups(rows, "doc_id", "text").where("kept").count()
    assert got == rows.select("text").distinct().count()


def _fingerprint(text):
    words = (text or "").translate(LOWER).encode().split()
    hashes = [xxhash.xxh64(b" ".join(words[i : i + 4]), 42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, rows):
    prints = np.array([_fingerprint(t) for _, t in rows], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    best = np.array([1 << 60 if i is None else i for i, _ in rows])
    while True:
        now = np.where(linked, best[None], 1 << 60).min(axis=1)
        if (now == best).all():
            break
        best = now
    want = sorted((int(p), int(b)) for p, b in zip(prints.view(np.int64), best, strict=True))
    got = simhash.near_duplicate_groups(docs, "doc_id", "text").collect()
    assert sorted((r["fingerprint"], 1 << 60 if r["component_id"] is None else r["component_id"]) for r in got) == want
    assert simhash.drop_near_copies(docs).count() == len(set(want) and {b if b < 1 << 60 else p for p, b in want})


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 2000, dtype=np.int64).view(np.uint64)
    b = a.copy()
    for k in range(len(a)):
        bits = rng.choice(64, k % 5, replace=False) if k % 2 else 16 * np.arange(4) + rng.integers(0, 16, 4)
        b[k] ^= np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), initial=np.uint64(0))
    looking = set(zip(*(x.tolist() for x in simhash.lookup_keys(a)), strict=True))
    filed = set(zip(*(x.tolist() for x in simhash.filing_keys(b)), strict=True))
    assert {row for row, _ in looking & filed} == set(range(len(a)))


def test_merged_shards_group_equal_strings(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_SUFFIXES", 900)
    rng = np.random.default_rng(0)
    base = [bytes(rng.integers(97, 100, 300).astype(np.uint8)) for _ in range(5)]
    texts = [base[rng.integers(5)][rng.integers(0, 50) :] + base[rng.integers(5)] for _ in range(20)] + [b"ab" * 200, b"a" * 350]
    want, got = {}, {}
    for i, t in enumerate(texts):
        for j in range(len(t) - 99):
            want.setdefault(t[j : j + 100], set()).add((i, j))
    for text, offset, block in zip(*(x.tolist() for x in repeated_text.repeated_starts(texts)), strict=True):
        got.setdefault(block, set()).add((text, offset))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_repeated_strings(docs, rows):
    first = {}
    order = sorted({(1 << 63 if i is None else i, t or "") for i, t in rows})
    for i, t in order:
        raw = t.encode()
        for j in range(len(raw) - 99):
            first.setdefault(raw[j : j + 100], (i, j))
    for r in repeated_text.remove_repeats(docs, "doc_id", "text").collect():
        raw, i = (r["row"]["text"] or "").encode(), r["row"]["doc_id"]
        gone = np.zeros(len(raw) + 1, bool)
        for j in range(len(raw) - 99):
            if first[raw[j : j + 100]] != (1 << 63 if i is None else i, j):
                gone[j : j + 100] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        assert (r["n_bytes"], bytes(r["kept"]), r["n_spans"]) == (len(raw), kept, int((np.diff(np.append(False, gone).astype(int)) == 1).sum()))


def test_near_copies_are_joined_without_a_broadcast(spark, capsys):
    from bandwise.llm.simhash import near_duplicate_groups

    docs = spark.createDataFrame([(i, f"made up text number {i // 2} with a few words") for i in range(20)], "doc_id long, text string")
    groups = near_duplicate_groups(docs, "doc_id", "text")
    groups.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert groups.count() == 20


def test_exact_groups_need_no_python_workers(spark, capsys):
    rows = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 'common', string(id)) AS text")
    groups = content_groups(rows, "id", "text")
    groups.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert groups.where("kept").count() == 1501
