"""Prefix tries, periodic runs and nearest neighbours against brute force over small made-up rows."""

import hashlib

import numpy as np
import pytest

from bandwise.llm import nearest_vectors, periodic_runs, prefix_trie


def _brute_nodes(turns, named):
    """Every node of the trie as the query returns it, from a plain dictionary of prefixes."""
    whole = {c: [] for c in named}
    for c, turn, role, text, _ in turns:
        if c is not None:
            whole.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(ts)] for c, ts in whole.items()}
    members = {}
    for c, ts in whole.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_trie(spark):
    rng = np.random.default_rng(3)
    # Made-up turns: shared starts, conversations of up to 40 turns, nulls, ties and repeated rows.
    turns = [(int(c), i, "user", "ab"[int(rng.integers(0, 2)) if i > c % 19 else 0] * (i % 3), 0) for c in range(40) for i in range(int(rng.choice([1, 3, 8, 9, 16, 17, 40])))]
    turns += [(50, None, None, None, 0), (50, 1, "é", "日本", 0), (50, 1, "a", "b", 0), (51, 1, None, "", 0), (51, 1, None, "", 0), (None, 1, "user", "x", 0)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, node int")
    more = spark.createDataFrame([(7,), (60,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.conversation_nodes(df, more).collect()]
    assert sorted(got, key=str) == sorted(_brute_nodes(turns, [7, 60]), key=str)
    assert prefix_trie.conversation_nodes(df.limit(0)).count() == 0
    only = prefix_trie.conversation_nodes(df.limit(0), more).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 2, 0, 1, 0)]


def _brute_runs(words):
    out = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(12, 2 * q):
                    out.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, q, e - s) for (s, e), q in out.items())


@pytest.mark.parametrize("tile", [48, 2048])
def test_periodic_runs(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "SHORTEST_TILE", tile)
    rng = np.random.default_rng(tile)
    texts = []
    for _ in range(60):
        words = [str(w) for w in rng.integers(0, rng.integers(1, 40), rng.integers(0, 500))]
        for _ in range(3 if words else 0):
            a, stop = sorted(rng.integers(0, len(words), 2).tolist())
            period = int(rng.integers(1, max(2, (stop - a) // 2)))
            words[a:stop] = [words[a + i % period] for i in range(stop - a)]
        texts.append("\n".join(words))
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " \t", "one", "a " * 11, "a\x0b" * 12, "é b " * 3000])]
    rows += [rows[0], (None, texts[1], "x"), (1, texts[2], "x")]
    df = spark.createDataFrame(rows, "id int, text string, runs string")
    found = periodic_runs.find_runs(df, "id", "text").collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r["row"]["text"] or "").encode().split()
        runs = _brute_runs(words)
        gone = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert [(x["start"], x["period"], x["length"]) for x in r["runs"]] == runs
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(df.limit(0), "id", "text").count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 9))
    points = [(i, (centres[i % 20] + 0.2 * rng.normal(size=9)).tolist()) for i in range(1500)]
    points += [(i, points[0][1]) for i in range(1500, 1900)]  # one very common vector
    odd = [(None, points[1][1]), (2000, None), (2010, [0.0] * 9), (2020, [1.0] * 8 + [None]), (2030, [float("nan")] * 9), (2040, [1.0]), points[3]]
    df = spark.createDataFrame([(i, v, 1) for i, v in points + odd], "id long, v array<double>, rank int")
    found = nearest_vectors.nearest_vectors(df, df.id % 10 == 0, "id", "v").collect()
    ids, vectors = np.array([i for i, _ in points]), np.array([v for _, v in points])
    got, hits = {}, 0
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["score"], r["id"]))
    assert set(got) == set(range(0, 1900, 10))
    for query, near in got.items():
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        want = sorted((d, i) for d, i in zip(apart.tolist(), ids.tolist(), strict=True) if i != query)[:10]
        assert near == sorted(near) and len(near) == 10
        assert all(abs(apart[i] - score) < 1e-12 for score, i in near)
        hits += len({i for _, i in near} & {i for _, i in want})
        if query >= 1500:
            assert [i for _, i in near] == [i for _, i in want]
    assert hits >= 0.9 * 10 * len(got)


def test_nearest_of_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], "id long, v array<float>")
    found = nearest_vectors.nearest_vectors(df, df.id < 3, "id", "v").collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in found) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3)]
    assert nearest_vectors.nearest_vectors(df.where("id = 1"), df.id < 3, "id", "v").count() == 0
    assert nearest_vectors.nearest_vectors(df.limit(0), df.id < 3, "id", "v").count() == 0
