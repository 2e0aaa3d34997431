"""Toxicity scores from a small bidirectional recurrent network, trained and run in numpy.

A word enters the network as its own embedding and the mean embedding of its character
trigrams. Gated recurrent units read windows of words in both directions, attention pools
their states, and a logistic unit scores the window. Windows overlap by half, so every
passage stands whole in one. Only whole documents are labelled; so each training pass takes
a document's most toxic window so far. The document's score follows from all its windows by a
second logistic unit, fitted on documents that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table

#: At most so many labelled documents of each kind train the model.
TRAINING_DOCUMENTS = 2000
WINDOW, STRIDE = 32, 16
HIDDEN, EMBEDDING = 6, 4
WORD_BUCKETS, TRIGRAM_BUCKETS = 1 << 15, 1 << 13
#: Passes over the training texts, and the least number of steps, which asks more passes of few texts.
PASSES, BATCH, LEAST_STEPS = 8, 64, 400
#: Words whose inputs a task keeps; beyond that it starts anew.
KNOWN_WORDS = 300_000

_SPREAD = np.random.default_rng(11).integers(0, TRIGRAM_BUCKETS, (3, 256))

#: Lower-cases A-Z and turns other ASCII characters than letters and digits into spaces.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class Words(dict):
    """Numbers words as they come; number 0 is padding."""

    def __init__(self) -> None:
        super().__init__({b"": 0})
        self.new: list[bytes] = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def read(self, text: bytes) -> np.ndarray:
        return np.array([self[w] for w in text.translate(_PLAIN).split()], np.int64)

    def buckets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the words since the last call: word buckets, trigram buckets end to end, and where each word's start."""
        words, self.new = self.new, []
        own = np.array([xxhash.xxh32_intdigest(w) % WORD_BUCKETS for w in words], np.int64)
        raw = np.frombuffer(b"".join([b"<%b>" % (w or b" ") for w in words]), np.uint8)
        lengths = np.array([len(w or b" ") for w in words], np.int64)
        starts = np.cumsum(lengths + 2) - lengths - 2
        trigrams = _SPREAD[0][raw[:-2]] ^ _SPREAD[1][raw[1:-1]] ^ _SPREAD[2][raw[2:]]
        inside = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return own, trigrams[inside], np.cumsum(lengths) - lengths


def windows(words: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text, the last one padded; one empty window without words."""
    n = max(1, -(-(len(words) - (WINDOW - STRIDE)) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int64)
    padded[: len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class Network:
    """Bidirectional gated recurrent units with attention pooling over word inputs."""

    def __init__(self, seed: int = 3):
        rng, size = np.random.default_rng(seed), 2 * EMBEDDING
        f = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {"word": f(WORD_BUCKETS, EMBEDDING) * 0.1, "trigram": f(TRIGRAM_BUCKETS, EMBEDDING) * 0.1}
        for d in "ab":  # reading forwards and backwards
            self.p |= {f"in_{d}": f(size, 3 * HIDDEN), f"bias_{d}": f(3 * HIDDEN) * 0, f"gates_{d}": f(HIDDEN, 2 * HIDDEN), f"state_{d}": f(HIDDEN, HIDDEN)}
        self.p |= {"attention": f(2 * HIDDEN), "out": f(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}

    def inputs(self, own: np.ndarray, trigrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Input vectors of words given by their buckets."""
        count = np.diff(np.append(starts, len(trigrams)))[:, None]
        return np.hstack([self.p["word"][own], np.add.reduceat(self.p["trigram"][trigrams], starts) / count]).astype(np.float32)

    def projected(self, x: np.ndarray) -> np.ndarray:
        """What each word adds to the gates in both directions."""
        return np.hstack([x @ self.p[f"in_{d}"] + self.p[f"bias_{d}"] for d in "ab"])

    def _read(self, x: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States of one direction; ``x`` is (step, window, gate)."""
        gates, state = self.p[f"gates_{d}"], self.p[f"state_{d}"]
        h, out = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            zr = 0.5 + 0.5 * np.tanh(0.5 * (x[t, :, : 2 * HIDDEN] + h @ gates))
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[t, :, 2 * HIDDEN :] + (r * h) @ state)
            if trace is not None:
                trace.append((z, r, n, h))
            h = n + z * (h - n)
            out[t] = h
        return out

    def logits(self, x: np.ndarray, padding: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores of windows; ``x`` is (step, window, gates of both directions), ``padding`` (step, window)."""
        half, traces = 3 * HIDDEN, ([], []) if keep is not None else (None, None)
        h = np.concatenate([self._read(x[..., :half], "a", traces[0]), self._read(x[::-1, :, half:], "b", traces[1])[::-1]], axis=2)
        a = h @ self.p["attention"] - 1e4 * padding
        a = np.exp(a - a.max(axis=0))
        a /= a.sum(axis=0)
        pooled = (a[..., None] * h).sum(axis=0)
        if keep is not None:
            keep |= {"h": h, "a": a, "pooled": pooled, "traces": traces}
        return pooled @ self.p["out"] + self.p["out_bias"]

    def gradients(self, x: np.ndarray, padding: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss, of the parameters after the inputs and of ``x``."""
        k: dict = {}
        error = (1 / (1 + np.exp(-self.logits(x, padding, k))) - y) / len(y)
        h, a, pooled = k["h"], k["a"], k["pooled"]
        g = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_a = a * ((h * d_pooled).sum(axis=2) - (pooled * d_pooled).sum(axis=1))
        g["attention"] = np.einsum("tb,tbh->h", d_a, h)
        d_h = a[..., None] * d_pooled + d_a[..., None] * self.p["attention"]
        d_x = np.empty_like(x)
        for i, d in enumerate("ab"):
            own = d_h[..., HIDDEN * i : HIDDEN * (i + 1)][:: -1 if i else 1]
            back = self._unread(own, d, k["traces"][i], g)
            d_x[..., 3 * HIDDEN * i : 3 * HIDDEN * (i + 1)] = back[:: -1 if i else 1]
        return g, d_x

    def _unread(self, d_out: np.ndarray, d: str, trace: list, g: dict[str, np.ndarray]) -> np.ndarray:
        gates, state = self.p[f"gates_{d}"], self.p[f"state_{d}"]
        g[f"gates_{d}"], g[f"state_{d}"] = np.zeros_like(gates), np.zeros_like(state)
        later, d_x = 0.0, np.empty((*d_out.shape[:2], 3 * HIDDEN), np.float32)
        for t in range(len(trace) - 1, -1, -1):
            z, r, n, h = trace[t]
            d_h = d_out[t] + later
            d_n = d_h * (1 - z) * (1 - n * n)
            d_rh = d_n @ state.T
            d_zr = np.hstack([d_h * (h - n) * z * (1 - z), d_rh * h * r * (1 - r)])
            later = d_h * z + d_rh * r + d_zr @ gates.T
            d_x[t] = np.hstack([d_zr, d_n])
            g[f"gates_{d}"] += h.T @ d_zr
            g[f"state_{d}"] += (r * h).T @ d_n
        return d_x


class ToxicityModel:
    """The network and the unit that turns a document's window scores into a probability."""

    def __init__(self) -> None:
        self.network, self.weights, self.base = Network(), np.zeros(4), 0.0

    def fit(self, texts: Sequence[bytes], toxic: Sequence[int], share: float) -> ToxicityModel:
        """Train on labelled texts; ``share`` is that of toxic ones among all, not just here."""
        y = np.asarray(toxic)
        self.base = share
        if not 0 < y.sum() < len(y):
            return self
        words = Words()
        docs = [words.read(t) for t in texts]
        own, trigrams, starts = words.buckets()
        fitted = np.arange(len(y)) % 4 != 3
        if not 0 < y[~fitted].sum() < (~fitted).sum() or not 0 < y[fitted].sum() < fitted.sum():
            fitted[:] = True
        self._start_embeddings([d for d, f in zip(docs, fitted, strict=True) if f], y[fitted], own, trigrams, starts)
        cut = [windows(d) for d in docs]
        self._train([c for c, f in zip(cut, fitted, strict=True) if f], y[fitted], own, trigrams, starts)
        project = self.network.projected(self.network.inputs(own, trigrams, starts))
        held = np.flatnonzero(~fitted) if not fitted.all() else np.arange(len(y))
        x = self._features(self._scores([cut[i] for i in held], project))
        self.weights = _logistic(x, y[held])
        self.weights[-1] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
        return self

    def _start_embeddings(self, docs, y, own, trigrams, starts) -> None:
        """The first number of each embedding starts as how much likelier it is in toxic texts.

        Words of one or two texts would be learned by heart; they enter by their trigrams alone.
        """
        ends = np.append(starts[1:], len(trigrams))
        found = {"word": np.zeros((2, WORD_BUCKETS)), "trigram": np.zeros((2, TRIGRAM_BUCKETS))}
        for d, label in zip(docs, y, strict=True):
            d = np.unique(d)
            found["word"][label, np.unique(own[d])] += 1
            if len(d):
                found["trigram"][label, np.unique(np.concatenate([trigrams[starts[w] : ends[w]] for w in d]))] += 1
        size = np.array([(y == 0).sum(), (y == 1).sum()])[:, None] + 4
        for name, n in found.items():
            clean, toxic = np.log((n + 2) / size)
            self.network.p[name][:, 0] = toxic - clean
            self.network.p[name][n.sum(axis=0) < 3] = 0
        self.common = (found["word"].sum(axis=0) > 2)[:, None]

    def _train(self, cut, y, own, trigrams, starts) -> None:
        net, rng = self.network, np.random.default_rng(7)
        ends = np.append(starts[1:], len(trigrams))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
        step = 0
        for _ in range(max(PASSES, LEAST_STEPS * BATCH // len(y))):
            scores = self._scores(cut, net.projected(net.inputs(own, trigrams, starts)))
            top = np.array([c[np.argmax(s)] for c, s in zip(cut, scores, strict=True)])
            order = rng.permutation(len(y))
            for at in range(0, len(order), BATCH):
                batch = order[at : at + BATCH]
                ids, place = np.unique(top[batch].T, return_inverse=True)
                place = place.reshape(WINDOW, -1)
                sizes = ends[ids] - starts[ids]
                tri = np.concatenate([trigrams[starts[i] : ends[i]] for i in ids])
                x = net.inputs(own[ids], tri, np.cumsum(sizes) - sizes)
                g, d_gates = net.gradients(net.projected(x)[place], place == 0 if ids[0] == 0 else np.zeros(place.shape, bool), y[batch].astype(np.float32))
                d_words = np.zeros((len(ids), d_gates.shape[2]), np.float32)
                np.add.at(d_words, place, d_gates)
                d_x = np.zeros_like(x)
                for i, d in enumerate("ab"):
                    part = d_words[:, 3 * HIDDEN * i : 3 * HIDDEN * (i + 1)]
                    g[f"in_{d}"], g[f"bias_{d}"] = x.T @ part, part.sum(axis=0)
                    d_x += part @ net.p[f"in_{d}"].T
                g["word"], g["trigram"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["trigram"])
                np.add.at(g["word"], own[ids], d_x[:, :EMBEDDING])
                np.add.at(g["trigram"], tri, np.repeat(d_x[:, EMBEDDING:] / sizes[:, None], sizes, axis=0))
                g["word"] *= self.common
                step += 1
                for name, value in g.items():
                    m, v = moments[name]
                    m += 0.1 * (value - m)
                    v += 0.01 * (value * value - v)
                    net.p[name] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _scores(self, cut: list[np.ndarray], project: np.ndarray) -> list[np.ndarray]:
        """Window scores of each text."""
        if not cut:
            return []
        rows = np.concatenate(cut)
        out = np.concatenate([self.network.logits(project[part := rows[a : a + 4096].T], part == 0) for a in range(0, len(rows), 4096)])
        return np.split(out, np.cumsum([len(c) for c in cut])[:-1])

    @staticmethod
    def _features(scores: list[np.ndarray]) -> np.ndarray:
        """Per text: its highest window score, the share of toxic windows, its log length, and 1."""
        return np.array([[s.max(), (s > 0).mean(), np.log(len(s)), 1.0] for s in scores])

    def score(self, texts: Iterator[bytes], words: Words, project: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of texts, and the table of word inputs with the new words added."""
        cut = [windows(words.read(t)) for t in texts]
        if words.new:
            project = np.concatenate([project, self.network.projected(self.network.inputs(*words.buckets()))])
        if not self.weights.any():
            return np.full(len(cut), self.base), project
        return 1 / (1 + np.exp(-np.clip(self._features(self._scores(cut, project)) @ self.weights, -30, 30))), project


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    w, penalty = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def score_toxicity(df: DataFrame, text_col: str, labelled: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Score every whole text of ``df`` with a model trained on ``labelled``.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) and should be of bounded size, as it
    is trained on in one process. Returns ``row`` (the input row, or its columns ``keep``) and ``score`` from 0 to 1. Null
    texts count as empty and are scored like any other. If the labels lack one kind, all
    scores are the share of toxic rows.
    """
    rows = [(r["text"].encode(), r["toxic"], r["share"]) for r in labelled.toLocalIterator()]
    model = ToxicityModel().fit([r[0] for r in rows], [r[1] for r in rows], rows[0][2] if rows else 0.0)
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, words, project = sent.value, Words(), np.zeros((0, 6 * HIDDEN), np.float32)
        for batch in batches:
            out = []
            for at in range(0, len(batch), 128):
                if len(words) > KNOWN_WORDS:
                    words, project = Words(), project[:0]
                part, project = model.score((t.as_buffer().to_pybytes() for t in batch.slice(at, 128)), words, project)
                out.append(part)
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return packed(df, text_col, keep).select("row", scores.asNondeterministic()("text").alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to TRAINING_DOCUMENTS documents of each label, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``. ``share`` is the
    share of toxic ones among all labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS) for kind in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    found = docs.join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic", F.lit(float(share)).alias("share"), order.alias("order"))
    return found.orderBy("order", "text").drop("order")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; a third of all ids is held out of training to measure accuracy."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus_table(spark, base_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, "text", labelled_sample(docs, labels), keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
