"""Byte-pair encoding with reuse of content-defined chunks.

Long corpora repeat themselves. A rolling hash over the bytes before each word cuts a text
into chunks, so shared passages give the same chunks wherever they stand. Each task encodes
a chunk once and keeps its ids in a bounded cache. Where two chunks meet, the words around
the join are encoded together; if that differs from what the chunks say, both are encoded
again as one, until it agrees. A new chunk is put together from its words where the tokenizer
never joins words across a space, so each word is encoded once, too.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.common import packed, read_corpus_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Mean number of words in a chunk (a power of two).
CHUNK_WORDS = 64
#: A task's cache starts anew beyond so many bytes of texts and ids.
CACHE_BYTES = 64 << 20

_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(0xD6E8FEB86659FD93)

#: Before each space that a visible ASCII character follows.
_WORD_CUT = re.compile(rb"(?= [!-~])")


def cut_points(raw: np.ndarray) -> np.ndarray:
    """Offsets of the spaces that start a new chunk: a hash of the four bytes before decides.

    Only a space before a visible ASCII character can be a cut, so no character is split.
    """
    spaces = np.flatnonzero(raw[4:-1] == 32) + 4
    after = raw[spaces + 1]
    spaces = spaces[(after > 32) & (after < 127)]
    h = np.zeros(len(spaces), np.uint64)
    for back in range(4, 0, -1):
        h = (h << np.uint64(1)) + _GEAR[raw[spaces - back]]
    return spaces[(h >> np.uint64(40)) % np.uint64(CHUNK_WORDS) == 0]


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes that each token of a byte-level vocabulary stands for.

    Such a vocabulary writes visible Latin-1 characters as themselves, and all other bytes, in order, as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    table = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return table


def encodes_by_word(tokenizer) -> bool:
    """Whether the tokenizer splits texts before each space that a visible character follows."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    plain = not any(t.lstrip or t.rstrip or " " in t.content for t in tokenizer.get_added_tokens_decoder().values())
    return isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and tokenizer.normalizer is None and plain


class Coded(NamedTuple):
    ids: bytes
    decoded: bytes


class ChunkEncoder:
    """Encodes and decodes texts with one tokenizer, keeping what it found for chunks it has seen."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = token_bytes(self.tokenizer)
        self.by_word = encodes_by_word(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        """Drop what was found so far."""
        self.words: dict[bytes, bytes] = {}
        #: What words decode to, where that isn't the word itself.
        self.changed: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, Coded] = {}
        self.joins: dict[bytes, bytes] = {}
        self.held = 0

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Words with their ids. Those that begin with a cut are encoded as one text, as they can't join."""
        spaced = [w for w in words if self.by_word and _WORD_CUT.match(w)]
        others = [w for w in words if not (self.by_word and _WORD_CUT.match(w))]
        yield from zip(others, self._encode(others), strict=True)
        for at in range(0, len(spaced), 4096):
            part = spaced[at : at + 4096]
            (ids,) = self._encode([b"".join(part)])
            ends = np.cumsum([len(self.tokens[i]) for i in ids])
            stops = np.searchsorted(ends, np.cumsum([len(w) for w in part])) + 1
            yield from ((w, ids[a:b]) for w, a, b in zip(part, [0, *stops[:-1].tolist()], stops.tolist(), strict=True))

    def _code(self, pieces: list[bytes]) -> list[Coded]:
        cut = [_WORD_CUT.split(p) if self.by_word else [p] for p in pieces]
        new = list({w for words in cut for w in words if w not in self.words})
        for word, ids in self._encode_words(new):
            self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
            self.held += len(word) + 4 * len(ids) + 180
            if (decoded := b"".join([self.tokens[i] for i in ids])) != word:
                self.changed[word] = decoded
        out = []
        for piece, words in zip(pieces, cut, strict=True):
            # A text that comes back as it was shares the memory of its chunk.
            decoded = b"".join([self.changed.get(w, w) for w in words]) if self.changed else piece
            out.append(Coded(b"".join([self.words[w] for w in words]), decoded))
        return out

    @staticmethod
    def _around(left: bytes, right: bytes) -> bytes:
        """The last word of ``left`` and the first of ``right``."""
        end = right.find(b" ", 1)
        return left[max(left.rfind(b" "), 0) :] + (right if end < 0 else right[:end])

    @staticmethod
    def _agree(joined: bytes, left: bytes, right: bytes) -> bool:
        return any(left.endswith(joined[:k]) and right.startswith(joined[k:]) for k in range(4, len(joined), 4))

    def code(self, texts: list[bytes]) -> list[Coded]:
        """Ids of each text as little-endian unsigned 32-bit integers, and what they decode to."""
        if self.held > CACHE_BYTES:
            self.forget()
        cut = []
        for t in texts:
            at = [0, *cut_points(np.frombuffer(t, np.uint8)).tolist(), len(t)] if len(t) > 5 else [0, len(t)]
            cut.append([t[a:b] for a, b in zip(at, at[1:], strict=False)])
        new = list({c for chunks in cut for c in chunks if c not in self.chunks})
        for c, coded in zip(new, self._code(new), strict=True):
            self.chunks[c] = coded
            self.held += len(c) + len(coded.ids) + 250
        new = list({j for chunks in cut for a, b in zip(chunks, chunks[1:], strict=False) if (j := self._around(a, b)) not in self.joins})
        for j, ids in zip(new, self._encode(new), strict=True):
            self.joins[j] = _packed(ids)
            self.held += len(j) + 200
        return [self._joined(chunks) for chunks in cut]

    def _joined(self, chunks: list[bytes]) -> Coded:
        last, out = chunks[0], [self.chunks[chunks[0]]]
        for c in chunks[1:]:
            joined = self.joins.get(around := self._around(last, c)) or _packed(self._encode([around])[0])
            if self._agree(joined, out[-1].ids, self.chunks[c].ids):
                out.append(self.chunks[c])
                last = c
            else:
                last += c
                out[-1] = self._code([last])[0]
        return Coded(b"".join([c.ids for c in out]), b"".join([c.decoded for c in out]))


def _packed(ids: list[int]) -> bytes:
    return np.fromiter(ids, "<u4", len(ids)).tobytes()


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(tokenizer_file)


def encode_texts(df: DataFrame, text_col: str, tokenizer_file: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Encode and decode every whole text of ``df``.

    Returns ``row`` (the input row, or its columns ``keep``), ``ids`` (binary: little-endian unsigned 32-bit integers,
    without added special tokens) and ``decoded``. Null and empty texts give no ids and an
    empty text. ``tokenizer_file`` must be readable on every executor.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_file)
        for part in (batch.slice(start, 256) for batch in batches for start in range(0, len(batch), 256)):
            found = encoder.code([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part])
            ids, decoded = pa.array([c.ids for c in found], pa.binary()), pa.array([c.decoded for c in found], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded.cast(pa.string())], ["ids", "decoded"])
        encoder.forget()  # the Python worker lives on and serves other steps

    out = packed(df, text_col, keep).select("row", encoded.asNondeterministic()("text").alias("out"))
    return out.select("row", "out.ids", "out.decoded")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the decoded text."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    found = encode_texts(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
