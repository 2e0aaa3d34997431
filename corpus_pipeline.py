"""Cleans a corpus of documents for training and encodes what is left.

Stages, in order: documents without a recognised language go; of exact copies one stays; of
near-duplicates one stays; documents that hold a benchmark item go; the rest is tokenised.
Each stage's result is written as Parquet and read again, so a failure costs one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.bpe_chunks import TOKENIZER_FILE, encode_texts
from bandwise.llm.common import read_corpus_table, stored
from bandwise.llm.decontaminate import drop_leaks
from bandwise.llm.exact_dedup import drop_exact_copies
from bandwise.llm.language_id import identify_languages
from bandwise.llm.simhash import drop_near_copies


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identify_languages(docs, "text", docs.lang, docs.source).where("accepted").select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``, in place of columns so named."""
    coded = encode_texts(docs.drop("token_ids", "n_tokens"), "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return coded.select("row.*", F.col("ids").alias("token_ids"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", remove_exact_copies),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
