"""From raw documents to token ids: the stages of a training corpus.

Each stage reads what its predecessor stored and returns the table for the
next one; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.llm import byte_bpe, language_id, mixing, simhash_dedup, toxicity
from medmatch.llm.corpus import read_table, small_batches
from medmatch.session import cut_lineage


def _columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, which have no language.

    A text in a language that no label teaches is named after the nearest one and stays.
    """
    small_batches(spark)
    profiles = language_id.language_profiles(docs)
    return _columns(language_id.identify(docs, profiles).where(F.col("lang_pred") != language_id.UNKNOWN), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from ``labels`` calls toxic."""
    small_batches(spark)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return _columns(toxicity.score_toxicity(docs, lexicon).where("predicted = 0"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return simhash_dedup.first_of_each_group(docs)


def to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document comes once for each pass that takes words of it."""
    return mixing.mix_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and a digest of the bytes that they decode to."""
    tokenizer = byte_bpe.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources to target weights", to_weights),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; every stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
