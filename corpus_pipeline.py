"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as
Parquet, and works on all of them. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, language, near_duplicates, packing, surrogates
from storelens.llm.corpus import read_corpus, settled

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without any language that fits."""
    found = language.predict(docs, language.learn(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)) \
        .select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of
    those that share its id."""
    gone = settled(near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id"))
    kept = docs.join(gone, "doc_id", "leftanti").select(docs.columns)
    repeated = settled(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():  # else only the repeated rows are shuffled
        return kept
    return kept.join(repeated, "doc_id", "leftanti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "leftsemi").select(docs.columns).dropDuplicates(["doc_id"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a twentieth or more."""
    found = decontamination.find_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated(F.col("hit_spans"), F.col("n_words"))).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark)) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut_pieces(docs, tokenizer))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_class),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
