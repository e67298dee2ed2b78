"""Cleaning and tokenizing a corpus, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last return
the columns of ``documents``. NULL texts are rejected by the first stage; repeated
rows are near-duplicates of each other, so one of them stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm import bpe, contamination, language, passages, simhash
from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: NULL texts and those without a letter."""
    prototypes = language.learn_prototypes(docs)
    if not prototypes:  # without labels no text can be identified, but clean ones stay
        return docs.where(language.has_letters("text"))
    return docs.where(language.identify(prototypes, "text")["lang"] != language.UNKNOWN)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier; drop documents of which nothing is left."""
    # Other columns travel in a struct, where no name can clash with the operator's own.
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = passages.remove_repeated_passages(
        docs.select("doc_id", "text", F.struct(*others).alias("others")))
    size = F.length("passages.kept").cast(docs.schema["n_chars"].dataType)
    new = {"doc_id": F.col("doc_id"), "text": F.col("passages.kept"), "n_chars": size}
    return (cut.where("passages.n_removed = 0 or passages.n_removed < passages.n_words")
            .select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    tokenizer = bpe.load_tokenizer(spark, path)
    return (docs.select("doc_id", "lang", "source", bpe.encode(tokenizer, "text").alias("token_ids"))
            .withColumn("n_tokens", F.expr("length(token_ids) div 4")))


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
