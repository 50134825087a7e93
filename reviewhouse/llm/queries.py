"""The corpus operators applied to whole tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import (
    byte_bpe,
    exact_search,
    language,
    main_text,
    near_duplicates as near,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    vector_codes,
    vector_duplicates,
)
from reviewhouse.llm.common import held_out, read_table
from reviewhouse.llm.vectors import usable_vectors


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.report(docs, personal_data.fit(docs))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and back."""
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    trees = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score_documents(docs, trees)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), allow_zero=False)
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors with the largest inner product for every twentieth vector."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    return exact_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return repeats.report_repeats(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near.group_near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "group_id")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as sixteen bytes, with what that loses."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that every vector belongs to."""
    return vector_duplicates.group_near_vectors(read_table(spark, tables_dir, "embeddings"))
