"""Turns the documents table into packed training sequences.

The stages: drop texts that fail the quality rules, keep one document of each group of near copies, cut out passages
that earlier documents hold, repeat and thin the sources to their target weights, and pack the texts' tokens into
sequences. Each stage is a function of (spark, docs, sf_dir); its result is written as Parquet below
``spark.checkpoint.dir`` and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.llm.mixing import mix
from smudge.llm.near_copies import one_of_each
from smudge.llm.packing import pack
from smudge.llm.passages import drop_repeated_passages
from smudge.llm.quality import kept_texts
from smudge.llm.tokens import token_pieces
from smudge.session import materialise, read_table

#: Tokens of a training sequence, and the tokenizer's file in the folder that TOKENIZER_DIR names.
SEQUENCE_TOKENS, TOKENIZER = 4096, "word_bpe_49k.json"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers for their language and source."""
    return kept_texts(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 % or more."""
    return one_of_each(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; ``n_chars`` follows the new text."""
    cut = drop_repeated_passages(docs, removed=None)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents with their sequence and place in it."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
