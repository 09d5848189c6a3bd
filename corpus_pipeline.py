"""A training corpus from raw documents, stage by stage.

``run`` applies the stages in turn: quality rules, near-duplicate documents,
repeated passages, the mix of sources, and packing into training sequences.
Each stage's result is written, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mise.llm.common import documents, saved
from mise.llm.minhash import near_duplicates
from mise.llm.mixing import mix_documents
from mise.llm.packing import pack_documents
from mise.llm.passages import without_repeated_passages
from mise.llm.quality import quality_verdicts
from mise.llm.queries import VOCABULARY
from mise.llm.tokens import count_tokens, vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and lie within their language's perplexity bands."""
    good = quality_verdicts(docs).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have."""
    return without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources in proportion to their weights; rows repeat where a source is taken more than once."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(count_tokens(docs, vocabulary(path)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
