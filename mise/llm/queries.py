"""One function of (spark, tables_dir) per operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.alignment import align_tokens
from mise.llm.common import documents
from mise.llm.contamination import find_test_passages
from mise.llm.minhash import near_duplicates
from mise.llm.mixing import mix_plan
from mise.llm.packing import pack_documents
from mise.llm.pages import extract_articles
from mise.llm.passages import repeated_passages
from mise.llm.quality import quality_verdicts
from mise.llm.ranking import rank_documents
from mise.llm.tokens import count_tokens, vocabulary
from mise.llm.toxicity import toxicity_scores, train
from mise.llm.vectors import similar_vectors

#: The vocabulary that tokens are counted with, in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"
#: A byte-level vocabulary in the same folder, to align that one with.
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: From this score on, a text counts as toxic.
TOXIC_FROM = 0.3


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of sources with weights 1, 2, 3, repeating, takes of every document."""
    return mix_plan(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk counts of every document, and whether base rules and perplexity bands keep it."""
    return quality_verdicts(documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, tables_dir)
    model = train(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"), ~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document by the unigram vocabulary in ``vocabulary_file``."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(documents(spark, tables_dir), vocabulary(path))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where every token of every document goes in training sequences of 1,024 to 8,192 tokens."""
    return pack_documents(document_tokens(spark, tables_dir, vocabulary_file))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by links of a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of a similarity of 85 % or more in runs of three words."""
    return near_duplicates(documents(spark, tables_dir), width=3, percent=85)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What earlier documents leave of every text when strings of 50 bytes may not repeat."""
    return repeated_passages(documents(spark, tables_dir))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, tables_dir), benchmark(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = find_test_passages(documents(spark, tables_dir), benchmark(spark, tables_dir))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How two public tokenizers agree on every document."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, tables_dir), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, VOCABULARY))
