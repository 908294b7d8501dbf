"""From crawled documents to token records for training, in five stages.

Each stage takes all that the one before kept.  Every stage but the last returns
documents with the columns they came with.  :func:`run` writes each stage's
result as Parquet under the session's shared work folder and reads it back, so a
lost executor never repeats an earlier stage.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/landed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcount.llm.decontamination import drop_contaminated
from snapcount.llm.importance import drop_unlikely, labelled_kinds
from snapcount.llm.mixing import mixed_documents
from snapcount.llm.near_duplicates import drop_near_duplicates
from snapcount.llm.store import landed, stored
from snapcount.llm.token_records import token_records


def choose_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that look like the labelled poor or toxic ones."""
    return drop_unlikely(docs, labelled_kinds(landed(spark, tables_dir, "labels")), kinds=3)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, landed(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token records and their index; return what the files hold per document."""
    return token_records(docs)


STAGES = [
    ("quality", choose_quality),
    ("near_copies", drop_copies),
    ("benchmark_text", drop_benchmark_text),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = landed(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
