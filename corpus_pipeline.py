"""Cleaning a text corpus for language-model training, stage by stage.

``run`` applies the stages to the ``documents`` table.  Each stage gets what the one before
kept, stored as Parquet in the shared checkpoint folder, so a lost executor costs at most
part of one stage.  All stages but the last return documents with the columns they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import decontaminate, line_dedup, near_duplicates, pieces, quality, queries
from velostar.session import storage_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, docs, sf_dir)
    return quality.score(docs, model, docs.columns).where("score >= 0.5").select("kept.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one has; those left with no text go."""
    cut = line_dedup.delete_repeats(docs, docs.columns)
    cut = cut.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text"))
               .otherwise(F.col("kept.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed
                        else F.col(f"kept.`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one of repeated rows."""
    groups = near_duplicates.group(docs)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove(docs, queries.table(spark, sf_dir, "benchmark"))


def subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of every document."""
    return pieces.encode(docs, queries.tokenizer_model(), ["doc_id"]).select("kept.doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("subword encoding", subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = storage_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
