"""One ready-made job per operator, each taking ``(spark, source_dir)``.

``source_dir`` holds the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet.  Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import (
    decontaminate, exact_dedup, html_text, licenses, line_dedup,
    near_duplicates, pieces, quality, substring_dedup, top_k, whitening)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def remainder(column: str, divisor: int) -> Column:
    """A stable split of ids: the remainder of the CRC-32 of their decimal digits."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(divisor))


def tokenizer_model() -> str:
    """The subword model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector among all others."""
    vectors = table(spark, source_dir, "embeddings").where(top_k.usable(F.col("embedding")))
    vectors = vectors.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find(table(spark, source_dir, "documents"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, source_dir, "pages"))


def subword_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many pieces every document has, with digests of its ids and of the decoded text."""
    coded = pieces.encode(table(spark, source_dir, "documents"), tokenizer_model(), ["doc_id"],
                          with_ids=False)
    return coded.select("kept.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> quality.QualityModel:
    """Learned from the labels of two thirds of the documents; the rest is held out."""
    labels = table(spark, source_dir, "labels").where(remainder("doc_id", 3) != 1)
    return quality.fit(docs, labels)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, and whether its label was held out."""
    docs = table(spark, source_dir, "documents")
    scored = quality.score(docs, quality_model(spark, docs, source_dir),
                           ["doc_id", (remainder("doc_id", 3) == 1).alias("held_out")])
    return scored.select("kept.doc_id", F.coalesce("kept.held_out", F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    kept = line_dedup.delete_repeats(table(spark, source_dir, "documents"), ["doc_id"])
    return kept.select("kept.doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, one row for each item found."""
    return decontaminate.find(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: Jaccard 0.75 over five-word shingles."""
    return near_duplicates.group(table(spark, source_dir, "documents"))


def substring_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after deleting the 100-byte strings that occurred earlier."""
    cut = substring_dedup.delete_repeats(table(spark, source_dir, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on the four strongest principal components, one row for each component."""
    vectors = table(spark, source_dir, "embeddings").where(top_k.usable(F.col("embedding")))
    vectors = vectors.select("vec_id", top_k.whole_numbers(F.col("embedding"), 256.0).alias("x"))
    model = whitening.fit(vectors, components=4)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whitening.apply(vectors, model, ["vec_id"]).select(
        "kept.vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "one"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "one.whitened", "one.explained",
        F.lit(model.identity_error).cast("double").alias("identity_error"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts, and whether it is the one that stays."""
    marked = exact_dedup.mark_copies(table(spark, source_dir, "documents"), ["doc_id"])
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
