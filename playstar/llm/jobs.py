"""Text jobs over a folder of tables: each takes a SparkSession and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm import decontaminate, lines, mixing, pages, quality, repeats, rules, similar, toxicity
from playstar.llm.texts import hashed_fold
from playstar.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str, label: str, score, folds: int, held: int) -> DataFrame:
    """Scores of all documents from labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(hashed_fold("doc_id", folds) != held).select("doc_id", F.col(label).alias("label"))
    scored = score(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.withColumn("held_out", F.coalesce(hashed_fold("doc_id", folds) == held, F.lit(False))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out from training."""
    return _scored(spark, data_dir, "quality", quality.score_quality, 3, 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; one fold in five is held out from training."""
    return _scored(spark, data_dir, "toxic", toxicity.score_toxicity, 5, 0)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return rules.judge_texts(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.cut_repeats(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return lines.dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources weighted 3, 1, 2."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(read_table(spark, data_dir, "pages"))
