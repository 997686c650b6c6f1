"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame. run() writes
every stage's result to the shared folder and feeds it to the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.decontaminate import without_passages
from playstar.llm.lines import dedup_lines
from playstar.llm.mixing import mixed_texts
from playstar.llm.similar import similar_documents
from playstar.llm.texts import stored
from playstar.llm.toxicity import score_toxicity
from playstar.sources.tables import read_table


def _beside(docs: DataFrame, used: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stage's result over the columns it uses; all others ride along in one struct, so that no name clashes."""
    used = [c for c in docs.columns if c in used]
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("other_columns")
    done = stage(docs.select(*used, others))
    return done.select(*[F.col(c) if c in used else F.col("other_columns")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under 0.5."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _beside(docs, ["doc_id", "text"], lambda d: score_toxicity(d, labels, keep=tuple(d.columns)).where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; those that lose all their words go."""

    def cut(rows: DataFrame) -> DataFrame:
        left = dedup_lines(rows).where("not emptied")
        if "n_chars" not in rows.columns:
            return left
        size = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return left.withColumn("n_chars", size.cast(rows.schema["n_chars"].dataType))

    return _beside(docs, ["doc_id", "text", "n_chars"], cut)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the lowest doc_id."""
    kept = similar_documents(docs).where("component_id <=> doc_id").select(F.col("doc_id").alias("kept_doc")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_doc")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents by output shard and random order, sources by weight."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
