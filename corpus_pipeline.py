"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written
before the next one starts. A run that is given the folder of a failed one goes on from
its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hearth.llm.decontamination import leaked_items
from hearth.llm.jaccard_join import similar_documents
from hearth.llm.joins import join_ids
from hearth.llm.line_dedup import drop_repeated_passages
from hearth.llm.packing import pack_documents
from hearth.llm.queries import graded_documents, table
from hearth.session import checkpointed, run_folder
from hearth.sources.feed import path_exists


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier junk or toxic than clean."""
    others = [c for c in docs.columns if c != "text"]
    graded = graded_documents(spark, docs.select("text", F.struct(*others).alias("document")), sf_dir)
    return graded.where("keep").select("text", "document.*").select(docs.columns)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long passage only where it stands first; documents that held nothing else go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = drop_repeated_passages(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("document")))
    left = cut.where("removed_lines = 0 or text != ''")
    kept = {c: F.col("document")[c] for c in others} | {c: F.col(c) for c in ("doc_id", "text")}
    if "n_chars" in others:
        kept["n_chars"] = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(kept["n_chars"]).cast("long")
    return left.select(*[kept[c].alias(c) for c in docs.columns])


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    others = checkpointed(similar_documents(docs).where("component_id != doc_id").select("doc_id"))
    return join_ids(docs, others, "doc_id", "left_anti").select(docs.columns)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = checkpointed(leaked_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct())
    return join_ids(docs, leaks, "doc_id", "left_anti").select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, in pieces, with their place in training sequences."""
    return pack_documents(docs, ids=True)


STAGES = [
    ("quality classifier", quality_filter),
    ("line dedup", repeated_passage_removal),
    ("n-gram Jaccard join", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each writes its result below ``folder``, by default a new one in the checkpoint folder;
    stages that have already finished there are not repeated.
    """
    docs, folder = table(spark, sf_dir, "documents"), folder or run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
