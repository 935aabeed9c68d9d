"""Jobs over a folder of corpus tables: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hearth.llm import decontamination, html_text, jaccard_join, license_scan, line_dedup, packing, personal_data, quality, secret_scan, vector_search

# Grades of documents, lowest first.
JUNK, TOXIC, CLEAN = range(3)
# Labelled documents of each grade that the classifier learns from, at most.
SAMPLE_PER_GRADE = 1500
# A document stays if the chance that it is clean reaches this share of a faultless text's.
# Few labels leave every chance low, so a fixed one could reject all documents.
CLEAN_SHARE = 0.75


# Rows that a Python worker holds at a time; texts can be long.
BATCH_ROWS = 1000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the corpus, read in small batches by Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def license_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and templates in every document."""
    return license_scan.license_report(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where benchmark items stand in documents."""
    return decontamination.leaked_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.largest_products(table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = html_text.extract_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"))


def graded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with their expected grade and ``keep``, learned from the labels and documents of ``sf_dir``."""
    labels = table(spark, sf_dir, "labels").where("quality is not null and toxic is not null")
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("toxic") == 1, TOXIC).otherwise(CLEAN)
    rows, grades = quality.graded_sample(
        table(spark, sf_dir, "documents"), labels.select("doc_id", grade.alias("grade")), CLEAN + 1, SAMPLE_PER_GRADE
    )
    model = quality.fit_ordinal(rows, grades, CLEAN + 1)
    least = CLEAN_SHARE * float(model.tails(None)[-1])
    return quality.grade_documents(docs, model).withColumn("keep", F.col("top_grade_chance") >= least)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is kept."""
    graded = graded_documents(spark, table(spark, sf_dir, "documents"), sf_dir)
    return graded.select("doc_id", "expected_grade", "top_grade_chance", "keep")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.drop_repeated_passages(table(spark, sf_dir, "documents"))


def secret_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(table(spark, sf_dir, "documents"))


def similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return jaccard_join.similar_documents(table(spark, sf_dir, "documents"))


def personal_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, sf_dir, "documents"))
