"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes a session, the documents that the stage before kept and the
folder with the tables, and returns what it keeps. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.llm import line_runs, quality, queries, secrets, shingles
from cohortscore.llm.columns import former_ids, one_text_per_id
from cohortscore.session import materialize
from cohortscore.sources.tables import read_table


def _with_length(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the table has it."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def keep_good_quality(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.keep_good(documents, quality.fit_quality(documents, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Without later copies of repeated lines, and without documents of which nothing else is left."""
    rows = line_runs.delete_repeated_runs(documents)
    nothing_left = (F.col("lines_deleted") > 0) & (F.trim("text") == "")
    return _with_length(rows.where(~F.coalesce(nothing_left, F.lit(False))).select(*documents.columns))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows with the same id and text are one document; different texts of one id are
    compared like others. Those without an id come after all others.
    """
    known, ids = one_text_per_id(documents)
    first = shingles.near_duplicates(known).where("component_id = doc_id").select("doc_id").distinct()
    return former_ids(known.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]), ids, "doc_id").select(
        *documents.columns)


def mask_secrets(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """With passwords, keys and long hex strings masked."""
    return _with_length(secrets.mask_secrets(documents))


def pack(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents, packed into training sequences."""
    return queries.packed(documents)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again by the next."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), f"corpus_{name}")
    return documents
