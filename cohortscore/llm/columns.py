"""Names and ids for helper columns beside those of a user's table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def own_prefix(table: DataFrame) -> str:
    """Underscores that no column of the table starts with."""
    prefix = "_"
    while any(c.startswith(prefix) for c in table.columns):
        prefix += "_"
    return prefix


def one_text_per_id(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The documents with a doc_id for each text, and the table that leads back to the ids they had.

    Where no id is null or stands for different texts, these are the documents as
    they came, and None. Otherwise all get new ids in the order of the old ones,
    null last; different texts of one id follow each other. Rows with the same id
    and text still share theirs.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    versions = documents.groupBy("doc_id").agg(F.min(version).alias("least"), F.max(version).alias("most"))
    if versions.where("doc_id IS NULL OR least != most").isEmpty():
        return documents, None
    own = own_prefix(documents)
    ids = materialize(documents.select("doc_id", version.alias("version")).distinct()
                      .orderBy(F.asc_nulls_last("doc_id"), "version")
                      .withColumn("new_id", F.monotonically_increasing_id()), "document_ids")
    joined = documents.join(ids.toDF(f"{own}id", f"{own}version", f"{own}new"), (
        F.col("doc_id").eqNullSafe(F.col(f"{own}id"))) & (version == F.col(f"{own}version")))
    return joined.withColumn("doc_id", F.col(f"{own}new")).select(*documents.columns), ids.select("new_id", "doc_id")


def former_ids(rows: DataFrame, ids: DataFrame | None, *columns: str) -> DataFrame:
    """The rows with the ids in these columns turned back into those that the documents had."""
    if ids is None:
        return rows
    order, own = rows.columns, own_prefix(rows)
    for column in columns:
        rows = (rows.withColumnRenamed(column, f"{own}new")
                .join(ids.toDF(f"{own}new", column), f"{own}new").drop(f"{own}new"))
    return rows.select(*order)
