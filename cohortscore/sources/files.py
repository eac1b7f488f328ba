"""File sources and sinks: headed CSV, landed JSON listing pages, JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..operators.entries import page_offsets

#: Shape of one landed page of a CRM list listing.
PAGE_SCHEMA = """data array<struct<id: bigint, entity: struct<id: bigint, name: string, domain: string,
    fields: array<struct<id: string, value: string>>>>>, pagination struct<nextUrl: string>"""
#: How ``exact_csv_sink`` writes a null.
NULL_MARK = r"\N"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV. Every column is text unless a schema is given.

    A missing path gives an empty table of the declared schema; other errors
    propagate.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) and schema is not None:
            return spark.createDataFrame([], schema)
        raise


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV; ``single_file`` only for small reports.

    Text is written exactly, padding included; nulls are empty fields and
    empty text is ``""``.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def small_csv_sink(df: DataFrame, path: str) -> None:
    """A headed CSV in a single file, for reports of a bounded size."""
    csv_sink(df, path, single_file=True)


def json_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a JSON document per row (one row for a metrics document)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def exact_csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV from which every text comes back exactly, nulls included.

    A null is written as ``\\N``; backslashes and line breaks inside texts are
    escaped with a backslash, so every record is one line and large files can be
    read in parts.
    """
    def escaped(name: str):
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        text = F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        return F.coalesce(text, F.lit(NULL_MARK)).alias(name)

    csv_sink(df.select(*map(escaped, df.columns)), path)


def exact_csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``exact_csv_sink`` wrote, with each column cast to its type in ``schema``."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    lines = (spark.read.schema(texts).option("header", True).option("escape", '"').option("nullValue", NULL_MARK)
             .option("lineSep", "\n").option("mode", "FAILFAST").csv(path))

    def plain(name: str):
        # Between escaped backslashes, a backslash always belongs to a line break.
        parts = F.transform(F.split(name, r"\\\\"), lambda p: F.replace(
            F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        return F.array_join(parts, "\\")

    return lines.select(*[plain(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def listing_pages_scan(spark: SparkSession, path: str) -> DataFrame:
    """All entries of a landed listing, repeated ones included, in listing order.

    Every page is a JSON document ``{data: [entry], pagination: {nextUrl}}`` in a
    folder ``page_no=<number>``. ``list_pos`` counts the entries from 0 over all pages.
    A page that is not valid JSON ends the query with an error. An entry value that
    is not a text is kept as JSON text.
    """
    pages = (spark.read.schema(f"{PAGE_SCHEMA}, page_no int").option("multiLine", True).option("mode", "FAILFAST")
             .json(path))
    offsets = page_offsets(pages.groupBy("page_no").agg(F.sum(F.coalesce(F.array_size("data"), F.lit(0))).alias("n")))
    return (pages.select("page_no", F.posexplode("data").alias("pos", "entry")).join(offsets, "page_no")
            .select((F.col("offset") + F.col("pos")).alias("list_pos"), "page_no", F.col("entry.id").alias("row_id"),
                    F.col("entry.entity.id").alias("org_id"), "entry.entity.name", "entry.entity.domain",
                    "entry.entity.fields"))
