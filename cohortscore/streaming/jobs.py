"""Structured Streaming jobs over landed entries and location lookups.

Each job reads a folder of landed Parquet files as a stream and merges each
micro-batch into a bucketed table with ``foreachBatch``, which rewrites only the
buckets that hold the batch's keys. The stream's checkpoint lies beside the table
in the shared work folder, so a restarted job resumes where it stopped without
counting a row twice. Late rows (an older fetch or lookup arriving after a newer
one) never replace the newer row, because every merge keeps the greatest timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entries as E
from ..operators import locations as L
from ..operators import scoring as S
from ..sources.buckets import BucketedTable

#: Landed files taken into one micro-batch.
FILES_PER_BATCH = 1_000


def _source(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(f"{folder}/{file_glob}").schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    q = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _with_previous(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if previous is None else previous.unionByName(new)


def merge_latest_entries(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The latest fetch of each entry, and the times of all its fetches, each once."""
    return _with_previous(previous, batch).groupBy("entry_id").agg(
        F.max_by(F.struct("org_id", "fetched_at", "field_count"), "fetched_at").alias("_r"),
        F.array_distinct(F.flatten(F.collect_list("fetches"))).alias("fetches")).select("entry_id", "_r.*", "fetches")


def stream_latest_entries(spark: SparkSession, folder: str, work: str, file_glob: str = "*.parquet",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest fetch of every entry, kept current from a stream of landed entry files."""
    table = BucketedTable(spark, f"{work}/table", "entry_id")
    rows = _source(spark, folder, file_glob, files_per_batch).select(
        "entry_id", F.col("entity.id").alias("org_id"), "fetched_at",
        F.size("entity.fields").cast("int").alias("field_count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.dropDuplicates(["entry_id", "fetched_at"]).withColumn("fetches", F.array("fetched_at"))
        table.upsert(fetches, batch_id, merge_latest_entries)

    _run(rows, upsert, f"{work}/checkpoint")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "entry_id bigint, org_id bigint, fetched_at timestamp, "
                                         "n_fetches bigint, field_count int")
    return out.select("entry_id", "org_id", "fetched_at", F.size("fetches").cast("long").alias("n_fetches"),
                      "field_count")


def merge_locations(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge the current locations of new lookups into those so far (latest lookup wins)."""
    order = F.struct("looked_up_at", "city", "state", "lookup_status")
    return _with_previous(previous, new).groupBy("org_id").agg(
        F.max_by(F.struct("city", "state", "lookup_status", "looked_up_at"), order).alias("_r"),
        F.sum("n_lookups").cast("long").alias("n_lookups")).select(
        "org_id", "_r.city", "_r.state", "_r.lookup_status", "_r.looked_up_at", "n_lookups")


def stream_location_updates(spark: SparkSession, folder: str, work: str, file_glob: str = "*.parquet",
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Current location of every organisation, kept from a stream of landed lookup files."""
    table = BucketedTable(spark, f"{work}/table", "org_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(L.current_locations(batch), batch_id, merge_locations)

    _run(_source(spark, folder, file_glob, files_per_batch), upsert, f"{work}/checkpoint")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "org_id bigint, city string, state string, lookup_status string, "
                                         "looked_up_at timestamp, n_lookups bigint")
    return out.select(*L.LOCATION_COLUMNS)


def merge_fetches(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """The latest fetch of each entry with the batch that brought it; of equal times the first batch's."""
    both = _with_previous(previous, new).withColumn("_age", -F.col("batch_id"))
    return E.latest_by_key(both, order=("fetched_at", "_age")).drop("_age")


def merge_scores(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """The new scores, and the old ones of all other candidates."""
    return new if previous is None else previous.join(new, "row_id", "left_anti").unionByName(new)


def stream_candidate_scores(spark: SparkSession, folder: str, work: str, model: DataFrame,
                            file_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One current score per entry, recomputed only for entries whose latest fetch changed.

    ``model`` is a benchmark table (stage, metric, p5, median, p95, weight,
    is_top); it is small and joined by broadcast in every micro-batch.
    """
    latest = BucketedTable(spark, f"{work}/latest", "entry_id")
    scores = BucketedTable(spark, f"{work}/scores", "row_id")
    rows = E.pivot_fields(_source(spark, folder, file_glob, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = E.latest_by_key(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        written = latest.upsert(fresh, batch_id, merge_fetches)
        if written is None:
            return
        changed = written.where(F.col("batch_id") == batch_id).drop("batch_id")
        scores.upsert(S.simple_scores(E.candidates_from_pivot(changed), model).select(
            "row_id", "last_round", "stage", "score", F.lit(batch_id).cast("long").alias("scored_in_batch")),
            batch_id, merge_scores)

    _run(rows, upsert, f"{work}/checkpoint")
    out = scores.read()
    if out is None:
        return spark.createDataFrame([], "row_id bigint, last_round string, stage string, score double, "
                                         "scored_in_batch bigint")
    return out
