"""Write-back as table changes against the CRM's field-value store.

Instead of one REST call per value, the new field values are computed as a
change set (deletes and inserts) and a new snapshot of the store. Targets are
one row per (entity, field), found with partial aggregation; deletes and the
new snapshot are semi and anti joins against them. These hash the targets and
stream the store past them, so an entity holding many values (a catch-all
organisation) is never sorted or held in memory, and adaptive execution can
split it over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import config as C
from ..functions.text import fixed_decimals, round_half_even, strip_ws, to_number

STORE_COLUMNS = ("value_id", "field_id", "entity_id", "value", "updated_at")
CHANGE_COLUMNS = ("op", "entity_id", "field_id", "value_id", "value")


def score_text(score) -> F.Column:
    """A score rounded half-even to 2 places, as text with two decimals."""
    return fixed_decimals(round_half_even(score, 2), 2)


def writeback_rows(official: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): (entity_id, field_id, value) rows for score, reasoning and connections.

    Rows with a null organisation id go to rejects with a reason. Null values
    give no row; connections give one row per distinct non-blank trimmed piece.
    """
    ok = official.where(F.col("org_id").isNotNull())
    rejects = official.where(F.col("org_id").isNull()).select(
        "row_id", "org_id", F.lit("null_org_id").alias("reason"))
    score = ok.select(F.col("org_id").alias("entity_id"), F.lit(C.SCORE_FIELD_ID).cast("long").alias("field_id"),
                      score_text(F.col("score")).alias("value"))
    reason = ok.select(F.col("org_id").alias("entity_id"), F.lit(C.REASONING_FIELD_ID).cast("long").alias("field_id"),
                       F.col("explanation").alias("value"))
    pieces = F.array_distinct(F.filter(F.transform(F.split("connections", ";"), lambda p: strip_ws(p)),
                                       lambda p: p != ""))
    conn = ok.select(F.col("org_id").alias("entity_id"), F.lit(C.CONNECTIONS_FIELD_ID).cast("long").alias("field_id"),
                     F.explode(pieces).alias("value"))
    rows = score.unionByName(reason).unionByName(conn).where(F.col("value").isNotNull())
    return rows, rejects


def reconcile(rows: DataFrame, store: DataFrame, score_field: int = C.SCORE_FIELD_ID) -> DataFrame:
    """State of each (entity, field) that a write-back targets: ``missing``, ``outdated`` or ``current``.

    Each distinct value is counted among the new and the stored ones; a field is
    current when every value occurs once on both sides. Scores are the same when
    their numbers are, all other texts when they are equal exactly.
    """
    number = F.when(F.col("field_id") == score_field, to_number(F.col("value")))
    same = F.struct(number.alias("number"), F.when(number.isNull(), F.col("value")).alias("text")).alias("same")
    keys = ("entity_id", "field_id", same)
    new = rows.select("entity_id", "field_id", "value").distinct().select(*keys, F.lit(1).alias("new"), F.lit(0).alias("stored"))
    stored = store.select(*keys, F.lit(0).alias("new"), F.lit(1).alias("stored"))
    values = new.unionByName(stored).groupBy("entity_id", "field_id", "same").agg(
        F.sum("new").alias("new"), F.sum("stored").alias("stored"))
    fields = values.groupBy("entity_id", "field_id").agg(
        F.sum("new").alias("n_new"), F.sum("stored").alias("n_stored"),
        F.bool_and((F.col("new") == 1) & (F.col("stored") == 1)).alias("equal"))
    status = F.when(F.col("n_stored") == 0, "missing").when(F.col("equal"), "current").otherwise("outdated")
    return fields.where(F.col("n_new") > 0).select("entity_id", "field_id", "n_new", "n_stored", status.alias("status"))


def single_value_targets(store: DataFrame, field_id: int = C.SCORE_FIELD_ID) -> DataFrame:
    """New score per entity: the greatest stored value that reads as a number."""
    return (store.where(F.col("field_id") == field_id)
            .select("entity_id", to_number(F.col("value")).alias("x"))
            .where(F.col("x").isNotNull())
            .groupBy("entity_id").agg(F.max("x").alias("x"))
            .select("entity_id", F.lit(field_id).cast("long").alias("field_id"), score_text(F.col("x")).alias("value")))


def _held(keys: DataFrame) -> DataFrame:
    """The side of a semi or anti join with the store that is to be held in memory, one part per task.

    Keys may repeat: an aggregate here would keep adaptive execution from splitting a
    crowded key of the store.
    """
    return keys.hint("shuffle_hash")


def replace_values(store: DataFrame, targets: DataFrame) -> DataFrame:
    """Change set: delete every stored row of each targeted (entity, field), insert the new values.

    ``targets`` has (entity_id, field_id, value) with null values for keys that
    are only to be cleared.
    """
    keys = targets.select("entity_id", "field_id")
    deletes = (store.join(_held(keys), ["entity_id", "field_id"], "left_semi")
               .select(F.lit("delete").alias("op"), "entity_id", "field_id", "value_id", "value"))
    inserts = targets.where(F.col("value").isNotNull()).select(
        F.lit("insert").alias("op"), "entity_id", "field_id", F.lit(None).cast("long").alias("value_id"), "value")
    return deletes.unionByName(inserts)


def apply_changes(store: DataFrame, targets: DataFrame) -> DataFrame:
    """The store after replacing the targeted (entity, field) values; everything else kept."""
    keys = targets.select("entity_id", "field_id")
    kept = store.join(_held(keys), ["entity_id", "field_id"], "left_anti").select(*STORE_COLUMNS)
    new = targets.where(F.col("value").isNotNull()).select(
        F.lit(None).cast("long").alias("value_id"), "field_id", "entity_id", "value",
        F.lit(None).cast("timestamp").alias("updated_at"))
    return kept.unionByName(new)


def replace_single_value(store: DataFrame, field_id: int = C.SCORE_FIELD_ID) -> DataFrame:
    return replace_values(store, single_value_targets(store, field_id))


def multi_value_targets(store: DataFrame, field_id: int = C.CONNECTIONS_FIELD_ID) -> DataFrame:
    """New set per entity: its distinct trimmed non-empty values, upper-cased; empty sets still clear."""
    vals = store.where(F.col("field_id") == field_id).select(
        "entity_id", F.upper(strip_ws(F.col("value"))).alias("v"))
    keys = vals.select("entity_id").distinct()
    new = vals.where(F.col("v").isNotNull() & (F.col("v") != "")).select("entity_id", F.col("v").alias("value")).distinct()
    return (keys.join(new, "entity_id", "left")
            .select("entity_id", F.lit(field_id).cast("long").alias("field_id"), "value"))


def replace_multi_value(store: DataFrame, field_id: int = C.CONNECTIONS_FIELD_ID) -> DataFrame:
    return replace_values(store, multi_value_targets(store, field_id))


def write_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write the new store snapshot and read it back.

    Spark's file commit protocol publishes the files only when the job commits
    (``_SUCCESS`` marks a complete snapshot), and overwriting the same path on
    a rerun gives the same rows, so a stop midway leaves nothing half-applied.
    """
    snapshot.write.mode("overwrite").parquet(path)
    return snapshot.sparkSession.read.parquet(path)


def dense_positions(df: DataFrame, key: str, tie: str, buckets: int) -> DataFrame:
    """Add ``slot``: 0-based position of each row in (bucket, key, tie) order.

    Rows are hashed into ``buckets`` groups by ``key``; per-bucket counts give
    offsets (one small row per bucket), and the rank inside a bucket is a
    window over that bucket only, so no single task orders the whole table.
    """
    b = F.pmod(F.col(key), F.lit(buckets))
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_off"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, tie)) - 1
    return (with_b.join(F.broadcast(offsets), "_bucket")
            .withColumn("slot", (F.col("_off") + inside).cast("long")).drop("_bucket", "_off"))


def shuffle_rows(rows: DataFrame, seed: int = 17, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """A reproducible random permutation of the rows, keyed on ``value_id`` and ``seed``."""
    n = rows.count()
    buckets = max(1, -(-n // rows_per_bucket))
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), F.col("value_id")))
    out = dense_positions(keyed, "_key", "value_id", buckets)
    return out.select("slot", "value_id", "field_id", "entity_id", "value")


def orphan_field_values(store: DataFrame, entity_ids: DataFrame) -> DataFrame:
    """Stored values of organisations that appear on neither list."""
    ids = entity_ids.where(F.col("entity_id").isNotNull())
    return store.join(_held(ids), "entity_id", "left_anti").select(*STORE_COLUMNS)


def field_value_counts(store: DataFrame) -> DataFrame:
    """Per field: stored values, distinct entities, entities with several values, null values."""
    per = store.groupBy("field_id", "entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("n_null"))
    return per.groupBy("field_id").agg(
        F.sum("n").cast("long").alias("n_values"), F.count(F.lit(1)).alias("n_entities"),
        F.count_if(F.col("n") >= 2).alias("n_multi"), F.sum("n_null").cast("long").alias("n_null"))
