"""Find secrets in every version of every text, scanning each distinct text once per rule version.

Texts are addressed by their SHA-256. A ledger keeps, for each text and rule
version, what was found; a run scans only the pairs that the ledger lacks, and
findings are joined back to every document, path or version that has the text.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.versions import VersionedTable
from .columns import own_prefix


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value_group`` must have ``min_length`` characters, or the match is dropped."""

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which kinds that start at the same place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, value_group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Shorter runs of hex digits are in every word; asking for the length at once finds the same long runs.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
MASK = "[secret]"


def text_address(text: Column) -> Column:
    """The SHA-256 of a text; a null text is empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per distinct text: blob (its address) and text."""
    return (documents.select(text_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("blob").agg(F.first("text").alias("text")))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows: for each pair of text and rule version that ``ledger`` lacks, what was found.

    ``texts`` has blob and text, one row per distinct text. Returns blob, rule
    (kind@version) and spans: an array of start, end (code points, end
    exclusive) and kind, empty where nothing was found, so that no pair is ever
    scanned twice.
    """
    todo = texts.withColumn("done", F.array().cast("array<string>"))
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        todo = (texts.join(known, "blob", "left")
                .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
                .where(F.size(F.array_except(F.array(*(F.lit(r.key) for r in rules)), "done")) > 0))
    found = todo.select("*", *(
        F.when(~F.array_contains("done", r.key), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)))
        .alias(f"found_{i}") for i, r in enumerate(rules)))
    # What stands between the matches gives their places, as running sums of lengths.
    scans = [F.when(F.col(f"found_{i}").isNotNull(), F.struct(
        F.lit(i).alias("number"), F.col(f"found_{i}").alias("found"),
        F.when(F.size(f"found_{i}") > 0, F.split("text", r.pattern, -1)).alias("gaps")))
        for i, r in enumerate(rules)]
    scanned = found.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select(
        "blob", "scan.number", F.posexplode_outer(F.when(F.size("scan.found") > 0, F.arrays_zip(
            F.col("scan.found").alias("found"),
            F.slice("scan.gaps", F.lit(1), F.size("scan.found")).alias("gap")))))
    so_far = Window.partitionBy("blob", "number").orderBy("pos")
    size = F.length("col.found")
    end = F.sum(size + F.length("col.gap")).over(so_far).cast("int")

    def by_rule(value) -> Column:
        return F.element_at(F.array(*(value(r) for r in rules)), F.col("number") + 1)

    value = by_rule(lambda r: F.regexp_extract("col.found", r.pattern, r.value_group))
    real = F.length(value) >= by_rule(lambda r: F.lit(r.min_length))
    span = F.when(real, F.struct((end - size).alias("start"), end.alias("end"), "number"))
    return (scanned.select("blob", "number", span.alias("span"))
            .groupBy("blob", "number").agg(F.array_sort(F.collect_list("span")).alias("spans"))
            .select("blob", by_rule(lambda r: F.lit(r.key)).alias("rule"),
                    F.transform("spans", lambda s: F.struct(
                        s["start"].alias("start"), s["end"].alias("end"),
                        F.element_at(F.array(*(F.lit(r.kind) for r in rules)), s["number"] + 1).alias("kind"),
                        s["number"].alias("number"))).alias("spans")))


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per text with secrets, all spans of the given rule versions, by start and then in the rules' order."""
    current = ledger.where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
    in_order = F.array_sort(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["number"].alias("number"),
                                    s["end"].alias("end"), s["kind"].alias("kind"))))))
    return current.groupBy("blob").agg(in_order.alias("spans"))


def _by_document(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Every row of ``documents`` with the spans that the ledger has for its text."""
    addressed = documents.select("doc_id", text_address(F.col("text")).alias("blob"))
    found = findings(ledger, rules)
    return addressed.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))


def secrets_by_document(documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                        ledger: DataFrame | None = None) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with the spans of its secrets; none give an empty array.

    Equal texts are scanned once, and not at all where ``ledger`` knows them.
    """
    new = scan_texts(distinct_texts(documents), rules, ledger)
    return _by_document(documents, new if ledger is None else new.unionByName(ledger), rules)


def secrets_with_ledger(documents: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """As ``secrets_by_document``, with the ledger kept in a shared folder from run to run.

    Only pairs of text and rule version that no complete earlier run has seen are
    scanned; they are added as a new part. A part that a stopped run left
    incomplete does not count. Without documents nothing is added but an empty part.
    """
    ledger = VersionedTable(documents.sparkSession, folder)
    new = ledger.next_path()
    scan_texts(distinct_texts(documents), rules, ledger.read_all()).write.parquet(new)
    return _by_document(documents, ledger.read_all(), rules)


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """The documents with each secret replaced by ``mask``; overlapping secrets get one mask.

    Rows without secrets stay as they are, a null text too. Columns and their order stay.
    """
    own = own_prefix(documents)
    spans = (findings(scan_texts(distinct_texts(documents), rules), rules)
             .select("blob", F.explode("spans").alias("s")).select("blob", "s.start", "s.end"))
    before = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    clean_from = F.coalesce(F.max("end").over(before), F.lit(0))
    pieces = (spans.withColumn("clean_from", clean_from)
              .groupBy("blob").agg(
                  F.array_sort(F.collect_list(F.when(
                      (F.col("start") > F.col("clean_from")) | (F.col("clean_from") == 0),
                      F.struct("clean_from", F.col("start").alias("clean_to"))))).alias(f"{own}clean"),
                  F.max("end").alias(f"{own}rest")))
    columns = [F.col(c) for c in documents.columns]
    joined = documents.withColumn(f"{own}blob", text_address(F.col("text"))).join(
        pieces.withColumnRenamed("blob", f"{own}blob"), f"{own}blob", "left")
    clean = F.array_join(F.transform(f"{own}clean", lambda p: F.substring(
        F.col("text"), p["clean_from"] + 1, p["clean_to"] - p["clean_from"])), mask)
    masked = F.concat(clean, F.lit(mask), F.substring(F.col("text"), F.col(f"{own}rest") + 1, F.length("text")))
    return (joined.withColumn("text", F.when(F.col(f"{own}rest").isNotNull(), masked).otherwise(F.col("text")))
            .select(*columns))
