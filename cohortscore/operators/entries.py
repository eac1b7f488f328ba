"""Flattening landed CRM list entries into typed tables.

Landed entries hold one row per entry per page fetch: an entity struct with an
attribute list of ``(field id, JSON text)`` pairs. The operators here lift the
identity columns, keep the latest fetch of each entry, pivot the configured
fields into columns and decode each field's JSON by its shape.

Scale: everything but the latest-fetch step is a per-row projection with no
shuffle. The latest-fetch step ranks the fetches of each ``entry_id``; each map task
keeps only the first of them before the shuffle, so a hot entry costs one row per
map task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import config as C
from ..functions import dates as D
from ..functions import json as J
from ..functions.text import strip_ws, to_number, trimmed_to_number

UNKNOWN = "Unknown"
NA = "N/A"


def field_column(field_id: str) -> str:
    """Pivot column name of a field id: ``field-7310021`` becomes ``f7310021``."""
    return "f" + field_id.split("-")[-1]


def entry_flatten(entries: DataFrame) -> DataFrame:
    """Identity columns of every landed row, repeats included."""
    return entries.select(
        F.col("entry_id").alias("row_id"),
        F.col("entity.id").alias("org_id"),
        F.coalesce(F.col("entity.name"), F.lit(UNKNOWN)).alias("name"),
        F.coalesce(F.col("entity.domain"), F.lit(UNKNOWN)).alias("website"),
        "page_no", "page_pos", "fetched_at",
    )


def last_value(fields: Column, field_id: str) -> Column:
    """Value text of the last attribute with exactly this id, or null.

    The ids are searched from the end without a lambda, which Spark would interpret for
    every attribute. Position 0, for none, leads behind the last value and so to null.
    """
    ids = F.reverse(fields["id"])
    return F.get(fields["value"], (F.size(ids) - F.array_position(ids, F.lit(field_id))).cast("int"))


def pivot_fields(entries: DataFrame, field_ids: list[str] | None = None,
                 keep: tuple[str, ...] = ("entry_id", "fetched_at", "page_no", "page_pos")) -> DataFrame:
    """One raw JSON text column per configured field id (last duplicate wins).

    Runs per row before any shuffle, so only the configured fields travel on.
    """
    ids = field_ids or [f for f, _ in C.CANDIDATE_FIELDS]
    cols = [F.col(k) for k in keep] + [
        F.col("entity.id").alias("org_id"),
        F.col("entity.name").alias("entity_name"),
        F.col("entity.domain").alias("entity_domain"),
    ]
    cols += [last_value(F.col("entity.fields"), fid).alias(field_column(fid)) for fid in ids]
    return entries.select(*cols)


def latest_by_key(df: DataFrame, key: str = "entry_id", order: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """Keep the row with the greatest ``order`` columns per key.

    Only the first row of a key is wanted, so each map task sends one row per key and a
    skewed key does not pile up in one reducer. Columns that nobody reads afterwards
    are neither computed nor shuffled.
    """
    others = [c for c in df.columns if c != key]
    newest = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") == 1).select(key, *others)


def repeated_versions(entries: DataFrame) -> DataFrame:
    """The pivot of every distinct fetch of those entries that were fetched more than once.

    Entries fetched once, by far the most, are left out before any value is looked at.
    """
    fetches = entries.select("entry_id", "fetched_at").distinct()
    repeated = fetches.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (pivot_fields(entries.join(repeated, "entry_id", "left_semi"))
            .dropDuplicates(["entry_id", "fetched_at"]))


def field_pivot(entries: DataFrame) -> DataFrame:
    """Latest fetch of each entry with one raw text column per configured field."""
    piv = latest_by_key(pivot_fields(entries))
    return piv.select(F.col("entry_id").alias("row_id"),
                      *[field_column(f) for f, _ in C.CANDIDATE_FIELDS])


def _col(name: str) -> Column:
    return F.col(field_column(C.FIELD_ID_BY_COLUMN[name]))


@dataclass(frozen=True)
class Parsed:
    """A field value parsed once: the JSON value, its ``data`` member and their JSON kinds.

    Each part is a column of an earlier projection, so the decoders below
    refer to it instead of parsing the text again in every branch.
    """

    v: Column
    kind: Column
    data: Column
    data_kind: Column

    def is_object(self) -> Column:
        return F.coalesce(self.kind == "OBJECT", F.lit(False))

    def is_array(self) -> Column:
        return F.coalesce(self.kind == "ARRAY", F.lit(False))

    def data_is_object(self) -> Column:
        return F.coalesce(self.data_kind == "OBJECT", F.lit(False))

    def data_is_array(self) -> Column:
        return F.coalesce(self.data_kind == "ARRAY", F.lit(False))


def parse_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<c>__v``, ``<c>__k``, ``<c>__d`` and ``<c>__dk`` for each raw JSON text column.

    ``__d`` is the ``data`` member. Two projections: the parse, then the paths and
    kinds read from the parsed value or, where that is enough, from the text.
    """
    with_v = df.select("*", *[J.parse(F.col(c)).alias(f"{c}__v") for c in columns])
    cols = []
    for c in columns:
        v = F.col(f"{c}__v")
        cols += [J.kind_of_text(F.col(c), v).alias(f"{c}__k"), J.path(v, "$.data").alias(f"{c}__d")]
    with_data = with_v.select("*", *cols)
    return with_data.select("*", *[J.kind_of_data(F.col(c), F.col(f"{c}__d")).alias(f"{c}__dk") for c in columns])


def parsed(c: str) -> Parsed:
    return Parsed(F.col(f"{c}__v"), F.col(f"{c}__k"), F.col(f"{c}__d"), F.col(f"{c}__dk"))


def decode_last_round(p: Parsed) -> Column:
    """Top-level ``text`` (even when null); else ``data.text``; else ``N/A``."""
    top = p.is_object() & J.has_key(p.v, "$.text")
    nested = p.is_object() & p.data_is_object() & J.has_key(p.data, "$.text")
    return (F.when(top, J.path(p.v, "$.text", "string"))
            .when(nested, J.path(p.data, "$.text", "string"))
            .otherwise(F.lit(NA)))


def decode_multiselect(p: Parsed, sep: str, market: bool = False) -> Column:
    """Labels of a bare or ``data``-wrapped list joined by ``sep``; else the single ``text``.

    The end market skips list items without a ``text`` member and also reads
    ``data.text``; the other multi-selects label such items ``N/A``.
    """
    from_list = F.when(p.is_array(), J.join_item_texts(J.array_items(p.v), sep, skip_textless=market))
    from_data = F.when(p.is_object() & p.data_is_array(),
                       J.join_item_texts(J.array_items(p.data), sep, skip_textless=market))
    listed = p.is_array() | (p.is_object() & p.data_is_array())
    if market:
        single = F.coalesce(F.when(p.data_is_object(), J.path(p.data, "$.text", "string")),
                            F.when(p.is_object(), J.path(p.v, "$.text", "string")))
    else:
        single = F.when(p.is_object(), J.path(p.v, "$.text", "string"))
    return (F.when(listed, F.coalesce(from_list, from_data, F.lit(NA)))
            .otherwise(F.coalesce(single, F.lit(NA))))


def decode_status(p: Parsed) -> Column:
    """``data.text``; a ``data`` list of options joined by ``", "``; else ``N/A``."""
    items = F.filter(J.array_items(p.data), lambda x: J.is_object(x))
    joined = F.array_join(F.transform(items, lambda x: F.coalesce(
        J.path(x, "$.text", "string"), F.when(~J.has_key(x, "$.text"), F.lit(NA)), F.lit(""))), ", ")
    return (F.when(p.data_is_object(), F.coalesce(J.path(p.data, "$.text", "string"),
                                                  F.when(~J.has_key(p.data, "$.text"), F.lit(NA))))
            .when(p.data_is_array(), joined)
            .otherwise(F.lit(NA)))


def decode_country(p: Parsed) -> Column:
    """``data.country``; ``data`` as text; else ``N/A``."""
    return (F.when(p.data_is_object(), F.when(J.has_key(p.data, "$.country"), J.path(p.data, "$.country", "string"))
                   .otherwise(F.lit(NA)))
            .when(p.data.isNotNull() & ~J.is_json_null(p.data), J.as_text(p.data))
            .otherwise(F.lit(NA)))


def decode_date(p: Parsed) -> Column:
    """Instant text to the Pacific calendar date as ``MM/dd/yyyy``.

    Null data gives ``""``; other strings pass through; anything else ``N/A``.
    """
    s = J.as_text(p.data)
    return (F.when(J.is_json_null(p.data), F.lit(""))
            .when(F.coalesce(p.data_kind == "STRING", F.lit(False)), F.coalesce(D.utc_instant_to_local_text(s), s))
            .otherwise(F.lit(NA)))


def decode_text(p: Parsed) -> Column:
    """``data`` as text, null when it is a JSON null; absent or unparseable is ``N/A``."""
    return F.when(p.data.isNull(), F.lit(NA)).when(~J.is_json_null(p.data), J.as_text(p.data))


_NUMERIC_COLS = [field_column(C.FIELD_ID_BY_COLUMN[n]) for n in C.NUMERIC_FIELDS]
_TEXT_COLS = [field_column(f) for f, _ in C.CANDIDATE_FIELDS[14:]]


def decode_numbers(piv: DataFrame) -> DataFrame:
    """Add ``<metric>`` values and ``<metric>__state`` columns for the fourteen numeric fields.

    The number stands in ``data``, or in the ``data`` of the first item of a list. Each
    step is a projection of its own, so that no text is parsed or trimmed twice. Objects
    that hold nothing but a plain number are read without the JSON parser.
    """
    def step(df: DataFrame, suffix: str, value) -> DataFrame:
        return df.select("*", *[value(c).alias(c + suffix) for c in _NUMERIC_COLS])

    df = step(piv, "__p", lambda c: J.plain_data_number(F.col(c)))
    df = step(df, "__v", lambda c: J.parse(F.when(F.col(f"{c}__p").isNull(), F.col(c))))
    df = step(df, "__d", lambda c: F.coalesce(J.path(F.col(f"{c}__v"), "$[0].data"), J.path(F.col(f"{c}__v"), "$.data")))
    df = step(df, "__t", lambda c: strip_ws(J.as_text(F.col(f"{c}__d"))))
    df = step(df, "__n", lambda c: trimmed_to_number(F.col(f"{c}__t")))
    cols = []
    for name, c in zip(C.NUMERIC_FIELDS, _NUMERIC_COLS):
        plain, number = F.col(f"{c}__p"), F.col(f"{c}__n")
        state = J.number_state(F.col(f"{c}__v"), F.col(f"{c}__d"), number)
        cols += [F.coalesce(plain, number).alias(name), F.when(plain.isNotNull(), "ok").otherwise(state).alias(f"{name}__state")]
    return df.select(*piv.columns, *cols)


def latest_pivot(entries: DataFrame) -> DataFrame:
    """Latest fetch per entry with identity columns and raw field texts."""
    return latest_by_key(pivot_fields(entries))


def candidates_from_pivot(piv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed candidate rows from the latest-fetch pivot, with its columns in ``keep`` beside them."""
    num = parse_columns(decode_numbers(piv), _TEXT_COLS)
    invalid = F.filter(
        F.array(*[F.when(F.col(f"{n}__state") != "ok", F.lit(n)) for n in C.NUMERIC_FIELDS]),
        lambda x: x.isNotNull())
    # Absent fields and unreadable values, as opposed to values that are null.
    junk = F.filter(
        F.array(*[F.when(F.col(f"{n}__state").isin("absent", "junk"), F.lit(n)) for n in C.NUMERIC_FIELDS]),
        lambda x: x.isNotNull())

    def p(name: str) -> Parsed:
        return parsed(field_column(C.FIELD_ID_BY_COLUMN[name]))

    return num.select(
        F.col("entry_id").alias("row_id"),
        "org_id",
        F.coalesce("entity_name", F.lit(UNKNOWN)).alias("name"),
        F.coalesce("entity_domain", F.lit(UNKNOWN)).alias("website"),
        "employees", "last_funding", "total_raised", "valuation",
        "headcount_1y", "sales_1y", "headcount_180d", "web_1y", "web_180d", "sales_180d",
        "headcount_2y", "engineering_1y", "operations_1y", "followers_1y",
        decode_date(p("funding_date")).alias("funding_date"),
        decode_date(p("founded_date")).alias("founded_date"),
        decode_last_round(p("last_round")).alias("last_round"),
        decode_status(p("status")).alias("status"),
        decode_country(p("hq_country")).alias("hq_country"),
        decode_multiselect(p("business_model"), ", ").alias("business_model"),
        decode_multiselect(p("end_market"), ", ", market=True).alias("end_market"),
        decode_multiselect(p("investors"), "; ").alias("investors"),
        decode_text(p("workforce")).alias("workforce"),
        invalid.alias("invalid_metrics"),
        junk.alias("junk_metrics"),
        *keep,
    )


CANDIDATE_COLUMNS = (
    "row_id", "org_id", "name", "website", "employees", "last_funding", "total_raised", "valuation",
    "headcount_1y", "sales_1y", "headcount_180d", "web_1y", "web_180d", "sales_180d", "headcount_2y",
    "engineering_1y", "operations_1y", "followers_1y", "funding_date", "founded_date", "last_round",
    "status", "hq_country", "business_model", "end_market", "investors", "workforce", "invalid_metrics",
)


def candidates_full(entries: DataFrame) -> DataFrame:
    """Typed candidates plus ``junk_metrics``, the fields that are absent or unreadable."""
    return candidates_from_pivot(latest_pivot(entries))


def ingest_candidates(entries: DataFrame) -> DataFrame:
    """One typed candidate row per list entry, from its latest fetch."""
    return candidates_full(entries).select(*CANDIDATE_COLUMNS)


def number_states(entries: DataFrame) -> DataFrame:
    """Long form of the numeric decode: one row per (entry, numeric field)."""
    num = decode_numbers(latest_pivot(entries))
    stack = ", ".join(f"'{n}', `{n}`, `{n}__state`" for n in C.NUMERIC_FIELDS)
    return num.selectExpr("entry_id as row_id",
                          f"stack({len(C.NUMERIC_FIELDS)}, {stack}) as (metric, value, state)")


#: Pages whose entries are counted together before pages are told apart.
PAGES_PER_GROUP = 4_096


def page_offsets(per_page: DataFrame, page: str = "page_no", n: str = "n") -> DataFrame:
    """``offset``: how many entries stand on all earlier pages, for each page and its number of entries.

    Groups of pages are summed up first, so no task orders more than one row per
    group or the pages of one group.
    """
    grouped = per_page.select(page, n, F.floor(F.col(page) / PAGES_PER_GROUP).alias("_group"))
    totals = grouped.groupBy("_group").agg(F.sum(n).alias("_total"))
    starts = totals.select("_group", (F.sum("_total").over(Window.orderBy("_group")) - F.col("_total")).alias("_start"))
    in_group = F.sum(n).over(Window.partitionBy("_group").orderBy(page)) - F.col(n)
    return grouped.withColumn("_before", in_group).join(starts, "_group").select(
        page, (F.col("_start") + F.col("_before")).alias("offset"))


def following_pages(pages: DataFrame, page: str = "page_no") -> DataFrame:
    """``following``: the next greater page number for each distinct one, null for the last.

    As in ``page_offsets``, no task orders more than the pages of one group.
    """
    grouped = pages.select(page, F.floor(F.col(page) / PAGES_PER_GROUP).alias("_group")).distinct()
    firsts = grouped.groupBy("_group").agg(F.min(page).alias("_first"))
    later = firsts.select("_group", F.lead("_first").over(Window.orderBy("_group")).alias("_later"))
    in_group = F.lead(page).over(Window.partitionBy("_group").orderBy(page))
    return grouped.withColumn("_next", in_group).join(later, "_group").select(
        page, F.coalesce("_next", "_later").alias("following"))


def with_list_pos(df: DataFrame, page: str = "page_no", slot: str = "page_pos") -> DataFrame:
    """Add ``list_pos``: the 0-based rank of (page, slot) over the whole list.

    The rank inside a page is a window over that page only; the entries of earlier
    pages are added to it.
    """
    per_page = df.groupBy(page).agg(F.count(F.lit(1)).alias("n"))
    offsets = page_offsets(per_page, page).withColumnRenamed("offset", "_offset")
    in_page = F.rank().over(Window.partitionBy(page).orderBy(slot)) - 1
    return (df.join(offsets, page)
            .withColumn("list_pos", (F.col("_offset") + in_page).cast("long")).drop("_offset"))


FIRM_COLUMNS = ("list_pos", "row_id", "org_id", "name", "website", "status")


def ingest_firms(firm_entries: DataFrame) -> DataFrame:
    """One row per investor-firm list row with its list position and priority status."""
    return firms_full(firm_entries).select(*FIRM_COLUMNS)


def firms_full(firm_entries: DataFrame) -> DataFrame:
    """Firms plus ``has_name``: whether the stored name was present (before ``Unknown``)."""
    raw = firm_entries.select("*", last_value(F.col("entity.fields"), C.FIRM_STATUS_FIELD).alias("_status"))
    base = parse_columns(raw, ["_status"]).select(
        F.col("entity.name").isNotNull().alias("has_name"),
        "page_no", "page_pos",
        F.col("entry_id").alias("row_id"),
        F.col("entity.id").alias("org_id"),
        F.coalesce(F.col("entity.name"), F.lit(UNKNOWN)).alias("name"),
        F.coalesce(F.col("entity.domain"), F.lit(UNKNOWN)).alias("website"),
        decode_status(parsed("_status")).alias("status"),
    )
    return with_list_pos(base).select(*FIRM_COLUMNS, "has_name")


def priority_filter(firms: DataFrame, rules: C.MatchingRules = C.DEFAULT.matching) -> DataFrame:
    """Firms whose status is exactly one of the priority labels."""
    return firms.where(F.col("status").isin(*rules.priority_labels))


def _id_is(field_id: str):
    return lambda f: f["id"] == F.lit(field_id)


def entry_field_audit(entries: DataFrame) -> DataFrame:
    """Per configured field: entries where it is absent, duplicated, null or unparseable."""
    ids = [f for f, _ in C.CANDIDATE_FIELDS]
    counts = [F.size(F.filter(F.col("entity.fields"), _id_is(fid))).alias(f"n_{field_column(fid)}") for fid in ids]
    per_row = entries.select("entry_id", "fetched_at", "page_no", "page_pos",
                             *[last_value(F.col("entity.fields"), fid).alias(field_column(fid)) for fid in ids],
                             *counts)
    latest = latest_by_key(per_row)
    stack = ", ".join(f"'{fid}', `n_{field_column(fid)}`, `{field_column(fid)}`" for fid in ids)
    long = latest.selectExpr(f"stack({len(ids)}, {stack}) as (field, n, value)")
    v = J.parse(F.col("value"))
    return (long.groupBy("field").agg(
        F.count_if(F.col("n") == 0).alias("n_absent"),
        F.count_if(F.col("n") >= 2).alias("n_duplicated"),
        F.count_if(F.col("value").isNotNull() & J.is_object(v) & J.is_json_null(J.path(v, "$.data"))).alias("n_null"),
        F.count_if(F.col("value").isNotNull() & v.isNull()).alias("n_unparseable"),
    ))


def null_entity_rejects(entries: DataFrame) -> DataFrame:
    """Latest fetches whose entity id is null, with a reason, for quarantine."""
    latest = latest_by_key(entries.select("entry_id", "fetched_at", "page_no", "page_pos",
                                          F.col("entity.id").alias("org_id"),
                                          F.col("entity.name").alias("name")))
    return latest.where(F.col("org_id").isNull()).withColumn("reason", F.lit("null_entity_id"))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def share_parts(workforce: Column) -> Column:
    """The counted parts of ``Country: n (p%); ...`` text as (country, pct) structs.

    Parts lacking ``:``, ``(`` or ``)`` are skipped. A percent that does not read as
    a number is null.
    """
    counted = F.filter(F.split(workforce, ";"), lambda p: p.contains(":") & p.contains("(") & p.contains(")"))
    return F.transform(counted, lambda p: F.struct(
        strip_ws(F.substring_index(p, ":", 1)).alias("country"),
        to_number(F.replace(F.substring_index(
            F.substring(p, F.instr(p, "(") + 1, 1 << 30), ")", 1), F.lit("%"), F.lit(""))).alias("pct")))


def has_bad_share(parts: Column) -> Column:
    """True when a counted part's percent does not read as a number."""
    return F.exists(parts, lambda x: x["pct"].isNull())


def last_shares(parts: Column) -> Column:
    """The parts without those whose country comes again: a repeated country keeps its last percent.

    ``parts`` is looked at once per part, so it must be a column or a value of ``with_value``.
    """
    return F.filter(parts, lambda x, i: ~F.exists(
        F.slice(parts, i + 2, 1 << 30), lambda y: y["country"] == x["country"]))


def workforce_shares(candidates: DataFrame) -> DataFrame:
    """Per-country percentage shares parsed from each candidate's workforce text.

    A text with any counted part whose percent does not read as a number gives
    no rows. Per-row parsing and an explode: no shuffle.
    """
    shares = with_value(share_parts(F.col("workforce")), lambda parts: F.when(~has_bad_share(parts), last_shares(parts)))
    return candidates.select("row_id", F.inline(shares))


def investor_mentions(candidates: DataFrame, drop_placeholders: bool = True,
                      rules: C.MatchingRules = C.DEFAULT.matching) -> DataFrame:
    """One row per investor mention: split on ``;``, trimmed, with its position."""
    exploded = candidates.select("row_id", F.posexplode(F.split(F.col("investors"), ";")).alias("pos", "raw"))
    out = exploded.select("row_id", F.col("pos").cast("int"), strip_ws(F.col("raw")).alias("investor"))
    if drop_placeholders:
        return out.where(~F.lower(F.col("investor")).isin(*rules.placeholder_investors))
    return out.where(F.col("investor") != "")
