"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes, over views named after the landed tables, the rows
that the query of the same name returns. They are written independently of
the Spark code, as plain set-based SQL, and serve as test oracles: the tests
run both and compare. Shared steps (the latest fetch of each entry, the typed
candidates, the simple stage model) are common table expressions reused by
several constants.
"""

from __future__ import annotations

# White space as Python's ``str.strip`` sees it, for RE2.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A plain decimal number: optional sign, digits, optional fraction and exponent.
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _json(x: str) -> str:
    return f"(CASE WHEN json_valid({x}) THEN ({x})::JSON END)"


# Candidate-list field ids and the column each fills, in field order.
_FIELDS = [
    ("7310021", "employees"), ("7310022", "last_funding"), ("7310023", "total_raised"),
    ("7310024", "valuation"), ("7310031", "headcount_1y"), ("7310032", "headcount_180d"),
    ("7310033", "headcount_2y"), ("7310034", "web_1y"), ("7310035", "web_180d"),
    ("7310036", "sales_1y"), ("7310037", "sales_180d"), ("7310038", "followers_1y"),
    ("7310039", "engineering_1y"), ("7310040", "operations_1y"), ("7310041", "funding_date"),
    ("7310042", "founded_date"), ("7310051", "business_model"), ("7310052", "hq_country"),
    ("7310053", "investors"), ("7310054", "status"), ("7310055", "last_round"),
    ("7310056", "end_market"), ("7310057", "workforce"),
]
_NUMERIC = [c for _, c in _FIELDS[:14]]
_GROWTH = ["headcount_1y", "sales_1y", "headcount_180d", "web_1y", "web_180d", "sales_180d",
           "headcount_2y", "engineering_1y", "operations_1y", "followers_1y"]
_METRICS = ["headcount_1y", "sales_1y", "headcount_180d", "web_1y", "web_180d", "last_funding",
            "total_raised", "valuation", "employees", "days_since_funding", "sales_180d", "headcount_2y",
            "engineering_1y", "operations_1y", "followers_1y", "days_since_founded"]
_TRAINING = {"last_funding": "last_funding_total", "total_raised": "funding_total",
             "valuation": "last_round_post_val", "employees": "headcount"}


def _last(fields: str, fid: str) -> str:
    return f"list_filter({fields}, lambda f: f.id = 'field-{fid}')[-1].value"


LATEST_PIVOT = (
    "latest_pivot AS (SELECT entry_id AS row_id, fetched_at, entity.id AS org_id, entity.name AS entity_name, "
    "entity.domain AS entity_domain, "
    + ", ".join(f"{_last('entity.fields', fid)} AS f{fid}" for fid, _ in _FIELDS)
    + " FROM org_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC) = 1)"
)


def _scalar_data(t: str) -> str:
    j = _json(t)
    return f"(CASE WHEN json_type({j}) = 'ARRAY' THEN {j}->'$[0].data' ELSE {j}->'$.data' END)"


def _scalar_state(t: str) -> str:
    d = _scalar_data(t)
    j = _json(t)
    text = _strip(f"({d}->>'$')")
    ok = (f"((json_type({d}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(({d})::DOUBLE)) "
          f"OR (json_type({d}) = 'VARCHAR' AND regexp_full_match({text}, '{_NUM}')))")
    return (f"(CASE WHEN {j} IS NULL THEN 'absent' WHEN json_type({d}) = 'NULL' THEN 'null' "
            f"WHEN {ok} THEN 'ok' ELSE 'junk' END)")


def _scalar_value(t: str) -> str:
    text = _strip(f"({_scalar_data(t)}->>'$')")
    return f"(CASE WHEN {_scalar_state(t)} = 'ok' THEN TRY_CAST({text} AS DOUBLE) END)"


def _last_round(t: str) -> str:
    j = _json(t)
    return (f"(CASE WHEN json_type({j}) = 'OBJECT' AND json_exists({j}, '$.text') THEN {j}->>'$.text' "
            f"WHEN json_type({j}, '$.data') = 'OBJECT' AND json_exists({j}, '$.data.text') THEN {j}->>'$.data.text' "
            f"ELSE 'N/A' END)")


def _join_items(arr: str, sep: str, skip_textless: bool) -> str:
    items = f"list_filter(json_extract({arr}, '$[*]'), lambda x: json_type(x) = 'OBJECT')"
    if skip_textless:
        items = f"list_filter({items}, lambda x: x->>'$.text' IS NOT NULL)"
    texts = f"list_transform({items}, lambda x: coalesce(x->>'$.text', 'N/A'))"
    return f"(CASE WHEN len({texts}) > 0 THEN array_to_string({texts}, '{sep}') ELSE 'N/A' END)"


def _multiselect(t: str, sep: str, market: bool) -> str:
    j = _json(t)
    if market:
        single = (f"coalesce(CASE WHEN json_type({j}, '$.data') = 'OBJECT' THEN {j}->>'$.data.text' END, "
                  f"CASE WHEN json_type({j}) = 'OBJECT' THEN {j}->>'$.text' END, 'N/A')")
    else:
        single = f"coalesce(CASE WHEN json_type({j}) = 'OBJECT' THEN {j}->>'$.text' END, 'N/A')"
    return (f"(CASE WHEN json_type({j}) = 'ARRAY' THEN {_join_items(j, sep, market)} "
            f"WHEN json_type({j}) = 'OBJECT' AND json_type({j}, '$.data') = 'ARRAY' "
            f"THEN {_join_items(f"{j}->'$.data'", sep, market)} ELSE {single} END)")


def _status(t: str) -> str:
    j = _json(t)
    items = f"list_filter(json_extract({j}, '$.data[*]'), lambda x: json_type(x) = 'OBJECT')"
    texts = (f"list_transform({items}, lambda x: CASE WHEN json_exists(x, '$.text') "
             f"THEN coalesce(x->>'$.text', '') ELSE 'N/A' END)")
    return (f"(CASE WHEN json_type({j}, '$.data') = 'OBJECT' THEN "
            f"(CASE WHEN json_exists({j}, '$.data.text') THEN {j}->>'$.data.text' ELSE 'N/A' END) "
            f"WHEN json_type({j}, '$.data') = 'ARRAY' THEN array_to_string({texts}, ', ') ELSE 'N/A' END)")


def _country(t: str) -> str:
    j = _json(t)
    return (f"(CASE WHEN json_type({j}, '$.data') = 'OBJECT' THEN "
            f"(CASE WHEN json_exists({j}, '$.data.country') THEN {j}->>'$.data.country' ELSE 'N/A' END) "
            f"WHEN json_type({j}, '$.data') IS NOT NULL AND json_type({j}, '$.data') <> 'NULL' THEN {j}->>'$.data' "
            f"ELSE 'N/A' END)")


def _local_date(t: str) -> str:
    j = _json(t)
    s = f"({j}->>'$.data')"
    inst = (f"strftime(timezone('America/Los_Angeles', "
            f"(try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP) AT TIME ZONE 'UTC'), '%m/%d/%Y')")
    return (f"(CASE WHEN json_type({j}, '$.data') = 'NULL' THEN '' "
            f"WHEN json_type({j}, '$.data') = 'VARCHAR' THEN (CASE WHEN regexp_full_match({s}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"AND try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN {inst} ELSE {s} END) "
            f"ELSE 'N/A' END)")


def _workforce(t: str) -> str:
    j = _json(t)
    return (f"(CASE WHEN json_type({j}, '$.data') IS NULL THEN 'N/A' WHEN json_type({j}, '$.data') <> 'NULL' "
            f"THEN {j}->>'$.data' END)")


CANDIDATES = (
    LATEST_PIVOT + ", candidates AS (SELECT row_id, org_id, coalesce(entity_name, 'Unknown') AS name, "
    "coalesce(entity_domain, 'Unknown') AS website, "
    + ", ".join(f"{_scalar_value('f' + fid)} AS {c}" for fid, c in _FIELDS[:14]) + ", "
    + f"{_local_date('f7310041')} AS funding_date, {_local_date('f7310042')} AS founded_date, "
    + f"{_last_round('f7310055')} AS last_round, {_status('f7310054')} AS status, "
    + f"{_country('f7310052')} AS hq_country, {_multiselect('f7310051', ', ', False)} AS business_model, "
    + f"{_multiselect('f7310056', ', ', True)} AS end_market, {_multiselect('f7310053', '; ', False)} AS investors, "
    + f"{_workforce('f7310057')} AS workforce, "
    + "list_filter([" + ", ".join(f"CASE WHEN {_scalar_state('f' + fid)} <> 'ok' THEN '{c}' END"
                                  for fid, c in _FIELDS[:14]) + "], lambda x: x IS NOT NULL) AS invalid_metrics, "
    + "list_filter([" + ", ".join(f"CASE WHEN {_scalar_state('f' + fid)} IN ('absent', 'junk') THEN '{c}' END"
                                  for fid, c in _FIELDS[:14]) + "], lambda x: x IS NOT NULL) AS junk_metrics "
    + "FROM latest_pivot)"
)

_CAND_COLS = ("row_id, org_id, name, website, employees, last_funding, total_raised, valuation, "
              + ", ".join(_GROWTH)
              + ", funding_date, founded_date, last_round, status, hq_country, business_model, end_market, "
                "investors, workforce, invalid_metrics")

entry_flatten = """
SELECT entry_id AS row_id, entity.id AS org_id, coalesce(entity.name, 'Unknown') AS name,
       coalesce(entity.domain, 'Unknown') AS website, page_no, page_pos, fetched_at
FROM org_entries
"""

field_pivot = f"WITH {LATEST_PIVOT} SELECT row_id, " + ", ".join(f"f{fid}" for fid, _ in _FIELDS) + " FROM latest_pivot"

dropdown_decode = f"WITH {LATEST_PIVOT} SELECT row_id, {_last_round('f7310055')} AS last_round FROM latest_pivot"

multiselect_decode = (
    f"WITH {LATEST_PIVOT} SELECT row_id, {_multiselect('f7310051', ', ', False)} AS business_model, "
    f"{_multiselect('f7310056', ', ', True)} AS end_market, {_multiselect('f7310053', '; ', False)} AS investors "
    "FROM latest_pivot"
)

scalar_decode = (
    f"WITH {LATEST_PIVOT} "
    + " UNION ALL ".join(
        f"SELECT row_id, '{c}' AS metric, {_scalar_value('f' + fid)} AS value, {_scalar_state('f' + fid)} AS state "
        f"FROM latest_pivot" for fid, c in _FIELDS[:14])
)

utc_to_local_date = (
    f"WITH {LATEST_PIVOT} SELECT row_id, {_local_date('f7310041')} AS funding_date, "
    f"{_local_date('f7310042')} AS founded_date FROM latest_pivot"
)

ingest_candidates = f"WITH {CANDIDATES} SELECT {_CAND_COLS} FROM candidates"

_PARTS = f"""
parts AS (
  SELECT row_id, ord, p,
         {_strip("split_part(p, ':', 1)")} AS country,
         {_number("replace(regexp_extract(p, '^[^(]*\\(([^)]*)\\)', 1), '%', '')")} AS pct
  FROM (SELECT row_id, unnest(pl) AS p, unnest(range(len(pl))) AS ord
        FROM (SELECT row_id, list_transform(string_split(workforce, ';'), lambda x: {_strip('x')}) AS pl
              FROM candidates WHERE workforce IS NOT NULL))
  WHERE contains(p, ':') AND contains(p, '(') AND contains(p, ')')
),
bad AS (SELECT DISTINCT row_id FROM parts WHERE pct IS NULL),
shares AS (
  SELECT row_id, country, pct FROM parts WHERE row_id NOT IN (SELECT row_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY row_id, country ORDER BY ord DESC) = 1
)"""

workforce_shares = f"WITH {CANDIDATES}, {_PARTS} SELECT row_id, country, pct FROM shares"

_PIECES = f"""
pieces AS (
  SELECT row_id, (ord - 1)::INTEGER AS pos, {_strip('piece')} AS investor
  FROM (SELECT row_id, unnest(string_split(investors, ';')) AS piece,
               unnest(range(1, len(string_split(investors, ';')) + 1)) AS ord
        FROM candidates WHERE investors IS NOT NULL)
)"""

investor_explode = (
    f"WITH {CANDIDATES}, {_PIECES} SELECT row_id, pos, investor FROM pieces "
    "WHERE lower(investor) NOT IN ('', 'n/a', 'unknown')"
)

FIRMS = f"""
firms AS (
  SELECT (rank() OVER (ORDER BY page_no, page_pos) - 1)::BIGINT AS list_pos, entry_id AS row_id,
         entity.id AS org_id, coalesce(entity.name, 'Unknown') AS name,
         coalesce(entity.domain, 'Unknown') AS website, entity.name IS NOT NULL AS has_name,
         {_status(_last('entity.fields', '7310090'))} AS status
  FROM firm_entries
)"""

ingest_firms = f"WITH {FIRMS} SELECT list_pos, row_id, org_id, name, website, status FROM firms"

priority_filter = (
    f"WITH {FIRMS} SELECT list_pos, row_id, org_id, name, website, status FROM firms "
    "WHERE status IN ('Low Priority', 'Medium Priority', 'High Priority')"
)

entry_field_audit = (
    "WITH latest AS (SELECT entity.fields AS fields FROM org_entries "
    "QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC) = 1) "
    + " UNION ALL ".join(
        f"SELECT 'field-{fid}' AS field, "
        f"count(*) FILTER (WHERE len(list_filter(fields, lambda f: f.id = 'field-{fid}')) = 0) AS n_absent, "
        f"count(*) FILTER (WHERE len(list_filter(fields, lambda f: f.id = 'field-{fid}')) >= 2) AS n_duplicated, "
        f"count(*) FILTER (WHERE json_type({_json(_last('fields', fid))}) = 'OBJECT' "
        f"AND json_type({_json(_last('fields', fid))}, '$.data') = 'NULL') AS n_null, "
        f"count(*) FILTER (WHERE {_last('fields', fid)} IS NOT NULL AND NOT json_valid({_last('fields', fid)})) "
        f"AS n_unparseable FROM latest" for fid, _ in _FIELDS)
)

def quantiles(src: str, keys: list[str], value: str, qs: list[float], names: list[str]) -> str:
    """Exact quantiles per group with NumPy's interpolation, as a SELECT over ``src``."""
    k = ", ".join(keys)
    cols = []
    for q, name in zip(qs, names):
        pos = f"((n - 1)::DOUBLE * {q!r}::DOUBLE)"
        a = f"max({value}) FILTER (WHERE r = floor({pos}))"
        b = f"max({value}) FILTER (WHERE r = least(floor({pos}) + 1, n - 1))"
        t = f"({pos} - floor({pos}))"
        if q == 0.5:
            cols.append(f"CASE WHEN any_value(n) % 2 = 0 THEN ({a} + {b}) / 2.0 ELSE {a} END AS {name}")
        else:
            cols.append(f"CASE WHEN any_value({t}) = 0 THEN {a} WHEN any_value({t}) >= 0.5 "
                        f"THEN {b} - ({b} - {a}) * (1.0 - any_value({t})) "
                        f"ELSE {a} + ({b} - {a}) * any_value({t}) END AS {name}")
    return (f"SELECT {k}, any_value(n) AS n, {', '.join(cols)} FROM ("
            f"SELECT {k}, {value}, row_number() OVER (PARTITION BY {k} ORDER BY {value}) - 1 AS r, "
            f"count(*) OVER (PARTITION BY {k}) AS n FROM {src} WHERE {value} IS NOT NULL) GROUP BY {k}")


# --- training exemplars ------------------------------------------------------------


def _date(x: str, min_year: bool = True) -> str:
    """Mixed-format calendar date; a four-digit year before 2000 gives null when ``min_year``."""
    s = _strip(x)
    iso = f"try_strptime({s}, '%Y-%m-%d')::DATE"
    slash4 = f"try_strptime({s}, '%m/%d/%Y')::DATE"
    y2 = f"TRY_CAST(regexp_extract({s}, '/([0-9]{{2}})$', 1) AS INTEGER)"
    slash2 = (f"try_strptime(regexp_extract({s}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/)', 1) || "
              f"CAST(CASE WHEN {y2} < 69 THEN {y2} + 2000 ELSE {y2} + 1900 END AS VARCHAR), '%m/%d/%Y')::DATE")
    long_ = f"try_strptime({s}, '%B %d, %Y')::DATE"
    short = f"try_strptime({s}, '%d %b %Y')::DATE"
    y4 = f"TRY_CAST(regexp_extract({s}, '([0-9]{{4}})', 1) AS INTEGER)"
    parsed = (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {iso} "
              f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN {slash4} "
              f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN {slash2} "
              f"WHEN regexp_full_match({s}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN {long_} "
              f"WHEN regexp_full_match({s}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN {short} END)")
    if not min_year:
        return parsed
    return f"(CASE WHEN {y4} < 2000 THEN NULL ELSE {parsed} END)"


def _founded(year_text: str, evaluated: str) -> str:
    s = _strip(year_text)
    as_year = f"TRY_CAST(trunc({_number(year_text)}) AS INTEGER)"
    d = (f"(CASE WHEN {_number(year_text)} IS NOT NULL THEN "
         f"(CASE WHEN {as_year} BETWEEN 1 AND 9999 THEN make_date({as_year}, 1, 1) END) "
         f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({s}, '%Y-%m-%d')::DATE END)")
    return f"(CASE WHEN year({d}) >= 1900 AND year({d}) <= year({evaluated}) THEN {d} END)"


numeric_coerce = (
    "SELECT row_ord, "
    + ", ".join(f"{_number(c)} AS {c}" for c in
                ["headcount", "last_funding_total", "funding_total", "last_round_post_val", "headcount_1y",
                 "sales_1y", "headcount_180d", "web_1y", "web_180d", "sales_180d", "headcount_2y",
                 "engineering_1y", "operations_1y", "followers_1y"])
    + " FROM exemplars"
)

days_since_funding = (
    f"SELECT row_ord, CAST(date_diff('day', {_date('last_funding_date')}, {_date('date_evaluated')}) AS INTEGER) "
    "AS days FROM exemplars"
)

days_since_founded = (
    f"SELECT row_ord, CAST(date_diff('day', {_founded('founded_year', _date('date_evaluated'))}, "
    f"{_date('date_evaluated')}) AS INTEGER) AS days FROM exemplars"
)

_STAGE = ("CASE WHEN upper(last_funding_type) IN ('SEED', 'PRE_SEED') THEN 'SEED' "
          "WHEN upper(last_funding_type) = 'SERIES_A' THEN 'SERIES_A' "
          "WHEN upper(last_funding_type) = 'SERIES_B' THEN 'SERIES_B' END")

training_cohorts = f"SELECT row_ord, stage FROM (SELECT row_ord, {_STAGE} AS stage FROM exemplars) WHERE stage IS NOT NULL"


def _metric_value(m: str) -> str:
    if m == "days_since_funding":
        return f"CAST(date_diff('day', {_date('last_funding_date')}, {_date('date_evaluated')}) AS DOUBLE)"
    if m == "days_since_founded":
        return (f"CAST(date_diff('day', {_founded('founded_year', _date('date_evaluated'))}, "
                f"{_date('date_evaluated')}) AS DOUBLE)")
    return _number(_TRAINING.get(m, m))


EXEMPLAR_LONG = (
    "exemplar_long AS ("
    + " UNION ALL ".join(
        f"SELECT row_ord, {_STAGE} AS stage, '{m}' AS metric, {i}::INTEGER AS metric_ord, {_metric_value(m)} AS value "
        f"FROM exemplars WHERE {_STAGE} IS NOT NULL" for i, m in enumerate(_METRICS, start=1))
    + ")"
)

exemplar_long = f"WITH {EXEMPLAR_LONG} SELECT row_ord, stage, metric, metric_ord, value FROM exemplar_long"

_IMPUTED = f"""
medians AS ({quantiles("exemplar_long", ["stage", "metric"], "value", [0.5], ["med"])}),
imputed AS (
  SELECT e.row_ord, e.stage, e.metric, coalesce(e.value, m.med) AS value_filled
  FROM exemplar_long e JOIN medians m USING (stage, metric)
)"""

median_impute = f"WITH {EXEMPLAR_LONG}, {_IMPUTED} SELECT row_ord, stage, metric, value_filled FROM imputed"

standardize = f"""WITH {EXEMPLAR_LONG}, {_IMPUTED}
SELECT row_ord, stage, metric,
       CASE WHEN sd = 0 THEN 0.0 ELSE (value_filled - mu) / sd END AS z
FROM (SELECT *, avg(value_filled) OVER (PARTITION BY stage, metric) AS mu,
             stddev_pop(value_filled) OVER (PARTITION BY stage, metric) AS sd FROM imputed)
"""

STAGE_MODEL = f"""
stage_model AS (
  SELECT stage, metric, metric_ord, round_even(p5 * 100, 0) / 100 AS p5,
         round_even(median * 100, 0) / 100 AS median, round_even(p95 * 100, 0) / 100 AS p95,
         1.0::DOUBLE AS weight, row_number() OVER (PARTITION BY stage ORDER BY metric_ord) <= 9 AS is_top
  FROM ({quantiles("exemplar_long", ["stage", "metric", "metric_ord"], "value", [0.05, 0.5, 0.95],
                   ["p5", "median", "p95"])})
)"""

stage_model = (f"WITH {EXEMPLAR_LONG}, {STAGE_MODEL} "
               "SELECT stage, metric, metric_ord, p5, median, p95, weight, is_top FROM stage_model")

# --- locations and the field-value store -------------------------------------------

CURRENT_LOCATIONS = f"""
current_locations AS (
  SELECT org_id, city, state, lookup_status, looked_up_at, n_lookups FROM (
    SELECT org_id, nullif({_strip('city')}, '') AS city, nullif({_strip('state')}, '') AS state,
           lookup_status, looked_up_at, count(*) OVER (PARTITION BY org_id) AS n_lookups,
           row_number() OVER (PARTITION BY org_id ORDER BY looked_up_at DESC,
                              nullif({_strip('city')}, '') DESC NULLS LAST,
                              nullif({_strip('state')}, '') DESC NULLS LAST,
                              lookup_status DESC NULLS LAST) AS rn
    FROM org_locations)
  WHERE rn = 1
)"""

current_locations = (f"WITH {CURRENT_LOCATIONS} "
                     "SELECT org_id, city, state, lookup_status, looked_up_at, n_lookups FROM current_locations")

report_date_stamp = """
SELECT org_id, looked_up_at,
       strftime(timezone('America/Los_Angeles', looked_up_at), '%B') || ' ' ||
       CAST(day(timezone('America/Los_Angeles', looked_up_at)) AS VARCHAR) ||
       CASE WHEN day(timezone('America/Los_Angeles', looked_up_at)) IN (1, 21, 31) THEN 'st'
            WHEN day(timezone('America/Los_Angeles', looked_up_at)) IN (2, 22) THEN 'nd'
            WHEN day(timezone('America/Los_Angeles', looked_up_at)) IN (3, 23) THEN 'rd' ELSE 'th' END || ' ' ||
       strftime(timezone('America/Los_Angeles', looked_up_at), '%Y') AS label
FROM org_locations
"""

field_value_counts = """
SELECT field_id, sum(n)::BIGINT AS n_values, count(*)::BIGINT AS n_entities,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS n_multi, sum(n_null)::BIGINT AS n_null
FROM (SELECT field_id, entity_id, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null
      FROM field_values GROUP BY field_id, entity_id)
GROUP BY field_id
"""

orphan_field_values = """
SELECT value_id, field_id, entity_id, value, updated_at FROM field_values
WHERE entity_id NOT IN (SELECT entity.id FROM org_entries WHERE entity.id IS NOT NULL
                        UNION SELECT entity.id FROM firm_entries WHERE entity.id IS NOT NULL)
"""

SCORE_TARGETS = f"""
score_targets AS (
  SELECT entity_id, printf('%.2f', round_even(max({_number('value')}) * 100, 0) / 100) AS new_value
  FROM field_values WHERE field_id = 6100101 AND {_number('value')} IS NOT NULL GROUP BY entity_id
)"""

replace_single_value = f"""WITH {SCORE_TARGETS}
SELECT 'delete' AS op, entity_id, field_id, value_id, value FROM field_values
WHERE field_id = 6100101 AND entity_id IN (SELECT entity_id FROM score_targets)
UNION ALL
SELECT 'insert', entity_id, 6100101::BIGINT, NULL::BIGINT, new_value FROM score_targets
"""

replace_multi_value = f"""
SELECT 'delete' AS op, entity_id, field_id, value_id, value FROM field_values WHERE field_id = 6100103
UNION ALL
SELECT DISTINCT 'insert', entity_id, 6100103::BIGINT, NULL::BIGINT, upper({_strip('value')})
FROM field_values WHERE field_id = 6100103 AND upper({_strip('value')}) <> ''
"""

field_values_snapshot = f"""WITH {SCORE_TARGETS}
SELECT value_id, field_id, entity_id, value, updated_at FROM field_values
WHERE NOT (field_id = 6100101 AND entity_id IN (SELECT entity_id FROM score_targets))
UNION ALL
SELECT NULL::BIGINT, 6100101::BIGINT, entity_id, new_value, NULL::TIMESTAMPTZ FROM score_targets
"""

# --- scoring against the simple stage model ---------------------------------------

_STAGE_OF = ("CASE WHEN contains(upper(last_round), 'SEED') THEN 'SEED' "
             "WHEN contains(upper(last_round), 'SERIES_B') OR contains(upper(last_round), 'SERIES B') "
             "THEN 'SERIES_B' ELSE 'SERIES_A' END")

_METRIC_ROWS = ", ".join(f"('{m}', {i})" for i, m in enumerate(_METRICS, start=1))


def _x(m: str) -> str:
    """A candidate's input to the curve of metric ``m``."""
    if m == "last_funding":
        return ("CASE WHEN s.stage = 'SEED' AND (s.last_funding IS NULL OR s.last_funding = 0) "
                "THEN s.total_raised ELSE s.last_funding END")
    if m in ("days_since_funding", "days_since_founded"):
        col = "s.funding_date" if m == "days_since_funding" else "s.founded_date"
        return (f"CAST(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                f"THEN date_diff('day', try_strptime({col}, '%m/%d/%Y')::DATE, DATE '2025-09-01') END AS DOUBLE)")
    return f"s.{m}"


def _clamp(x: str) -> str:
    return f"greatest(0.0, least(1.0, {x}))"


_TENT = (f"CASE WHEN x IS NULL THEN 0.0 WHEN x <= m THEN "
         f"{_clamp('1.0 - (m - x) / (CASE WHEN m - lo = 0 THEN 1e-9 ELSE m - lo END)')} "
         f"ELSE {_clamp('1.0 - (x - m) / (CASE WHEN hi - m = 0 THEN 1e-9 ELSE hi - m END)')} END")
_LOWER = ("CASE WHEN x IS NULL THEN 0.0 WHEN x <= m THEN 1.0 - 0.4 * power(CASE WHEN m = lo THEN 0.0 ELSE "
          f"{_clamp('(x - lo) / (m - lo)')} END, 2) WHEN x <= hi THEN 0.6 * (hi - x) / (hi - m) ELSE 0.0 END")
_RAMP = "CASE WHEN x IS NULL THEN 0.0 WHEN x >= hi THEN 1.0 WHEN x <= lo THEN 0.0 ELSE (x - lo) / (hi - lo) END"
_REFLECTED = _TENT.replace("x", "(2 * m - x)").replace("(2 * m - (2 * m - x))", "x")


def _raw(m: str) -> str:
    if m in _GROWTH:
        return _RAMP
    if m == "total_raised":
        return _LOWER
    if m == "valuation":
        return f"CASE WHEN x > 0 THEN {_LOWER} ELSE 0.0 END"
    if m == "employees":
        return _TENT
    if m == "last_funding":
        return f"CASE WHEN x > 0 THEN {_TENT} ELSE 0.0 END"
    if m == "days_since_funding":
        return f"CASE WHEN x IS NULL THEN 0.0 ELSE {_REFLECTED} END"
    return "CASE WHEN x IS NOT NULL AND x >= lo AND x <= hi THEN 1.0 ELSE 0.0 END"


SCORED = (
    f"{CANDIDATES}, {EXEMPLAR_LONG}, {STAGE_MODEL},\n"
    f"metrics AS (SELECT * FROM (VALUES {_METRIC_ROWS}) t(metric, metric_ord)),\n"
    "resolved AS (\n"
    "  SELECT st.stage, mt.metric, mt.metric_ord, coalesce(o.p5, d.p5, 0.0) AS p5,\n"
    "         coalesce(o.median, d.median, 0.0) AS median, coalesce(o.p95, d.p95, 0.0) AS p95,\n"
    "         coalesce(o.weight, d.weight, 1.0) AS weight, coalesce(o.is_top, d.is_top, false) AS is_top\n"
    "  FROM (VALUES ('SEED'), ('SERIES_A'), ('SERIES_B')) st(stage) CROSS JOIN metrics mt\n"
    "  LEFT JOIN stage_model o ON o.stage = st.stage AND o.metric = mt.metric\n"
    "  LEFT JOIN stage_model d ON d.stage = 'SERIES_A' AND d.metric = mt.metric),\n"
    f"staged AS (SELECT *, {_STAGE_OF} AS stage FROM candidates),\n"
    "inputs AS (\n"
    "  SELECT s.row_id, s.stage, r.metric, r.metric_ord, r.p5 AS lo, r.median AS m, r.p95 AS hi, r.weight AS w,\n"
    "         r.is_top, list_contains(s.junk_metrics, r.metric) AS junk,\n"
    "         CASE r.metric " + " ".join(f"WHEN '{m}' THEN {_x(m)}" for m in _METRICS) + " END AS x\n"
    "  FROM staged s JOIN resolved r USING (stage)),\n"
    "raws AS (\n"
    "  SELECT *, CASE metric " + " ".join(f"WHEN '{m}' THEN {_raw(m)}" for m in _METRICS) + " END AS raw\n"
    "  FROM inputs),\n"
    "points AS (\n"
    "  SELECT *, CASE WHEN metric = 'days_since_founded' THEN raw * 10.0\n"
    f"              WHEN junk AND metric IN ({', '.join(repr(g) for g in _GROWTH)}) THEN NULL\n"
    "              ELSE raw * 10.0 * w END AS points,\n"
    "         CASE WHEN metric = 'valuation' THEN NOT coalesce(x > 0, false)\n"
    "              ELSE x IS NULL OR x = 0 END AS missing\n"
    "  FROM raws),\n"
    "possible AS (\n"
    "  SELECT row_id, 20.0 + sum(CASE WHEN metric IN ('days_since_funding', 'days_since_founded') THEN 10.0 * w\n"
    "                                 WHEN metric = 'valuation' AND missing THEN 0.0\n"
    "                                 WHEN is_top AND missing AND NOT junk THEN 0.0\n"
    "                                 ELSE 10.0 * w END) AS possible\n"
    "  FROM points GROUP BY row_id),\n"
    "simple AS (\n"
    "  SELECT s.row_id, s.last_round,\n"
    "         CASE WHEN bool_or(p.points IS NULL) THEN NULL WHEN any_value(q.possible) <= 0 THEN 0.0\n"
    "              ELSE 100.0 * sum(p.points) / any_value(q.possible) END AS score\n"
    "  FROM staged s JOIN points p USING (row_id) JOIN possible q USING (row_id)\n"
    "  GROUP BY s.row_id, s.last_round)"
)

stage_assign = f"WITH {CANDIDATES} SELECT row_id, {_STAGE_OF} AS stage FROM candidates"

round_gate = f"""WITH {CANDIDATES}, gate AS (
  SELECT row_id, CASE WHEN upper(last_round) = 'VENTURE_UNKNOWN' THEN 'venture_unknown'
                      WHEN last_round IS NOT NULL AND NOT (contains(upper(last_round), 'PRE_SEED')
                           OR contains(upper(last_round), 'SEED') OR contains(upper(last_round), 'SERIES_A')
                           OR contains(upper(last_round), 'SERIES_B')) THEN 'invalid_round' END AS reason
  FROM candidates)
SELECT row_id, reason IS NOT NULL AS gated, reason FROM gate"""

benchmark_join = f"WITH {SCORED} SELECT row_id, metric, stage, lo AS p5, m AS median, hi AS p95, w AS weight FROM inputs"

score_higher_better = (f"WITH {SCORED} SELECT row_id, metric, raw FROM raws "
                       f"WHERE metric IN ({', '.join(repr(g) for g in _GROWTH)})")

score_lower_better = f"WITH {SCORED} SELECT row_id, metric, raw FROM raws WHERE metric IN ('total_raised', 'valuation')"

score_near_median = f"WITH {SCORED} SELECT row_id, metric, raw FROM raws WHERE metric IN ('employees', 'last_funding')"

score_recency = (f"WITH {SCORED} SELECT row_id, CAST(x AS INTEGER) AS days, raw FROM raws "
                 "WHERE metric = 'days_since_funding'")

score_age_band = (f"WITH {SCORED} SELECT row_id, CAST(x AS INTEGER) AS age, raw * 10.0 AS points, raw FROM raws "
                  "WHERE metric = 'days_since_founded'")

small_company_penalty = (f"WITH {SCORED} SELECT row_id, CASE WHEN x IS NOT NULL AND x < lo THEN -50.0 ELSE 0.0 END "
                         "AS points FROM inputs WHERE metric = 'employees'")

missing_flags = (f"WITH {SCORED} SELECT row_id, metric, missing, junk FROM points "
                 f"WHERE metric IN ({', '.join(repr(c) for c in _NUMERIC)})")

possible_points = f"WITH {SCORED} SELECT row_id, possible FROM possible"

weighted_subscores = f"WITH {SCORED} SELECT row_id, metric, points FROM points"

raw_score_rescale = (f"WITH {SCORED} SELECT row_id, metric, CASE WHEN points IS NULL THEN NULL ELSE raw * 10.0 END "
                     "AS raw10 FROM points")

simple_score = f"WITH {SCORED} SELECT row_id, last_round, score FROM simple"

_COHORT = f"cohort AS (SELECT * FROM simple WHERE lower({_strip('last_round')}) IN ('seed', 'series a', 'series b'))"

threshold_cohort = f"WITH {SCORED}, {_COHORT} SELECT row_id, last_round, score FROM cohort"

_DIST = (f"{_COHORT}, dist AS (SELECT 'score' AS variable, q.p5, q.p25, q.median, q.p75, q.p95, e.min, e.max "
         f"FROM ({quantiles('(SELECT score FROM cohort)', ['1'], 'score', [0.05, 0.25, 0.5, 0.75, 0.95], ['p5', 'p25', 'median', 'p75', 'p95'])}) q "
         "CROSS JOIN (SELECT min(score) AS min, max(score) AS max FROM cohort) e)")

# --- points that do not come from metrics --------------------------------------------

_EUROPE = ("'Austria', 'Belgium', 'Croatia', 'Czech Republic', 'France', 'Germany', 'Ireland', 'Italy', 'Netherlands', "
           "'Poland', 'Portugal', 'Slovakia', 'Slovenia', 'Spain', 'Switzerland', 'Ukraine'")
_HOME_STAFF = "'United States', 'USA', 'U.S.A.', 'Israel', 'Canada', 'United Kingdom', 'UK', 'U.K.'"

_EXTRA = f"""{_PARTS}, staff AS (
  SELECT row_id, coalesce(sum(pct) FILTER (WHERE country IN ({_HOME_STAFF})), 0) AS home,
         coalesce(sum(pct) FILTER (WHERE country = 'India'), 0) AS india,
         coalesce(sum(pct) FILTER (WHERE country NOT IN ({_HOME_STAFF})), 0) AS others
  FROM shares GROUP BY row_id),
extra AS (
  SELECT c.row_id,
    CASE hq_country WHEN 'United States' THEN 10.0 WHEN 'Israel' THEN 6.0 WHEN 'Canada' THEN 6.0
      WHEN 'United Kingdom' THEN 4.0 WHEN 'Australia' THEN 4.0 WHEN 'UK' THEN 4.0 ELSE 0.0 END::DOUBLE AS location_bonus,
    CASE WHEN hq_country IS NULL OR hq_country IN ('United States', 'Israel', 'Canada', 'United Kingdom') THEN 0.0
      WHEN hq_country IN ({_EUROPE}) THEN -25.0 ELSE -50.0 END::DOUBLE AS location_penalty,
    CASE WHEN contains(lower(business_model), 'vertical saas') THEN 10.0 ELSE 0.0 END::DOUBLE AS business_model_bonus,
    CASE WHEN workforce IS NULL OR workforce = 'N/A' THEN 0.0
      WHEN regexp_full_match(workforce, '\\s*') OR c.row_id IN (SELECT row_id FROM bad) THEN -50.0
      WHEN home <= 35 AND (india >= 40 OR others >= 70) THEN -50.0 ELSE 0.0 END::DOUBLE AS workforce_penalty,
    CASE WHEN total_raised >= 45000000 OR valuation >= 175 OR (last_funding > 25000000
      AND upper(last_round) IN ('PRE_SEED', 'SEED', 'SERIES_A', 'SERIES_B')) THEN -100.0 ELSE 0.0 END::DOUBLE
      AS oversize_penalty
  FROM candidates c LEFT JOIN staff USING (row_id))"""

_SMALL = ("small AS (SELECT row_id, CASE WHEN x < lo THEN -50.0 ELSE 0.0 END AS small_company_penalty "
          "FROM inputs WHERE metric = 'employees')")

location_rules = f"WITH {CANDIDATES}, {_EXTRA} SELECT row_id, location_bonus AS bonus, location_penalty AS penalty FROM extra"
business_model_bonus = f"WITH {CANDIDATES}, {_EXTRA} SELECT row_id, business_model_bonus AS points FROM extra"
workforce_penalty = f"WITH {CANDIDATES}, {_EXTRA} SELECT row_id, workforce_penalty AS points FROM extra"
oversize_penalty = f"WITH {CANDIDATES}, {_EXTRA} SELECT row_id, oversize_penalty AS points FROM extra"

# Watch-listed investors: the first three named firms of the list, and the three after them.
_FLAGS = (
    f"{FIRMS}, {_PIECES}, tiers AS (SELECT name, CASE WHEN i <= 3 THEN -100.0 ELSE -1.0 END AS raw FROM (\n"
    "  SELECT name, row_number() OVER (ORDER BY list_pos, row_id) AS i FROM firms WHERE has_name) WHERE i <= 6),\n"
    "flags AS (SELECT c.row_id, coalesce(min(t.raw), 0.0)::DOUBLE AS raw FROM candidates c LEFT JOIN pieces p USING (row_id)\n"
    "  LEFT JOIN tiers t ON t.name = p.investor AND p.investor <> '' GROUP BY c.row_id)"
)
investor_flag = f"WITH {CANDIDATES}, {_FLAGS} SELECT row_id, raw FROM flags"

_EXTRA_NAMES = ["location_bonus", "business_model_bonus", "workforce_penalty", "oversize_penalty"]
_QUARTILES = (["variable"], "v", [0.05, 0.25, 0.5, 0.75, 0.95], ["p5", "p25", "median", "p75", "p95"])

score_distribution = (
    f"WITH {SCORED}, {_COHORT}, {_EXTRA}, {_SMALL}, long AS (SELECT 'score' AS variable, score AS v FROM cohort\n"
    "  UNION ALL SELECT metric, points FROM points JOIN cohort USING (row_id)\n"
    "  UNION ALL SELECT 'small_company_penalty', small_company_penalty FROM small JOIN cohort USING (row_id)\n"
    + "".join(f"  UNION ALL SELECT '{c}', {c} FROM extra JOIN cohort USING (row_id)\n" for c in _EXTRA_NAMES)
    + f"), q AS ({quantiles('long', *_QUARTILES)}), "
    "e AS (SELECT variable, min(v) AS min, max(v) AS max FROM long GROUP BY variable) "
    "SELECT variable, e.min, q.p5, q.p25, q.median, q.p75, q.p95, e.max FROM q JOIN e USING (variable)"
)

raw_score_thresholds = (
    f"WITH {SCORED}, {_COHORT}, {_EXTRA}, {_SMALL}, {_FLAGS}, long AS (\n"
    "  SELECT metric AS variable, CASE WHEN points IS NOT NULL THEN raw * 10.0 END AS v FROM points JOIN cohort USING (row_id)\n"
    "  UNION ALL SELECT 'small_company_penalty', small_company_penalty FROM small JOIN cohort USING (row_id)\n"
    "  UNION ALL SELECT 'location_penalty', location_penalty / 10 FROM extra JOIN cohort USING (row_id)\n"
    "  UNION ALL SELECT 'investor_flag', raw FROM flags JOIN cohort USING (row_id)\n"
    + "".join(f"  UNION ALL SELECT '{c}', {c} FROM extra JOIN cohort USING (row_id)\n" for c in _EXTRA_NAMES)
    + f") SELECT variable, p75 FROM ({quantiles('long', ['variable'], 'v', [0.75], ['p75'])})"
)

_BANDS = (f"{_DIST}, bands AS (SELECT s.row_id, s.score, CASE WHEN s.score IS NULL THEN 'BAD' "
          "WHEN s.score >= d.p75 THEN 'GOOD' WHEN s.score >= d.p75 - 10 THEN 'MIDDLE' ELSE 'BAD' END AS band "
          "FROM simple s CROSS JOIN dist d)")

band_relative = f"WITH {SCORED}, {_BANDS} SELECT row_id, band FROM bands"

_DRIVERS = (
    f"{_BANDS}, cands AS (SELECT p.row_id, p.metric, p.points, b.band,\n"
    "  row_number() OVER (PARTITION BY p.row_id ORDER BY p.points DESC, p.metric) AS rt,\n"
    "  row_number() OVER (PARTITION BY p.row_id ORDER BY p.points ASC, p.metric) AS rb,\n"
    "  count(*) OVER (PARTITION BY p.row_id) AS nc\n"
    "  FROM points p JOIN bands b USING (row_id)\n"
    "  WHERE p.metric NOT IN ('employees', 'days_since_founded') AND p.points IS NOT NULL),\n"
    "drivers AS (\n"
    "  SELECT row_id, rt AS rank, metric, points FROM cands WHERE band = 'GOOD' AND rt <= 3\n"
    "  UNION ALL SELECT row_id, rb, metric, points FROM cands WHERE band = 'BAD' AND rb <= 3\n"
    "  UNION ALL SELECT row_id, rt, metric, points FROM cands WHERE band = 'MIDDLE' AND rt <= 2\n"
    "  UNION ALL SELECT row_id, 3, metric, points FROM cands WHERE band = 'MIDDLE' AND rb = 1 AND nc >= 3)"
)

score_drivers = f"WITH {SCORED}, {_DRIVERS} SELECT row_id, CAST(rank AS INTEGER) AS rank, metric, points FROM drivers"

_EXPLAIN = (
    f"{_DRIVERS}, explained AS (\n"
    "  SELECT b.row_id, 'Score is ' || CASE WHEN b.score IS NULL THEN 'nan' ELSE printf('%.1f', b.score) END\n"
    "         || ' => ' || b.band || '. ' || CASE b.band WHEN 'GOOD' THEN 'Top 3 drivers'\n"
    "         WHEN 'MIDDLE' THEN '2 top + 1 bottom' ELSE 'Lowest 3 drivers' END || ': ' ||\n"
    "         coalesce(string_agg(d.metric || ' => ' || CASE WHEN d.points >= 0 THEN '+' ELSE '-' END\n"
    "                  || printf('%.2f', abs(d.points)) || ' pts', '; ' ORDER BY d.rank), '') AS explanation\n"
    "  FROM bands b LEFT JOIN drivers d USING (row_id) GROUP BY b.row_id, b.score, b.band)"
)

explain_relative = f"WITH {SCORED}, {_EXPLAIN} SELECT row_id, explanation FROM explained"

_TOP = ("top AS (SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.row_id) AS INTEGER) AS rank, s.row_id, "
        "c.org_id, s.score FROM simple s JOIN candidates c USING (row_id) WHERE s.score IS NOT NULL "
        "ORDER BY s.score DESC, s.row_id LIMIT 200)")

top_companies = f"WITH {SCORED}, {_TOP} SELECT rank, row_id, org_id, score FROM top"

_ENRICHED = (
    f"{_TOP}, {CURRENT_LOCATIONS}, enriched AS (SELECT t.rank, t.row_id, "
    "CASE WHEN t.org_id IS NOT NULL THEN l.city END AS city, CASE WHEN t.org_id IS NOT NULL THEN l.state END AS state, "
    "CASE WHEN t.org_id IS NULL THEN 'bad_id' WHEN l.org_id IS NULL THEN 'missing' ELSE l.lookup_status END "
    "AS lookup_status FROM top t LEFT JOIN current_locations l ON l.org_id = t.org_id)"
)

location_enrich = f"WITH {SCORED}, {_ENRICHED} SELECT rank, row_id, city, state, lookup_status FROM enriched"

city_counts = (f"WITH {SCORED}, {_ENRICHED} SELECT city, count(*)::BIGINT AS n FROM enriched "
               "WHERE city IS NOT NULL GROUP BY city")

state_counts = (f"WITH {SCORED}, {_ENRICHED} SELECT state, count(*)::BIGINT AS n FROM enriched "
                "WHERE state IS NOT NULL GROUP BY state")

investor_counts = (
    f"WITH {SCORED}, {_TOP}, {_PIECES} SELECT investor, count(*)::BIGINT AS n FROM pieces "
    "WHERE row_id IN (SELECT row_id FROM top) AND lower(investor) NOT IN ('', 'n/a', 'unknown') "
    "GROUP BY investor HAVING count(*) >= 2"
)

high_scorers_by_round = f"""WITH {SCORED}, {_DIST}, counts AS (
  SELECT CASE WHEN s.last_round IN ('N/A', '') THEN 'Unknown/Not Specified'
              WHEN s.last_round = 'VENTURE_UNKNOWN' THEN 'SERIES_A' ELSE s.last_round END AS label,
         count(*)::BIGINT AS n
  FROM simple s CROSS JOIN dist d WHERE s.score >= d.p75 AND s.last_round IS NOT NULL GROUP BY 1)
SELECT label, n FROM counts UNION ALL SELECT 'TOTAL', coalesce(sum(n), 0)::BIGINT FROM counts"""

# --- investor matching -------------------------------------------------------------

_SUFFIXES = ["capital", "ventures", "venture partners", "partners", "vc", "venture capital", "fund", "equity",
             "management", "group"]


def _base(x: str) -> str:
    out = x
    for suffix in _SUFFIXES:
        out = f"regexp_replace({out}, '\\s+{suffix}$', '')"
    return _strip(out)


_MATCH = (
    f"{FIRMS}, {_PIECES},\n"
    "ment AS (SELECT row_id, investor AS name, lower(investor) AS lname FROM pieces WHERE investor <> ''),\n"
    "pf AS (SELECT row_id AS firm_row_id, list_pos, name AS firm_name, lower(name) AS flname FROM firms\n"
    "       WHERE status IN ('Low Priority', 'Medium Priority', 'High Priority') AND has_name),\n"
    f"al AS (SELECT DISTINCT lower({_strip('abbreviation')}) AS abbr, lower({_strip('expansion')}) AS expansion "
    "FROM name_aliases),\n"
    "m_exact AS (SELECT DISTINCT row_id, firm_row_id FROM ment JOIN pf ON lname = flname),\n"
    f"m_base AS (SELECT DISTINCT row_id, firm_row_id FROM ment JOIN pf ON {_base('lname')} = {_base('flname')} "
    f"AND {_base('lname')} <> ''),\n"
    "m_alias AS (SELECT DISTINCT row_id, firm_row_id FROM ment JOIN pf ON EXISTS (SELECT 1 FROM al WHERE\n"
    "  (lname = abbr AND contains(flname, expansion)) OR (flname = abbr AND contains(lname, expansion)))),\n"
    "m_contains AS (SELECT DISTINCT row_id, firm_row_id FROM ment JOIN pf ON\n"
    "  (contains(lname, flname) AND length(flname) > 3) OR (contains(flname, lname) AND length(lname) > 3)),\n"
    "conn AS (SELECT row_id, string_agg(firm_name, '; ' ORDER BY list_pos) AS connections FROM (\n"
    "  SELECT DISTINCT m.row_id, m.firm_row_id, pf.list_pos, pf.firm_name FROM (\n"
    "    SELECT * FROM m_exact UNION SELECT * FROM m_base UNION SELECT * FROM m_alias UNION SELECT * FROM m_contains) m\n"
    "  JOIN pf USING (firm_row_id)) GROUP BY row_id)"
)

match_exact = f"WITH {CANDIDATES}, {_MATCH} SELECT row_id, firm_row_id FROM m_exact"
match_base_name = f"WITH {CANDIDATES}, {_MATCH} SELECT row_id, firm_row_id FROM m_base"
match_alias = f"WITH {CANDIDATES}, {_MATCH} SELECT row_id, firm_row_id FROM m_alias"
match_contains = f"WITH {CANDIDATES}, {_MATCH} SELECT row_id, firm_row_id FROM m_contains"

investor_connections = (f"WITH {CANDIDATES}, {_MATCH} SELECT c.row_id, conn.connections "
                        "FROM candidates c LEFT JOIN conn USING (row_id)")

_OFFICIAL = (
    f"{_EXPLAIN}, {_MATCH}, official AS (\n"
    "  SELECT c.row_id, c.org_id, c.name, c.website, round_even(s.score * 100, 0) / 100 AS score, e.explanation,\n"
    "         c.status, c.investors, conn.connections\n"
    "  FROM candidates c LEFT JOIN simple s USING (row_id) LEFT JOIN explained e USING (row_id)\n"
    "  LEFT JOIN conn USING (row_id))"
)

official_report = (f"WITH {SCORED}, {_OFFICIAL} SELECT row_id, org_id, name, website, score, explanation, status, "
                   "investors, connections FROM official")

writeback_rows = f"""WITH {SCORED}, {_OFFICIAL}
SELECT org_id AS entity_id, 6100101::BIGINT AS field_id, printf('%.2f', score) AS value
FROM official WHERE org_id IS NOT NULL AND score IS NOT NULL
UNION ALL
SELECT org_id, 6100102::BIGINT, explanation FROM official WHERE org_id IS NOT NULL AND explanation IS NOT NULL
UNION ALL
SELECT org_id, 6100103::BIGINT, piece FROM (
  SELECT row_id, org_id, list_distinct(list_filter(list_transform(string_split(connections, ';'),
         lambda p: {_strip('p')}), lambda p: p <> '')) AS pcs
  FROM official WHERE org_id IS NOT NULL AND connections IS NOT NULL), unnest(pcs) AS t(piece)"""

firm_portfolios = f"""WITH {SCORED}, {_DIST}, {_MATCH}, pairs AS (
  SELECT * FROM m_exact UNION SELECT * FROM m_base UNION SELECT * FROM m_alias UNION SELECT * FROM m_contains)
SELECT f.row_id AS firm_row_id, f.name, f.status, count(s.row_id)::BIGINT AS n_candidates,
       count(*) FILTER (WHERE s.score >= (SELECT p75 FROM dist))::BIGINT AS n_high, max(s.score) AS best_score,
       (list(s.row_id ORDER BY s.score DESC, s.row_id) FILTER (WHERE s.score IS NOT NULL))[1] AS best_row_id
FROM firms f LEFT JOIN pairs p ON p.firm_row_id = f.row_id LEFT JOIN simple s ON s.row_id = p.row_id
WHERE f.status IN ('Low Priority', 'Medium Priority', 'High Priority') GROUP BY f.row_id, f.name, f.status"""

_SAME = (f"CASE WHEN field_id = 6100101 AND {_number('value')} IS NOT NULL THEN {_number('value')}::VARCHAR "
         "ELSE 'text ' || value END")

writeback_reconciliation = f"""WITH rows AS ({writeback_rows}),
new AS (SELECT entity_id, field_id, count(*) AS n_new, list_sort(list(same)) AS new_values FROM (
  SELECT DISTINCT entity_id, field_id, value, {_SAME} AS same FROM rows) GROUP BY entity_id, field_id),
stored AS (SELECT entity_id, field_id, count(*) AS n_stored, list_sort(list(coalesce({_SAME}, 'null'))) AS old_values
  FROM field_values GROUP BY entity_id, field_id)
SELECT entity_id, field_id, n_new, coalesce(n_stored, 0) AS n_stored,
       CASE WHEN n_stored IS NULL THEN 'missing' WHEN new_values = old_values THEN 'current' ELSE 'outdated' END AS status
FROM new LEFT JOIN stored USING (entity_id, field_id)"""

BY_QUERY: dict[str, str] = {
    "location_rules": location_rules,
    "business_model_bonus": business_model_bonus,
    "workforce_penalty": workforce_penalty,
    "oversize_penalty": oversize_penalty,
    "investor_flag": investor_flag,
    "raw_score_thresholds": raw_score_thresholds,
    "firm_portfolios": firm_portfolios,
    "writeback_reconciliation": writeback_reconciliation,
    "entry_flatten": entry_flatten,
    "field_pivot": field_pivot,
    "dropdown_decode": dropdown_decode,
    "multiselect_decode": multiselect_decode,
    "scalar_decode": scalar_decode,
    "utc_to_local_date": utc_to_local_date,
    "ingest_candidates": ingest_candidates,
    "workforce_shares": workforce_shares,
    "investor_explode": investor_explode,
    "ingest_firms": ingest_firms,
    "priority_filter": priority_filter,
    "entry_field_audit": entry_field_audit,
    "numeric_coerce": numeric_coerce,
    "days_since_funding": days_since_funding,
    "days_since_founded": days_since_founded,
    "training_cohorts": training_cohorts,
    "exemplar_long": exemplar_long,
    "median_impute": median_impute,
    "standardize": standardize,
    "stage_model": stage_model,
    "current_locations": current_locations,
    "report_date_stamp": report_date_stamp,
    "field_value_counts": field_value_counts,
    "orphan_field_values": orphan_field_values,
    "replace_single_value": replace_single_value,
    "replace_multi_value": replace_multi_value,
    "field_values_snapshot": field_values_snapshot,
    "stage_assign": stage_assign,
    "round_gate": round_gate,
    "benchmark_join": benchmark_join,
    "score_higher_better": score_higher_better,
    "score_lower_better": score_lower_better,
    "score_near_median": score_near_median,
    "score_recency": score_recency,
    "score_age_band": score_age_band,
    "small_company_penalty": small_company_penalty,
    "missing_flags": missing_flags,
    "possible_points": possible_points,
    "weighted_subscores": weighted_subscores,
    "raw_score_rescale": raw_score_rescale,
    "simple_score": simple_score,
    "threshold_cohort": threshold_cohort,
    "score_distribution": score_distribution,
    "band_relative": band_relative,
    "score_drivers": score_drivers,
    "explain_relative": explain_relative,
    "top_companies": top_companies,
    "location_enrich": location_enrich,
    "city_counts": city_counts,
    "state_counts": state_counts,
    "investor_counts": investor_counts,
    "high_scorers_by_round": high_scorers_by_round,
    "match_exact": match_exact,
    "match_base_name": match_base_name,
    "match_alias": match_alias,
    "match_contains": match_contains,
    "investor_connections": investor_connections,
    "official_report": official_report,
    "writeback_rows": writeback_rows,
}

_POINT_LABELS = {
    "headcount_1y": "1 Year Headcount Growth", "sales_1y": "1 Year Sales Growth",
    "headcount_180d": "180d Headcount Growth", "web_1y": "1 Year Web Traffic Growth",
    "web_180d": "180d Web Traffic Growth", "last_funding": "Last Funding Amount", "total_raised": "Total Raised",
    "valuation": "Last Round Valuation", "employees": "Total Employees", "days_since_funding": "Last Fundraise Date",
    "sales_180d": "180d Sales Growth", "headcount_2y": "2 Year Headcount Growth",
    "engineering_1y": "1 Year Engineering Headcount Growth", "operations_1y": "1 Year Operations Headcount Growth",
    "followers_1y": "1 Year Linkedin Followers Growth", "days_since_founded": "Founded Year",
}

score_column_distribution = (
    f"WITH {SCORED}, {_COHORT}, long AS ("
    "SELECT 'score' AS variable, score AS v FROM cohort UNION ALL "
    "SELECT CASE p.metric " + " ".join(f"WHEN '{m}' THEN '{lab} Score'" for m, lab in _POINT_LABELS.items())
    + " END, p.points FROM points p JOIN cohort USING (row_id)), "
    f"q AS ({quantiles('long', ['variable'], 'v', [0.05, 0.25, 0.5, 0.75, 0.95], ['p5', 'p25', 'median', 'p75', 'p95'])}), "
    "e AS (SELECT variable, min(v) AS min, max(v) AS max FROM long GROUP BY variable) "
    "SELECT variable, e.min, q.p5, q.p25, q.median, q.p75, q.p95, e.max FROM q JOIN e USING (variable)"
)
BY_QUERY["score_column_distribution"] = score_column_distribution
