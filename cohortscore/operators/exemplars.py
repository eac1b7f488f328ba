"""Cleaning the training exemplars: numbers, day counts, stages and long form.

The exemplar file arrives with every value as text. These are per-row
projections (no shuffle); the long form is an ``unpivot`` of the wide rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import dates as D
from ..functions.text import strip_ws, to_number
from .guards import require_rows


def numeric_coerce(exemplars: DataFrame) -> DataFrame:
    """The fourteen numeric text columns as doubles; junk and infinities become null."""
    return exemplars.select("row_ord", *[to_number(F.col(c)).alias(c) for c in C.TRAINING_NUMERIC_COLUMNS])


def evaluation_date(exemplars: DataFrame) -> Column:
    return D.parse_mixed_date(F.col("date_evaluated"))


def funding_days(col_funding: Column, col_evaluated: Column) -> Column:
    return F.datediff(D.parse_mixed_date(col_evaluated), D.parse_mixed_date(col_funding))


def founded_days(col_founded: Column, col_evaluated: Column) -> Column:
    ev = D.parse_mixed_date(col_evaluated)
    return F.datediff(ev, D.founding_date(col_founded, ev))


def days_since_funding(exemplars: DataFrame) -> DataFrame:
    """Whole days from the last funding date to the evaluation date."""
    return exemplars.select("row_ord", funding_days(F.col("last_funding_date"), F.col("date_evaluated"))
                            .cast("int").alias("days"))


def days_since_founded(exemplars: DataFrame) -> DataFrame:
    """Company age in days at evaluation."""
    return exemplars.select("row_ord", founded_days(F.col("founded_year"), F.col("date_evaluated"))
                            .cast("int").alias("days"))


def stage_of(label: Column, rules: C.ScoringRules = C.DEFAULT.rules) -> Column:
    """Calibration stage from the upper-cased (not trimmed) round label, or null."""
    up = F.upper(label)
    expr = None
    for raw, stage in rules.training_stage_labels:
        expr = F.when(up == raw, F.lit(stage)) if expr is None else expr.when(up == raw, F.lit(stage))
    return expr


def training_cohorts(exemplars: DataFrame) -> DataFrame:
    """Exemplars of a calibration stage, with that stage; other rounds are dropped."""
    return (exemplars.select("row_ord", stage_of(F.col("last_funding_type")).alias("stage"))
            .where(F.col("stage").isNotNull()))


def wide_metrics(exemplars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every exemplar with its stage (null for other rounds) and the sixteen metrics as numbers (model names).

    Columns named in ``keep`` stay; ``_ev`` among them is the evaluation date.

    Dates are parsed in a first projection and differenced in a second, so each
    text is parsed once and each generated method stays small.
    """
    dated = exemplars.select(
        "*", D.parse_mixed_date(F.col("date_evaluated")).alias("_ev"),
        D.parse_mixed_date(F.col("last_funding_date")).alias("_fund"))
    dated = dated.withColumn("_founded", D.founding_date(F.col("founded_year"), F.col("_ev")))
    cols = []
    for m in C.METRICS:
        if m.name == "days_since_funding":
            c = F.datediff("_ev", "_fund")
        elif m.name == "days_since_founded":
            c = F.datediff("_ev", "_founded")
        else:
            c = to_number(F.col(m.training_column))
        cols.append(c.cast("double").alias(m.name))
    return dated.select("row_ord", stage_of(F.col("last_funding_type")).alias("stage"), *keep, *cols)


def staged_wide(exemplars: DataFrame) -> DataFrame:
    """The exemplars of a calibration stage with their sixteen metrics."""
    return wide_metrics(exemplars).where(F.col("stage").isNotNull())


def typed_exemplars(exemplars: DataFrame) -> DataFrame:
    """One typed row per line of the training file, other rounds included.

    ``null_columns`` and ``blank_columns`` name the file's columns whose text is
    null, or empty after trimming.
    """
    def named(test) -> Column:
        texts = [F.when(test(F.col(c).cast("string")), F.lit(c)) for c in exemplars.columns]
        return F.array_compact(F.array(*texts))

    marked = exemplars.select("*", named(lambda c: c.isNull()).alias("null_columns"),
                              named(lambda c: strip_ws(c) == "").alias("blank_columns"))
    typed = wide_metrics(marked, ("company_name", "_ev", "null_columns", "blank_columns"))
    return typed.select("row_ord", "company_name", "stage", F.col("_ev").alias("evaluated_on"), *C.METRIC_NAMES,
                        "null_columns", "blank_columns")


def to_long(wide: DataFrame, keys: list[str], value_name: str = "value",
            metrics: tuple[str, ...] = C.METRIC_NAMES) -> DataFrame:
    """Unpivot metric columns into (keys..., metric, metric_ord, value)."""
    ords = {m.name: m.ord for m in C.METRICS}
    long = wide.unpivot(keys, list(metrics), "metric", value_name)
    ord_expr = F.element_at(F.create_map(*[x for n in metrics for x in (F.lit(n), F.lit(ords[n]))]),
                            F.col("metric"))
    return long.withColumn("metric_ord", ord_expr.cast("int"))


def exemplar_long(exemplars: DataFrame) -> DataFrame:
    """One row per (staged exemplar, metric) with the cleaned value."""
    return to_long(staged_wide(exemplars), ["row_ord", "stage"]).select(
        "row_ord", "stage", "metric", "metric_ord", "value")


def training_file_audit(exemplars: DataFrame) -> DataFrame:
    """Per text column of the training file: null, blank, junk and usable counts.

    Each value is classified once in a projection (the dates parsed once per
    row), then one grouped count over the classified long form.
    """
    names = list(C.TRAINING_NUMERIC_COLUMNS) + ["last_funding_date", "founded_year"]
    dated = exemplars.select(*[F.col(c) for c in names],
                             D.parse_mixed_date(F.col("date_evaluated")).alias("_ev"))
    dated = dated.select("*", D.parse_mixed_date(F.col("last_funding_date")).alias("_fund"),
                         D.founding_date(F.col("founded_year"), F.col("_ev")).alias("_founded"))

    def state(name: str, usable: Column) -> Column:
        raw = F.col(name)
        return (F.when(raw.isNull(), F.lit("null"))
                .when(strip_ws(raw) == "", F.lit("blank"))
                .when(F.coalesce(usable, F.lit(False)), F.lit("ok"))
                .otherwise(F.lit("junk")).alias(name))

    ev_ok = F.col("_ev").isNotNull()
    states = [state(c, to_number(F.col(c)).isNotNull()) for c in C.TRAINING_NUMERIC_COLUMNS]
    states += [state("last_funding_date", ev_ok & F.col("_fund").isNotNull()),
               state("founded_year", ev_ok & F.col("_founded").isNotNull())]
    long = dated.select(*states).unpivot([], names, "column_name", "state")
    counts = long.groupBy("column_name").agg(
        *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("null", "blank", "junk", "ok")])
    return counts.select("column_name", "n_null", "n_blank", "n_junk", "n_ok")


def require_usable_numeric(audit: DataFrame) -> DataFrame:
    """Fail when no numeric column of the training file has a usable value.

    An empty file fails too.
    """
    usable = audit.where(F.col("column_name").isin(*C.TRAINING_NUMERIC_COLUMNS) & (F.col("n_ok") > 0))
    return require_rows(audit, usable, "no usable numeric column in the training file")
