"""Thresholds, bands, explanations and summary reports over scored candidates.

The threshold is one aggregate over the cohort, attached to every candidate
as a scalar subquery (evaluated once, no join). Drivers are picked per row
with ``array_sort`` and ``slice`` over that row's points, so explanations
never shuffle the candidates. Top-k uses ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import config as C
from ..functions.dates import ordinal_date_label
from ..functions.text import fixed_decimals, round_half_even, strip_ws
from .entries import CANDIDATE_COLUMNS, investor_mentions
from .guards import require_rows
from .quantiles import exact_quantiles

RULES = C.DEFAULT.rules
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def threshold_cohort(scores: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """Candidates whose trimmed, lower-cased round is a threshold label; fails when empty."""
    label = F.lower(strip_ws(F.col("last_round")))
    cohort = scores.where(label.isin(*rules.threshold_cohort_labels))
    return require_rows(cohort, cohort, "the threshold cohort is empty")


def score_threshold(cohort: DataFrame, score: str = "score") -> float | None:
    """The cohort's 75th-percentile score, or None when every score is null."""
    keyed = cohort.select(F.lit("score").alias("variable"), F.col(score).cast("double").alias("value"))
    row = exact_quantiles(keyed, ["variable"], "value", [0.75], ["p75"]).first()
    return None if row is None else row["p75"]


#: What a candidate's total is made of beside the points of its metrics.
EXTRA_POINTS = ("location_bonus", "business_model_bonus", "workforce_penalty", "oversize_penalty",
                "small_company_penalty")


def score_distribution(cohort: DataFrame) -> DataFrame:
    """Min, p5, p25, median, p75, p95 and max of the score and everything that makes it up.

    ``cohort`` has the score, the points of every metric and the columns in ``EXTRA_POINTS``.
    """
    columns = ["score", *(f"pts__{m}" for m in C.METRIC_NAMES), *EXTRA_POINTS]
    return column_distribution(cohort, columns, ["score", *C.METRIC_NAMES, *EXTRA_POINTS])


def raw_score_columns(scored: DataFrame, flags: DataFrame) -> DataFrame:
    """row_id and the 23 raw scores on the scale of the raw-score report, zero to ten for metrics.

    ``flags`` holds each candidate's watch-list flag. A metric without points has no
    raw score either.
    """
    metrics = [F.when(F.col(f"pts__{m}").isNotNull(), F.col(f"raw__{m}") * 10.0).alias(m) for m in C.METRIC_NAMES]
    extra = [(F.col("location_penalty") / 10).alias("location_penalty"), *EXTRA_POINTS]
    return (scored.select("row_id", *metrics, *extra)
            .join(flags.select("row_id", F.col("raw").alias("investor_flag")), "row_id"))


RAW_SCORES = (*C.METRIC_NAMES, "location_bonus", "location_penalty", "business_model_bonus", "workforce_penalty",
              "oversize_penalty", "small_company_penalty", "investor_flag")


def raw_score_thresholds(raw_scores: DataFrame) -> DataFrame:
    """The 75th percentile of each raw score; one without any value gives no row."""
    long = raw_scores.select(*RAW_SCORES).unpivot([], list(RAW_SCORES), "variable", "value")
    return exact_quantiles(long, ["variable"], "value", [0.75], ["p75"]).select("variable", "p75")


def column_distribution(cohort: DataFrame, columns: list[str], labels: list[str] | None = None) -> DataFrame:
    """Min, p5, p25, median, p75, p95 and max of each listed numeric column over the cohort.

    The columns are unpivoted into (variable, value), so every column shares
    one exact-quantile pass; a column whose values are all null gives no row.
    """
    labels = labels or columns
    wide = cohort.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, labels)])
    long = wide.unpivot([], list(labels), "variable", "_v")
    names = ["p5", "p25", "median", "p75", "p95"]
    q = exact_quantiles(long, ["variable"], "_v", list(QUANTILES), names)
    ext = long.groupBy("variable").agg(F.min("_v").alias("min"), F.max("_v").alias("max"))
    return q.join(ext, "variable").select("variable", "min", *names, "max")


def approx_score_distribution(cohort: DataFrame, score: str = "score", variable: str = "score",
                              accuracy: int = 10000) -> DataFrame:
    """As ``score_distribution`` with percentiles within a rank error of n / accuracy."""
    vals = cohort.where(F.col(score).isNotNull())
    p = F.percentile_approx(score, list(QUANTILES), accuracy)
    agg = vals.agg(F.count(F.lit(1)).alias("_n"), F.min(score).alias("min"), p.alias("_p"),
                   F.max(score).alias("max"))
    return agg.where(F.col("_n") > 0).select(
        F.lit(variable).alias("variable"), F.col("min").cast("double"),
        *[F.col("_p")[i].alias(n) for i, n in enumerate(("p5", "p25", "median", "p75", "p95"))],
        F.col("max").cast("double"))


def band_col(score: Column, threshold: Column, rules: C.ScoringRules = RULES) -> Column:
    return (F.when(score.isNull(), F.lit("BAD"))
            .when(score >= threshold, F.lit("GOOD"))
            .when(score >= threshold - rules.relative_middle_gap, F.lit("MIDDLE"))
            .otherwise(F.lit("BAD")))


DRIVER_METRICS = tuple(m for m in C.METRIC_NAMES if m not in ("employees", "days_since_founded"))


def drivers_col(band: Column, metrics: tuple[str, ...] = DRIVER_METRICS, prefix: str = "pts__") -> Column:
    """Three explaining (metric, points) structs by band: top 3, 2 top + 1 bottom, bottom 3.

    Null points are skipped; equal points go by metric name ascending in both directions.
    """
    items = F.filter(F.array(*[F.struct(F.col(f"{prefix}{m}").alias("points"), F.lit(m).alias("metric"))
                               for m in metrics]), lambda x: x["points"].isNotNull())
    top = F.transform(F.array_sort(F.transform(items, lambda x: F.struct(
        (-x["points"]).alias("k"), x["metric"].alias("metric"), x["points"].alias("points")))),
        lambda x: F.struct(x["metric"].alias("metric"), x["points"].alias("points")))
    bottom = F.transform(F.array_sort(F.transform(items, lambda x: F.struct(
        x["points"].alias("k"), x["metric"].alias("metric")))),
        lambda x: F.struct(x["metric"].alias("metric"), x["k"].alias("points")))
    n = F.least(F.size(items), F.lit(3))
    middle = F.slice(F.concat(F.slice(top, 1, 2), F.slice(bottom, 1, 1)), 1, n)
    return (F.when(band == "GOOD", F.slice(top, 1, 3))
            .when(band == "MIDDLE", middle)
            .otherwise(F.slice(bottom, 1, 3)))


def driver_text(d: Column) -> Column:
    sign = F.when(d["points"] >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.concat(d["metric"], F.lit(" => "), sign, fixed_decimals(F.abs(d["points"]), 2), F.lit(" pts"))


LEADS = {"GOOD": "Top 3 drivers", "MIDDLE": "2 top + 1 bottom", "BAD": "Lowest 3 drivers"}


def explanation_col(score: Column, band: Column, drivers: Column) -> Column:
    lead = F.when(band == "GOOD", LEADS["GOOD"]).when(band == "MIDDLE", LEADS["MIDDLE"]).otherwise(LEADS["BAD"])
    score_text = F.when(score.isNull(), F.lit("nan")).otherwise(fixed_decimals(score, 1))
    return F.concat(F.lit("Score is "), score_text, F.lit(" => "), band, F.lit(". "), lead, F.lit(": "),
                    F.array_join(F.transform(drivers, driver_text), "; "))


def explained(scores: DataFrame, threshold: Column, score: str = "score") -> DataFrame:
    """Band, drivers and explanation for every row, against one threshold."""
    df = scores.withColumn("band", band_col(F.col(score), threshold))
    df = df.withColumn("drivers", drivers_col(F.col("band")))
    return df.withColumn("explanation", explanation_col(F.col(score), F.col("band"), F.col("drivers")))


FIXED_DRIVERS = tuple(m for m in C.METRIC_NAMES if m not in ("employees", "days_since_founded"))


def explain_fixed(full: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """First-pass bands on fixed cut-offs and a three-driver sentence.

    GOOD above 40, MIDDLE strictly between 35 and 40, else BAD (40 itself is
    BAD). Candidates are the points of fourteen metrics plus the location and
    oversize penalties; ties keep declaration order. Gated rows carry their
    gate reason instead.
    """
    s = F.col("normalized_score")
    band = (F.when(s > rules.fixed_good_above, F.lit("GOOD"))
            .when((s > rules.fixed_middle_above) & (s < rules.fixed_good_above), F.lit("MIDDLE (35-40)"))
            .otherwise(F.lit("BAD (<35)")))
    names = list(FIXED_DRIVERS) + ["location_penalty", "oversize_penalty"]
    cols = [F.col(f"pts__{m}") for m in FIXED_DRIVERS] + [F.col("location_penalty"), F.col("oversize_penalty")]
    items = F.filter(F.array(*[F.struct(c.alias("points"), F.lit(i).alias("i"), F.lit(n).alias("metric"))
                               for i, (c, n) in enumerate(zip(cols, names))]), lambda x: x["points"].isNotNull())
    top = F.transform(F.array_sort(F.transform(items, lambda x: F.struct(
        (-x["points"]).alias("k"), x["i"].alias("i"), x["metric"].alias("metric"), x["points"].alias("points")))),
        lambda x: F.struct(x["metric"].alias("metric"), x["points"].alias("points")))
    bottom = F.transform(F.array_sort(F.transform(items, lambda x: F.struct(
        x["points"].alias("k"), x["i"].alias("i"), x["metric"].alias("metric")))),
        lambda x: F.struct(x["metric"].alias("metric"), x["k"].alias("points")))
    drivers = (F.when(band == "GOOD", F.slice(top, 1, 3))
               .when(band.startswith("MIDDLE"), F.concat(F.slice(top, 1, 2), F.slice(bottom, 1, 1)))
               .otherwise(F.slice(bottom, 1, 3)))
    lead = (F.when(band == "GOOD", LEADS["GOOD"]).when(band.startswith("MIDDLE"), LEADS["MIDDLE"])
            .otherwise(LEADS["BAD"]))
    text = F.concat(F.lit("Score is "), F.when(s.isNull(), F.lit("nan")).otherwise(fixed_decimals(s, 1)),
                    F.lit(" => "), band, F.lit(". "), lead, F.lit(": "),
                    F.array_join(F.transform(drivers, driver_text), "; "))
    reason = F.col("gate_reason")
    gated_text = F.concat(F.lit("Not scored: "), reason)
    return full.select("row_id", F.when(reason.isNotNull(), F.lit("GATED")).otherwise(band).alias("band"),
                       F.when(reason.isNotNull(), gated_text).otherwise(text).alias("explanation"))


def headline_metrics(scores: DataFrame, threshold: Column, run_date: str, score: str = "score") -> DataFrame:
    """Threshold, maximum score and the number of candidates at or above the threshold."""
    return scores.agg(F.max(score).alias("max_score"),
                      F.count_if(F.col(score) >= threshold).alias("n_at_or_above")).select(
        threshold.alias("threshold"), F.col("max_score").cast("double"), "n_at_or_above",
        F.lit(run_date).alias("last_updated"))


def high_scorer_counts(scores: DataFrame, threshold: Column, score: str = "score") -> DataFrame:
    """Candidates at or above the threshold by recoded round."""
    lab = F.col("last_round")
    recoded = (F.when(lab.isin("N/A", ""), F.lit("Unknown/Not Specified"))
               .when(lab == "VENTURE_UNKNOWN", F.lit("SERIES_A")).otherwise(lab))
    high = scores.where((F.col(score) >= threshold) & lab.isNotNull()).select(recoded.alias("label"))
    return high.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def high_scorers_by_round(counts: DataFrame) -> DataFrame:
    """The counts by round, plus a TOTAL row."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(F.lit("TOTAL").alias("label"), "n")
    return counts.unionByName(total)


def round_counts_document(by_round: DataFrame, threshold: Column, run_date: str) -> DataFrame:
    """One-row document: the counts as a map, their total and the threshold; ``by_round`` has no total row."""
    return by_round.agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("companies_above_75th_by_last_round"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_high_scoring_companies")).select(
        "companies_above_75th_by_last_round", "total_high_scoring_companies",
        threshold.alias("normalized_score_75th_percentile_threshold"), F.lit(run_date).alias("last_updated"))


def top_companies(scores: DataFrame, k: int = RULES.top_k, score: str = "score") -> DataFrame:
    """The ``k`` highest non-null scores, ties by row id, ranked 1 to k."""
    top = scores.where(F.col(score).isNotNull()).orderBy(F.desc(score), F.asc("row_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(score), F.asc("row_id"))).cast("int"))


def location_enrich(top: DataFrame, current: DataFrame) -> DataFrame:
    """Top rows left-joined to current locations; missing lookups are marked, rows kept."""
    loc = current.select("org_id", "city", "state", F.col("lookup_status").alias("_status"))
    j = top.join(loc, "org_id", "left")
    status = (F.when(F.col("org_id").isNull(), F.lit("bad_id"))
              .when(F.col("_status").isNull(), F.lit("missing")).otherwise(F.col("_status")))
    return j.select("rank", "row_id", F.when(F.col("org_id").isNotNull(), F.col("city")).alias("city"),
                    F.when(F.col("org_id").isNotNull(), F.col("state")).alias("state"), status.alias("lookup_status"))


def value_counts(df: DataFrame, column: str, min_count: int = 1) -> DataFrame:
    """Rows per non-null value of ``column``, largest first, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if min_count > 1:
        counts = counts.where(F.col("n") >= min_count)
    return counts.orderBy(F.desc("n"), F.asc(column))


def investor_counts(candidates: DataFrame, top: DataFrame, min_count: int = 2) -> DataFrame:
    """Investors mentioned at least ``min_count`` times among the top candidates."""
    mentions = investor_mentions(candidates.join(top.select("row_id"), "row_id", "left_semi"))
    return value_counts(mentions, "investor", min_count)


def report_date_stamp(locations: DataFrame) -> DataFrame:
    return locations.select("org_id", "looked_up_at", ordinal_date_label(F.col("looked_up_at")).alias("label"))


def score_movements(versions: DataFrame) -> DataFrame:
    """One row per version of a candidate but its first: the score before and after, and what changed.

    ``versions`` has the candidate columns, fetched_at and score. ``changed`` names the
    columns whose values differ from the version before, in their usual order.
    """
    columns = [c for c in CANDIDATE_COLUMNS if c not in ("row_id", "invalid_metrics")]
    before = Window.partitionBy("row_id").orderBy("fetched_at")
    rows = versions.select("row_id", "fetched_at", "score", F.struct(*columns).alias("now")).withColumn(
        "before", F.lag(F.struct("fetched_at", "score", "now")).over(before)).where(F.col("before").isNotNull())
    changed = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.now.{c}")), F.lit(c)) for c in columns]
    return rows.select("row_id", "fetched_at", F.col("before.fetched_at").alias("previous_fetched_at"),
                       F.col("before.score").alias("previous_score"), "score",
                       (F.col("score") - F.col("before.score")).alias("score_change"),
                       F.array_compact(F.array(*changed)).alias("changed"))


def firm_portfolios(firms: DataFrame, matches: DataFrame, scores: DataFrame, threshold: Column) -> DataFrame:
    """For each firm the candidates it is connected to: how many, how many score high, and the best.

    ``matches`` has each (row_id, firm_row_id) once. Firms without connections stay.
    """
    best = F.max_by(F.struct("score", "row_id"), F.when(
        F.col("score").isNotNull(), F.struct(F.col("score"), (-F.col("row_id")).alias("first"))))
    totals = matches.join(scores.select("row_id", "score"), "row_id").groupBy("firm_row_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") >= threshold).alias("high"), best.alias("best"))
    return firms.select(F.col("row_id").alias("firm_row_id"), "name", "status").join(totals, "firm_row_id", "left").select(
        "firm_row_id", "name", "status", F.coalesce("n", F.lit(0)).alias("n_candidates"),
        F.coalesce("high", F.lit(0)).alias("n_high"), F.col("best.score").alias("best_score"),
        F.col("best.row_id").alias("best_row_id"))


def official_report(candidates: DataFrame, scores: DataFrame, explanations: DataFrame,
                    connections: DataFrame) -> DataFrame:
    """Identity, score rounded to 2 places, explanation, status, investors and connections."""
    return (candidates.select("row_id", "org_id", "name", "website", "status", "investors")
            .join(scores.select("row_id", round_half_even(F.col("score"), 2).alias("score")), "row_id", "left")
            .join(explanations.select("row_id", "explanation"), "row_id", "left")
            .join(connections.select("row_id", "connections"), "row_id", "left")
            .select("row_id", "org_id", "name", "website", "score", "explanation", "status", "investors",
                    "connections"))


def subscore_report(full: DataFrame) -> DataFrame:
    """Wide report: identity, inputs, points and raw score (x10) per metric, with totals."""
    cols = [F.col("row_id"), F.col("org_id"), F.col("name"), F.col("website"), F.col("last_round"), F.col("stage")]
    for m in C.METRICS:
        cols += [F.col(m.name).cast("double").alias(m.name),
                 F.col(f"pts__{m.name}").alias(f"{m.label} Score"),
                 (F.col(f"raw__{m.name}") * 10.0).alias(f"{m.label} Raw Score")]
    cols += [F.col(c) for c in ("location_bonus", "business_model_bonus", "location_penalty", "offshore_penalty",
                                "oversize_penalty", "small_company_penalty", "total_points", "possible_points",
                                "normalized_score")]
    return full.select(*cols)


def raw_score_report(candidates: DataFrame, raw_scores: DataFrame) -> DataFrame:
    """Identity columns and all 23 raw scores."""
    labels = {m.name: f"{m.label} Raw Score" for m in C.METRICS}
    labels |= {c: f"{c.replace('_', ' ').title()} Raw Score" for c in RAW_SCORES if c not in labels}
    return (candidates.select("row_id", "org_id", "name", "website")
            .join(raw_scores.select("row_id", *[F.col(c).alias(labels[c]) for c in RAW_SCORES]), "row_id"))
