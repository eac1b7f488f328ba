"""Scoring candidates against their stage's benchmarks.

The model has one row per (stage, metric): 48 rows for the default stages.
It is resolved (fallbacks applied) and pivoted to one row per stage, then
broadcast-joined to the candidates. Its size depends on the configured stages
and metrics only, never on the data, so the broadcast is safe at any scale.
Scoring itself is a few layered projections per candidate: no shuffle of the
candidates and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import curves as K
from ..functions import dates as D
from .entries import has_bad_share, last_shares, share_parts, with_value

M = C.METRIC_NAMES
STAGES = ("SEED", "SERIES_A", "SERIES_B")
STATS = ("p5", "median", "p95", "weight", "is_top")
RULES = C.DEFAULT.rules


def stage_assign_col(last_round: Column) -> Column:
    """Scoring stage by substring of the upper-cased label: seed, then B, then A."""
    up = F.upper(last_round)
    return (F.when(up.contains("SEED"), F.lit("SEED"))
            .when(up.contains("SERIES_B") | up.contains("SERIES B"), F.lit("SERIES_B"))
            .otherwise(F.lit(RULES.default_stage)))


def gate_reason_col(last_round: Column, rules: C.ScoringRules = RULES) -> Column:
    """``venture_unknown``, ``invalid_round`` or null for a scorable label."""
    up = F.upper(last_round)
    has_token = None
    for t in rules.valid_round_tokens:
        has_token = up.contains(t) if has_token is None else (has_token | up.contains(t))
    return (F.when(up == rules.unknown_round, F.lit("venture_unknown"))
            .when(last_round.isNotNull() & ~has_token, F.lit("invalid_round")))


def stage_assign(candidates: DataFrame) -> DataFrame:
    return candidates.select("row_id", stage_assign_col(F.col("last_round")).alias("stage"))


def round_gate(candidates: DataFrame) -> DataFrame:
    reason = gate_reason_col(F.col("last_round"))
    return candidates.select("row_id", reason.isNotNull().alias("gated"), reason.alias("reason"))


def resolved_model(model: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """Every (stage, metric) of the scoring stages with fallbacks applied.

    A missing row falls back to the default stage's row, then to p5 = median =
    p95 = 0 and weight 1.
    """
    spark = model.sparkSession
    grid = spark.createDataFrame([(s, m.name, m.ord) for s in STAGES for m in C.METRICS],
                                 "stage string, metric string, metric_ord int")
    own = model.select("stage", "metric", "p5", "median", "p95", "weight", "is_top")
    dflt = model.where(F.col("stage") == rules.default_stage).select(
        "metric", *[F.col(c).alias(f"d_{c}") for c in ("p5", "median", "p95", "weight", "is_top")])
    j = grid.join(F.broadcast(own), ["stage", "metric"], "left").join(F.broadcast(dflt), "metric", "left")
    pick = lambda c, d: F.coalesce(F.col(c), F.col(f"d_{c}"), F.lit(d))
    return j.select("stage", "metric", "metric_ord", pick("p5", 0.0).alias("p5"),
                    pick("median", 0.0).alias("median"), pick("p95", 0.0).alias("p95"),
                    pick("weight", 1.0).alias("weight"), pick("is_top", False).alias("is_top"))


def model_row(model: DataFrame) -> DataFrame:
    """One row per scoring stage with ``<stat>__<metric>`` columns."""
    rm = resolved_model(model)
    aggs = []
    for m in M:
        for stat in STATS:
            aggs.append(F.max(F.when(F.col("metric") == m, F.col(stat))).alias(f"{stat}__{m}"))
    return rm.groupBy("stage").agg(*aggs)


def benchmark_join(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """One row per (candidate, metric) with the stage's benchmarks and weight."""
    rm = resolved_model(model)
    staged = candidates.select("row_id", stage_assign_col(F.col("last_round")).alias("stage"))
    return staged.join(F.broadcast(rm), "stage").select("row_id", "metric", "stage", "p5", "median", "p95", "weight")


def _b(stat: str, m: str) -> Column:
    return F.col(f"{stat}__{m}")


def attach_model(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Candidates with their stage and the stage's model columns (broadcast join)."""
    staged = candidates.withColumn("stage", stage_assign_col(F.col("last_round")))
    return staged.join(F.broadcast(model_row(model)), "stage")


def _junk(m: str) -> Column:
    return F.array_contains(F.col("junk_metrics"), F.lit(m))


def metric_inputs(df: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """Add the per-metric inputs of the curves: fallback funding, day counts, age."""
    as_of = F.lit(rules.as_of)
    seed_amount = F.when((F.col("stage") == "SEED") & (F.col("last_funding").isNull() | (F.col("last_funding") == 0)),
                         F.col("total_raised")).otherwise(F.col("last_funding"))
    return df.select(
        "*",
        seed_amount.alias("x__last_funding"),
        F.datediff(as_of, D.read_us_date(F.col("funding_date"))).alias("days_since_funding"),
        F.datediff(as_of, D.read_us_date(F.col("founded_date"))).alias("days_since_founded"),
    )


def raw_scores(df: DataFrame) -> DataFrame:
    """Add ``raw__<metric>``: the curve score of every metric in [0, 1]."""
    cols = []
    for met in C.METRICS:
        m = met.name
        lo, md, hi = _b("p5", m), _b("median", m), _b("p95", m)
        if met.curve == "ramp":
            x = F.col(m)
            raw = F.when(_junk(m), F.lit(None).cast("double")).otherwise(K.ramp(x, lo, hi))
        elif met.curve == "lower":
            raw = K.lower_better(F.col(m), lo, md, hi)
        elif met.curve == "lower_positive":
            x = F.col(m)
            raw = F.when(x.isNotNull() & (x > 0), K.lower_better(x, lo, md, hi)).otherwise(F.lit(0.0))
        elif met.curve == "tent":
            raw = K.tent(F.col(m), lo, md, hi)
        elif met.curve == "tent_positive":
            x = F.col("x__last_funding")
            raw = F.when(x.isNotNull() & (x > 0), K.tent(x, lo, md, hi)).otherwise(F.lit(0.0))
        elif met.curve == "reflected_tent":
            raw = K.reflected_tent(F.col(m).cast("double"), lo, md, hi)
        else:
            raw = K.band(F.col(m).cast("double"), lo, hi)
        cols.append(raw.alias(f"raw__{m}"))
    return df.select("*", *cols)


def weighted_points(df: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """Add ``pts__<metric>``: raw x 10 x weight, or the flat age-band points."""
    cols = []
    for m in M:
        if m == "days_since_founded":
            p = F.col(f"raw__{m}") * rules.age_band_points
        else:
            p = F.col(f"raw__{m}") * 10.0 * _b("weight", m)
        cols.append(p.alias(f"pts__{m}"))
    return df.select("*", *cols)


def missing_cols(rules: C.ScoringRules = RULES) -> list[Column]:
    """``miss__<metric>`` and ``junk__<metric>`` for the fourteen numeric metrics."""
    out = []
    for m in C.NUMERIC_FIELDS:
        x = F.col("x__last_funding") if m == "last_funding" else F.col(m)
        if m == "valuation":
            miss = ~F.coalesce(x > 0, F.lit(False))
        else:
            miss = x.isNull() | (x == 0)
        out += [miss.alias(f"miss__{m}"), _junk(m).alias(f"junk__{m}")]
    return out


def possible_col(rules: C.ScoringRules = RULES) -> Column:
    """Score denominator: 20 + sum of 10 x weight, less missing valuation and missing top metrics."""
    total = F.lit(rules.bonus_possible_points)
    for m in M:
        full = 10.0 * _b("weight", m)
        if m in ("days_since_funding", "days_since_founded"):
            keep = F.lit(True)
        elif m == "valuation":
            keep = ~F.col(f"miss__{m}") & ~(_b("is_top", m) & F.col(f"miss__{m}") & ~F.col(f"junk__{m}"))
        else:
            keep = ~(_b("is_top", m) & F.col(f"miss__{m}") & ~F.col(f"junk__{m}"))
        total = total + F.when(keep, full).otherwise(F.lit(0.0))
    return total


def scored_metrics(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Candidates with stage, inputs, raw scores, points, missing flags and possible points."""
    df = attach_model(candidates, model)
    df = metric_inputs(df)
    df = raw_scores(df)
    df = weighted_points(df)
    df = df.select("*", *missing_cols())
    return df.select("*", possible_col().alias("possible"))


def without_model(scored: DataFrame) -> DataFrame:
    """Scored rows without the model's columns, for storing: only the small-company penalty reads one afterwards."""
    stats = tuple(f"{s}__" for s in STATS)
    return scored.select(*[c for c in scored.columns if not c.startswith(stats) or c == "p5__employees"])


def _sum(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def simple_score_col() -> Column:
    pts = _sum([F.col(f"pts__{m}") for m in M])
    return F.when(F.col("possible") <= 0, F.lit(0.0)).otherwise(100.0 * pts / F.col("possible"))


def simple_scores(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Metric points over possible points, without bonuses, penalties or gating."""
    df = scored_metrics(candidates, model)
    return df.select("*", simple_score_col().alias("score"))


# --- bonuses and penalties -------------------------------------------------

def location_bonus_col(country: Column, rules: C.ScoringRules = RULES) -> Column:
    expr = None
    for name, pts in rules.location_bonus:
        expr = F.when(country == name, F.lit(pts)) if expr is None else expr.when(country == name, F.lit(pts))
    return expr.otherwise(F.lit(0.0))


def location_penalty_col(country: Column, rules: C.ScoringRules = RULES) -> Column:
    return (F.when(country.isNull(), F.lit(0.0))
            .when(country.isin(*rules.home_countries), F.lit(0.0))
            .when(country.isin(*rules.europe_countries), F.lit(rules.europe_penalty))
            .otherwise(F.lit(rules.other_country_penalty)))


def business_model_bonus_col(model_text: Column, rules: C.ScoringRules = RULES) -> Column:
    return F.when(F.coalesce(F.lower(model_text).contains(rules.business_model_keyword), F.lit(False)),
                  F.lit(rules.business_model_bonus)).otherwise(F.lit(0.0))


def workforce_penalty_col(workforce: Column, rules: C.ScoringRules = RULES) -> Column:
    """-50 for a mostly offshore workforce, or blank or invalid share text; null and N/A give 0."""
    def is_home(x: Column) -> Column:
        return x["country"].isin(*rules.workforce_home)

    def offshore(shares: Column) -> Column:
        def total(pred) -> Column:
            return F.aggregate(shares, F.lit(0.0), lambda acc, x: acc + F.when(pred(x), x["pct"]).otherwise(F.lit(0.0)))

        one_big = F.exists(shares, lambda x: ~is_home(x) & (x["country"] != rules.offshore_country)
                           & (x["pct"] >= rules.offshore_other_min))
        return (total(is_home) <= rules.offshore_home_max) & (
            (total(lambda x: x["country"] == rules.offshore_country) >= rules.offshore_country_min)
            | (total(lambda x: ~is_home(x)) >= rules.offshore_other_min) | one_big)

    blank = F.regexp_replace(workforce, r"\s", "") == ""
    return (F.when(workforce.isNull() | (workforce == "N/A"), F.lit(0.0))
            .when(blank, F.lit(rules.offshore_penalty))
            .when(with_value(share_parts(workforce), lambda parts: has_bad_share(parts)
                             | with_value(last_shares(parts), offshore)), F.lit(rules.offshore_penalty))
            .otherwise(F.lit(0.0)))


def oversize_penalty_col(rules: C.ScoringRules = RULES) -> Column:
    up = F.upper(F.col("last_round"))
    hit = ((F.col("total_raised") >= rules.max_total_raised)
           | (F.col("valuation") >= rules.max_valuation)
           | ((F.col("last_funding") > rules.max_last_round) & up.isin(*rules.valid_round_tokens)))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(rules.oversize_penalty)).otherwise(F.lit(0.0))


def small_company_penalty_col(rules: C.ScoringRules = RULES) -> Column:
    small = F.col("employees").isNotNull() & (F.col("employees") < _b("p5", "employees"))
    return F.when(small, F.lit(rules.small_company_penalty)).otherwise(F.lit(0.0))


def full_scores(candidates: DataFrame, model: DataFrame, rules: C.ScoringRules = RULES) -> DataFrame:
    """The whole scorer: points, bonuses, penalties, gating, totals and normalised score."""
    df = scored_metrics(candidates, model)
    df = df.select(
        "*",
        gate_reason_col(F.col("last_round")).alias("gate_reason"),
        location_bonus_col(F.col("hq_country")).alias("location_bonus"),
        business_model_bonus_col(F.col("business_model")).alias("business_model_bonus"),
        location_penalty_col(F.col("hq_country")).alias("location_penalty"),
        workforce_penalty_col(F.col("workforce")).alias("offshore_penalty"),
        oversize_penalty_col().alias("oversize_penalty"),
        small_company_penalty_col().alias("small_company_penalty"),
    )
    order = ["days_since_founded", "total_raised", "valuation", "employees"]
    tail = ["last_funding", "headcount_1y", "headcount_180d", "headcount_2y", "web_180d", "web_1y",
            "days_since_funding", "sales_1y", "sales_180d", "engineering_1y", "operations_1y", "followers_1y"]
    parts = ([F.col(f"pts__{m}") for m in order] + [F.col("small_company_penalty")]
             + [F.col(f"pts__{m}") for m in tail]
             + [F.col("location_bonus") + F.col("business_model_bonus"), F.col("location_penalty"),
                F.col("offshore_penalty"), F.col("oversize_penalty")])
    gated = F.col("gate_reason").isNotNull()
    total = _sum(parts)
    possible = F.when(gated, F.lit(100.0)).otherwise(F.col("possible"))
    total = F.when(gated, F.lit(0.0)).otherwise(total)
    return df.select(
        "*",
        total.alias("total_points"),
        possible.alias("possible_points"),
        F.when(possible <= 0, F.lit(0.0)).otherwise(100.0 * total / possible).alias("normalized_score"),
    )


def extra_points(scored: DataFrame) -> DataFrame:
    """Add the bonuses and penalties that come on top of the metrics' points."""
    return scored.withColumns({
        "location_bonus": location_bonus_col(F.col("hq_country")),
        "location_penalty": location_penalty_col(F.col("hq_country")),
        "business_model_bonus": business_model_bonus_col(F.col("business_model")),
        "workforce_penalty": workforce_penalty_col(F.col("workforce")),
        "oversize_penalty": oversize_penalty_col(), "small_company_penalty": small_company_penalty_col()})


def points_and_score(scored: DataFrame) -> list[Column]:
    """The sum of the metrics' points, the denominator and the score they give."""
    return [_sum([F.col(f"pts__{m}") for m in M]).alias("points"), F.col("possible"), simple_score_col().alias("score")]


def score_exemplars(exemplars: DataFrame, model: DataFrame) -> DataFrame:
    """Known-good companies scored like candidates of their stage.

    ``exemplars`` has row_ord, stage and the sixteen metrics as numbers. A null value
    scores 0 and counts as null, never as unreadable.
    """
    no_funding = F.col("last_funding").isNull() | (F.col("last_funding") == 0)
    df = exemplars.join(F.broadcast(model_row(model)), "stage").withColumns({
        "junk_metrics": F.array().cast("array<string>"),
        "x__last_funding": F.when((F.col("stage") == "SEED") & no_funding, F.col("total_raised"))
        .otherwise(F.col("last_funding"))})
    df = weighted_points(raw_scores(df))
    df = df.select("*", *missing_cols())
    return df.select("*", possible_col().alias("possible"))


def investor_flag(candidates: DataFrame, tiers: DataFrame) -> DataFrame:
    """Raw watch-list flag per candidate: -100 for a tier-1 investor, else -1 for tier 2, else 0.

    ``tiers`` holds (name, tier) rows; it is a short configured list, broadcast.
    """
    from .entries import investor_mentions
    mentions = investor_mentions(candidates, drop_placeholders=False)
    hits = (mentions.join(F.broadcast(tiers.select(F.col("name").alias("investor"), "tier")), "investor")
            .groupBy("row_id").agg(F.min("tier").alias("tier")))
    return (candidates.select("row_id").join(hits, "row_id", "left")
            .select("row_id", F.when(F.col("tier") == 1, F.lit(-100.0))
                    .when(F.col("tier") == 2, F.lit(-1.0)).otherwise(F.lit(0.0)).alias("raw")))


# --- long views of the wide scores -----------------------------------------

def long_metrics(df: DataFrame, prefix: str, name: str, metrics: tuple[str, ...] = M) -> DataFrame:
    cols = [f"{prefix}{m}" for m in metrics]
    renamed = df.select("row_id", *[F.col(c).alias(m) for c, m in zip(cols, metrics)])
    return renamed.unpivot(["row_id"], list(metrics), "metric", name)
