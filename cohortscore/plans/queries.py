"""Query functions: each takes a session and the folder of landed tables.

Every function reads the tables it needs from ``base`` and returns a lazy
DataFrame (jobs that must write their outputs do so and return a summary).
They compose the operators of :mod:`cohortscore.operators`; the scoring
queries use the simple stage model unless they name the fitted one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import config as C
from ..operators import calibration as K
from ..operators import dbscan as DB
from ..operators import entries as E
from ..operators import exemplars as X
from ..operators import locations as L
from ..operators import matching as MT
from ..operators import reports as R
from ..operators import scoring as S
from ..operators import writeback as W
from ..session import materialize, work_path
from ..sources.files import csv_sink, json_sink, small_csv_sink
from ..sources.published import publish
from ..sources.tables import read_table

M = C.METRIC_NAMES


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


#: Candidate columns that the metrics' points and the score are made from, with those that cost nothing to read.
SCORE_INPUTS = ("row_id", "org_id", "name", "website", "last_round", *C.NUMERIC_FIELDS, "funding_date", "founded_date",
                "junk_metrics")
#: What the bonuses and penalties are made from.
EXTRA_INPUTS = ("hq_country", "business_model", "workforce")
#: What the official report shows beside the score.
OFFICIAL_INPUTS = (*SCORE_INPUTS, "status", "investors")


class Run:
    """The shared intermediate tables of one query run, each computed once.

    Tables read by several branches of a query (typed candidates, the model,
    the scored candidates, the firm list) are written once to the shared work
    folder and read back: later steps start from a small Parquet scan instead
    of re-planning and re-running the ingest, and the written table survives
    the loss of executors. The score threshold is one aggregate value and is
    read once as a scalar.

    ``columns`` names the candidate columns that the query reads. Decoding the JSON of
    the others is most of the work of an ingest, so they are left out of the written table.
    """

    def __init__(self, spark: SparkSession, base: str, columns: tuple[str, ...] = ()):
        self.spark = spark
        self.base = base
        self.columns = columns

    def table(self, name: str) -> DataFrame:
        return _t(self.spark, self.base, name)

    @cached_property
    def candidates(self) -> DataFrame:
        return materialize(E.candidates_full(self.table("org_entries")).select(*self.columns or "*"), "candidates")

    @cached_property
    def model(self) -> DataFrame:
        return materialize(K.stage_model(self.table("exemplars")), "stage_model")

    @cached_property
    def firms(self) -> DataFrame:
        return materialize(E.firms_full(self.table("firm_entries")), "firms")

    @cached_property
    def scored(self) -> DataFrame:
        """Candidates with inputs, raw scores, points, flags, possible points and the simple score."""
        return materialize(S.without_model(S.simple_scores(self.candidates, self.model)), "scored")

    @cached_property
    def full(self) -> DataFrame:
        """Candidates through the whole scorer (bonuses, penalties and gating included)."""
        return materialize(S.without_model(S.full_scores(self.candidates, self.model)), "full_scores")

    @cached_property
    def simple(self) -> DataFrame:
        return self.scored.select("row_id", "last_round", "score")

    @cached_property
    def distribution(self) -> DataFrame:
        return R.score_distribution(R.threshold_cohort(S.extra_points(self.scored)))

    @cached_property
    def threshold(self):
        """The cohort's 75th-percentile score as a literal column (null when every score is null)."""
        return F.lit(R.score_threshold(R.threshold_cohort(self.simple))).cast("double")

    @cached_property
    def raw_scores(self) -> DataFrame:
        """Every candidate's 23 raw scores, with its round."""
        flags = S.investor_flag(self.candidates, watch_list_tiers(self.firms))
        rows = R.raw_score_columns(S.extra_points(self.scored), flags)
        return materialize(rows.join(self.simple.select("row_id", "last_round"), "row_id"), "raw_scores")

    @cached_property
    def matches(self) -> DataFrame:
        """Every pair of a candidate and a priority firm that one of its investors matches."""
        return MT.all_matches(MT.mentions(self.candidates), MT.priority_firms(self.firms), self.table("name_aliases"))

    @cached_property
    def explained(self) -> DataFrame:
        return R.explained(self.scored, self.threshold)

    @cached_property
    def connections(self) -> DataFrame:
        return MT.investor_connections(self.candidates, self.firms, self.table("name_aliases"))

    @cached_property
    def top(self) -> DataFrame:
        top = R.top_companies(self.simple)
        return top.join(self.candidates.select("row_id", "org_id"), "row_id").select("rank", "row_id", "org_id",
                                                                                    "score")


# --- ingest ---------------------------------------------------------------

def entry_flatten(spark, base):
    return E.entry_flatten(_t(spark, base, "org_entries"))


def field_pivot(spark, base):
    return E.field_pivot(_t(spark, base, "org_entries"))


def dropdown_decode(spark, base):
    return E.ingest_candidates(_t(spark, base, "org_entries")).select("row_id", "last_round")


def multiselect_decode(spark, base):
    return E.ingest_candidates(_t(spark, base, "org_entries")).select(
        "row_id", "business_model", "end_market", "investors")


def scalar_decode(spark, base):
    return E.number_states(_t(spark, base, "org_entries"))


def utc_to_local_date(spark, base):
    return E.ingest_candidates(_t(spark, base, "org_entries")).select("row_id", "funding_date", "founded_date")


def candidates(spark, base) -> DataFrame:
    """Typed candidates with the internal ``junk_metrics`` column."""
    return E.candidates_full(_t(spark, base, "org_entries"))


def ingest_candidates(spark, base):
    """Flatten the landed entries and write the candidates table; returns the table read back."""
    df = E.ingest_candidates(_t(spark, base, "org_entries"))
    path = work_path(spark, "candidates")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def firms(spark, base) -> DataFrame:
    return E.firms_full(_t(spark, base, "firm_entries"))


def ingest_firms(spark, base):
    df = E.ingest_firms(_t(spark, base, "firm_entries"))
    path = work_path(spark, "firms")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def priority_filter(spark, base):
    return E.priority_filter(E.ingest_firms(_t(spark, base, "firm_entries")))


def workforce_shares(spark, base):
    return E.workforce_shares(candidates(spark, base))


def investor_explode(spark, base):
    return E.investor_mentions(candidates(spark, base))


def entry_field_audit(spark, base):
    entries = _t(spark, base, "org_entries")
    rejects = E.null_entity_rejects(entries)
    rejects.write.mode("overwrite").parquet(work_path(spark, "entry_rejects"))
    return E.entry_field_audit(entries)


# --- training file and calibration -----------------------------------------

def numeric_coerce(spark, base):
    return X.numeric_coerce(_t(spark, base, "exemplars"))


def days_since_funding(spark, base):
    return X.days_since_funding(_t(spark, base, "exemplars"))


def days_since_founded(spark, base):
    return X.days_since_founded(_t(spark, base, "exemplars"))


def training_cohorts(spark, base):
    return X.training_cohorts(_t(spark, base, "exemplars"))


def exemplar_long(spark, base):
    return X.exemplar_long(_t(spark, base, "exemplars"))


def training_file_audit(spark, base):
    return X.require_usable_numeric(X.training_file_audit(_t(spark, base, "exemplars")))


def median_impute(spark, base):
    return K.median_impute(_t(spark, base, "exemplars"))


def standardize(spark, base):
    return K.standardize(_t(spark, base, "exemplars"))


def pca_project(spark, base):
    return K.pca_project(_t(spark, base, "exemplars"))


def pca_weights(spark, base):
    return K.pca_weights(_t(spark, base, "exemplars"))


def top_weights(spark, base):
    return K.top_weights(_t(spark, base, "exemplars"))


def dbscan(spark, base):
    return DB.dbscan(K.pca_project(_t(spark, base, "exemplars")))


def inlier_select(spark, base):
    return DB.inlier_select(dbscan(spark, base))


def cluster_sizes(spark, base):
    return DB.cluster_sizes(dbscan(spark, base))


def stage_model(spark, base):
    return K.stage_model(_t(spark, base, "exemplars"))


def approx_stage_model(spark, base):
    return K.approx_stage_model(_t(spark, base, "exemplars"))


def fit_model(spark, base) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fitted model, the exemplars that its benchmarks come from, and all staged exemplars as numbers."""
    ex = _t(spark, base, "exemplars")
    X.require_usable_numeric(materialize(X.training_file_audit(ex), "training_file_audit")).collect()
    wide = K.cleaned_exemplars(ex)
    points, comp = K.fit_projection(wide)
    inliers = materialize(DB.inlier_select(DB.dbscan(points)), "inliers")
    return K.model_of_inliers(wide, inliers, comp), inliers, wide


def fitted_model(spark, base) -> DataFrame:
    return fit_model(spark, base)[0]


def stage_benchmarks(spark, base):
    return fitted_model(spark, base)


def calibrate_benchmarks(spark, base):
    """The fitted model, written to the work folder so scoring runs can reload it."""
    model = fitted_model(spark, base)
    path = work_path(spark, "model")
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exemplar_backtest(spark, base):
    """The known-good companies scored against the model that was fitted on them, to judge a calibration."""
    model, inliers, wide = fit_model(spark, base)
    scored = S.score_exemplars(wide, materialize(model, "model"))
    kept = inliers.select("row_ord", F.lit(True).alias("kept"))
    return scored.join(kept, "row_ord", "left").select(
        "row_ord", "stage", F.coalesce("kept", F.lit(False)).alias("is_inlier"), *S.points_and_score(scored))


# --- scoring against the simple model --------------------------------------

def _scored(spark, base) -> DataFrame:
    """Scored candidates for a query that reads them once, so that only what it selects is decoded."""
    return S.scored_metrics(candidates(spark, base), Run(spark, base).model)


def stage_assign(spark, base):
    return S.stage_assign(E.ingest_candidates(_t(spark, base, "org_entries")))


def round_gate(spark, base):
    return S.round_gate(E.ingest_candidates(_t(spark, base, "org_entries")))


def benchmark_join(spark, base):
    run = Run(spark, base, ("row_id", "last_round"))
    return S.benchmark_join(run.candidates, run.model)


def score_higher_better(spark, base):
    # A junk value has no points, but as an input it is null and so scores 0.
    long = S.long_metrics(_scored(spark, base), "raw__", "raw", C.GROWTH_METRICS)
    return long.select("row_id", "metric", F.coalesce("raw", F.lit(0.0)).alias("raw"))


def score_lower_better(spark, base):
    return S.long_metrics(_scored(spark, base), "raw__", "raw", ("total_raised", "valuation"))


def score_near_median(spark, base):
    return S.long_metrics(_scored(spark, base), "raw__", "raw", ("employees", "last_funding"))


def score_recency(spark, base):
    return _scored(spark, base).select("row_id", F.col("days_since_funding").cast("int").alias("days"),
                                       F.col("raw__days_since_funding").alias("raw"))


def score_age_band(spark, base):
    return _scored(spark, base).select("row_id", F.col("days_since_founded").cast("int").alias("age"),
                                       F.col("pts__days_since_founded").alias("points"),
                                       F.col("raw__days_since_founded").alias("raw"))


def workforce_penalty(spark, base):
    c = E.ingest_candidates(_t(spark, base, "org_entries"))
    return c.select("row_id", S.workforce_penalty_col(F.col("workforce")).alias("points"))


def location_rules(spark, base):
    c = E.ingest_candidates(_t(spark, base, "org_entries"))
    return c.select("row_id", S.location_bonus_col(F.col("hq_country")).alias("bonus"),
                    S.location_penalty_col(F.col("hq_country")).alias("penalty"))


def business_model_bonus(spark, base):
    c = E.ingest_candidates(_t(spark, base, "org_entries"))
    return c.select("row_id", S.business_model_bonus_col(F.col("business_model")).alias("points"))


def oversize_penalty(spark, base):
    c = E.ingest_candidates(_t(spark, base, "org_entries"))
    return c.select("row_id", S.oversize_penalty_col().alias("points"))


def small_company_penalty(spark, base):
    return _scored(spark, base).select("row_id", S.small_company_penalty_col().alias("points"))


def watch_list_tiers(firm_table: DataFrame, per_tier: int = 3) -> DataFrame:
    """Stand-in watch lists: the first named firms of the list, ``per_tier`` per tier."""
    named = firm_table.where(F.col("has_name")).orderBy("list_pos", "row_id").limit(2 * per_tier)
    ranked = named.withColumn("_i", F.row_number().over(Window.orderBy("list_pos", "row_id")))
    return ranked.select("name", F.when(F.col("_i") <= per_tier, 1).otherwise(2).alias("tier"))


def investor_flag(spark, base):
    run = Run(spark, base, ("row_id", "investors"))
    return S.investor_flag(run.candidates, watch_list_tiers(run.firms))


def missing_flags(spark, base):
    df = _scored(spark, base)
    parts = [F.struct(F.lit(m).alias("metric"), F.col(f"miss__{m}").alias("missing"),
                      F.col(f"junk__{m}").alias("junk")) for m in C.NUMERIC_FIELDS]
    return df.select("row_id", F.inline(F.array(*parts)))


def possible_points(spark, base):
    return _scored(spark, base).select("row_id", "possible")


def weighted_subscores(spark, base):
    return S.long_metrics(_scored(spark, base), "pts__", "points")


def raw_score_rescale(spark, base):
    df = _scored(spark, base).select("row_id", *[
        F.when(F.col(f"pts__{m}").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col(f"raw__{m}") * 10.0).alias(f"r10__{m}") for m in M])
    return S.long_metrics(df, "r10__", "raw10")


def simple_score(spark, base):
    run = Run(spark, base, SCORE_INPUTS)
    return S.simple_scores(run.candidates, run.model).select("row_id", "last_round", "score")


def fitted_scores(spark, base):
    """Every candidate's points and score against the fitted model, without bonuses, penalties or gating."""
    run = Run(spark, base, SCORE_INPUTS)
    run.model = materialize(fitted_model(spark, base), "model")
    return run.scored.select("row_id", "last_round", *S.points_and_score(run.scored))


def score_movements(spark, base):
    """How each candidate's score moved from one fetch to the next, and which of its values changed."""
    versions = E.repeated_versions(_t(spark, base, "org_entries"))
    scored = S.simple_scores(E.candidates_from_pivot(versions, ("fetched_at",)), Run(spark, base).model)
    return R.score_movements(scored)


def normalized_score(spark, base):
    full = Run(spark, base, SCORE_INPUTS + EXTRA_INPUTS).full
    return full.select("row_id", "stage", "gate_reason", "total_points", "possible_points", "normalized_score")


# --- thresholds, explanations and reports ----------------------------------

def threshold_cohort(spark, base):
    return R.threshold_cohort(simple_score(spark, base))


def score_distribution(spark, base):
    """The threshold cohort's distribution of the score and of the 21 scores that make it up."""
    return Run(spark, base, SCORE_INPUTS + EXTRA_INPUTS).distribution


def raw_score_thresholds(spark, base):
    """The threshold cohort's 75th percentile of each raw score, as the raw-score report scales it."""
    return R.raw_score_thresholds(R.threshold_cohort(Run(spark, base, (*SCORE_INPUTS, *EXTRA_INPUTS, "investors")).raw_scores))


def score_column_distribution(spark, base):
    """Distribution of the score and of every metric's points over the threshold cohort.

    One row per column (the score and sixteen point columns), as the summary
    report of a scoring run lists them; the row of ``score`` holds the threshold.
    """
    cohort = R.threshold_cohort(Run(spark, base, SCORE_INPUTS).scored)
    cols = ["score"] + [f"pts__{m}" for m in M]
    labels = ["score"] + [f"{C.METRIC_BY_NAME[m].label} Score" for m in M]
    return R.column_distribution(cohort, cols, labels)


def approx_score_distribution(spark, base):
    return R.approx_score_distribution(threshold_cohort(spark, base))


def band_relative(spark, base):
    run = Run(spark, base, SCORE_INPUTS)
    return run.simple.select("row_id", R.band_col(F.col("score"), run.threshold).alias("band"))


def score_drivers(spark, base):
    return Run(spark, base, SCORE_INPUTS).explained.select("row_id", F.posexplode("drivers").alias("i", "d")).select(
        "row_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("d.metric").alias("metric"),
        F.col("d.points").alias("points"))


def explain_relative(spark, base):
    return Run(spark, base, SCORE_INPUTS).explained.select("row_id", "explanation")


def explain_fixed(spark, base):
    return R.explain_fixed(Run(spark, base, SCORE_INPUTS + EXTRA_INPUTS).full)


def _run_date() -> str:
    return dt.date.today().isoformat()


def headline_metrics(spark, base):
    run = Run(spark, base, SCORE_INPUTS)
    doc = materialize(R.headline_metrics(run.simple, run.threshold, _run_date()), "headline_metrics_table")
    publish(spark, "headline_metrics", doc, json_sink)
    return doc


def high_scorers_by_round(spark, base):
    run = Run(spark, base, SCORE_INPUTS)
    counts = materialize(R.high_scorer_counts(run.simple, run.threshold), "high_scorer_counts")
    publish(spark, "high_scorers_by_round", R.round_counts_document(counts, run.threshold, _run_date()), json_sink)
    return R.high_scorers_by_round(counts)


def round_counts_document(spark, base):
    """The counts of high scorers by round as one JSON document, written and returned."""
    run = Run(spark, base, SCORE_INPUTS)
    threshold = F.coalesce(run.threshold, F.lit(0.0))
    document = R.round_counts_document(R.high_scorer_counts(run.simple, threshold), threshold, _run_date())
    out = materialize(document.toDF("counts", "total", "threshold", "last_updated"), "round_counts")
    publish(spark, "round_counts_document", out, json_sink)
    return out


def top_companies(spark, base):
    return Run(spark, base, SCORE_INPUTS).top


def current_locations(spark, base):
    return L.current_locations(_t(spark, base, "org_locations"))


def location_enrich(spark, base):
    run = Run(spark, base, SCORE_INPUTS)
    return R.location_enrich(run.top, L.current_locations(run.table("org_locations")))


def city_counts(spark, base):
    out = materialize(R.value_counts(location_enrich(spark, base), "city"), "city_counts_table")
    publish(spark, "city_counts", out, small_csv_sink)
    return out


def state_counts(spark, base):
    out = materialize(R.value_counts(location_enrich(spark, base), "state"), "state_counts_table")
    publish(spark, "state_counts", out, small_csv_sink)
    return out


def investor_counts(spark, base):
    run = Run(spark, base, (*SCORE_INPUTS, "investors"))
    out = materialize(R.investor_counts(run.candidates, run.top), "investor_counts_table")
    publish(spark, "investor_counts", out, small_csv_sink)
    return out


def approx_distinct_investors(spark, base):
    c = Run(spark, base, ("row_id", "last_round", "investors")).candidates.select("row_id", S.stage_assign_col(F.col("last_round")).alias("stage"),
                                           "investors")
    m = E.investor_mentions(c).join(c.select("row_id", "stage"), "row_id")
    return m.groupBy("stage").agg(F.count(F.lit(1)).alias("n_mentions"),
                                  F.approx_count_distinct(F.lower("investor"), 0.01).alias("n_distinct"))


def report_date_stamp(spark, base):
    return R.report_date_stamp(_t(spark, base, "org_locations"))


# --- matching ---------------------------------------------------------------

def _match_inputs(spark, base):
    run = Run(spark, base, ("row_id", "investors"))
    return MT.mentions(run.candidates), MT.priority_firms(run.firms), run


def match_exact(spark, base):
    ment, pf, _ = _match_inputs(spark, base)
    return MT.match_exact(ment, pf)


def match_base_name(spark, base):
    ment, pf, _ = _match_inputs(spark, base)
    return MT.match_base_name(ment, pf)


def match_alias(spark, base):
    ment, pf, run = _match_inputs(spark, base)
    return MT.match_alias(ment, pf, run.table("name_aliases"))


def match_contains(spark, base):
    ment, pf, _ = _match_inputs(spark, base)
    return MT.match_contains(ment, pf)


def investor_connections(spark, base):
    return Run(spark, base, ("row_id", "investors")).connections


def firm_portfolios(spark, base):
    """For each priority firm its connected candidates: how many, how many high scorers, and the best."""
    run = Run(spark, base, (*SCORE_INPUTS, "investors"))
    return R.firm_portfolios(E.priority_filter(run.firms), run.matches, run.simple, run.threshold)


def official_report_table(run: Run) -> DataFrame:
    return R.official_report(run.candidates, run.simple, run.explained, run.connections)


def official_report(spark, base):
    out = materialize(official_report_table(Run(spark, base, OFFICIAL_INPUTS)), "official_report_table")
    publish(spark, "official_report", out, csv_sink)
    return out


def subscore_report(spark, base):
    return R.subscore_report(Run(spark, base, SCORE_INPUTS + EXTRA_INPUTS).full)


def raw_score_report(spark, base):
    """Identity columns and all 23 raw scores, those of metrics on a zero-to-ten scale, one row per candidate."""
    run = Run(spark, base, (*SCORE_INPUTS, *EXTRA_INPUTS, "investors"))
    return R.raw_score_report(run.candidates, run.raw_scores)


# --- write-back --------------------------------------------------------------

def writeback_rows(spark, base):
    rows, rejects = W.writeback_rows(materialize(official_report_table(Run(spark, base, OFFICIAL_INPUTS)), "official_report_table"))
    rejects.write.mode("overwrite").parquet(work_path(spark, "writeback_rejects"))
    return rows


def writeback_rejects(spark, base):
    """Candidates that cannot be written back, with the reason; the table is written for whoever mends them."""
    rejected = candidates(spark, base).where(F.col("org_id").isNull())
    return materialize(rejected.select("row_id", "name", "website", F.lit("no organisation id").alias("reason")),
                       "writeback_rejects")


def writeback_reconciliation(spark, base):
    """Which values in the store are missing, outdated or current against what a write-back would store."""
    rows, _ = W.writeback_rows(materialize(official_report_table(Run(spark, base, OFFICIAL_INPUTS)), "official_report_table"))
    return W.reconcile(rows, _t(spark, base, "field_values"))


def replace_single_value(spark, base):
    return W.replace_single_value(_t(spark, base, "field_values"))


def replace_multi_value(spark, base):
    return W.replace_multi_value(_t(spark, base, "field_values"))


def field_values_snapshot(spark, base):
    store = _t(spark, base, "field_values")
    snap = W.apply_changes(store, materialize(W.single_value_targets(store), "single_value_targets"))
    return W.write_snapshot(snap, work_path(spark, "field_values_snapshot"))


def shuffle_rows(spark, base):
    return W.shuffle_rows(_t(spark, base, "field_values"))


def orphan_field_values(spark, base):
    ids = (_t(spark, base, "org_entries").select(F.col("entity.id").alias("entity_id"))
           .unionByName(_t(spark, base, "firm_entries").select(F.col("entity.id").alias("entity_id"))))
    return W.orphan_field_values(_t(spark, base, "field_values"), ids)


def field_value_counts(spark, base):
    return W.field_value_counts(_t(spark, base, "field_values"))


# --- streaming ----------------------------------------------------------------

def _stream_folder(spark, name: str, base: str) -> str:
    """Where a stream over this folder keeps its state, the same in every run, so that a stopped one resumes."""
    return work_path(spark, f"{name}/{hashlib.sha256(base.encode()).hexdigest()[:16]}", fresh=False)


def stream_latest_entries(spark, base):
    from ..streaming.jobs import stream_latest_entries as run
    return run(spark, base, _stream_folder(spark, "stream_latest_entries", base), "org_entries.parquet")


def stream_location_updates(spark, base):
    from ..streaming.jobs import stream_location_updates as run
    return run(spark, base, _stream_folder(spark, "stream_location_updates", base), "org_locations.parquet")


def stream_candidate_scores(spark, base):
    from ..streaming.jobs import stream_candidate_scores as run
    return run(spark, base, _stream_folder(spark, "stream_candidate_scores", base), Run(spark, base).model,
               "org_entries.parquet")


# --- end-to-end jobs ------------------------------------------------------------

def score_candidates(spark, base):
    from .jobs import score_candidates as run
    return run(spark, base)


def publish_score_reports(spark, base):
    from .jobs import publish_score_reports as run
    return run(spark, base)


def writeback_change_set(spark, base):
    from .jobs import writeback_change_set as run
    return run(spark, base)
