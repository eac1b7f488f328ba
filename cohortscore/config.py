"""Configuration: the metric registry, CRM field ids and scoring rules.

Everything the operators need to know about the shape of the inputs and the
business rules lives here as frozen dataclasses, so the same operators can be
pointed at another entity list by passing a different configuration.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Metric:
    """One scored metric.

    ``ord`` is the position in the training file's column order; it breaks
    ties between equal weights. ``training_column`` is the exemplar column the
    metric is learned from (``None`` for the two derived day counts).
    ``field_id`` is the CRM field holding the candidate's value. ``curve`` names
    the raw-score curve applied at scoring time.
    """

    ord: int
    name: str
    training_column: str | None
    field_id: str
    label: str
    curve: str


# The sixteen metrics in training-column order, with the display label used
# in report columns and the curve that scores them.
METRICS: tuple[Metric, ...] = (
    Metric(1, "headcount_1y", "headcount_1y", "field-7310031", "1 Year Headcount Growth", "ramp"),
    Metric(2, "sales_1y", "sales_1y", "field-7310036", "1 Year Sales Growth", "ramp"),
    Metric(3, "headcount_180d", "headcount_180d", "field-7310032", "180d Headcount Growth", "ramp"),
    Metric(4, "web_1y", "web_1y", "field-7310034", "1 Year Web Traffic Growth", "ramp"),
    Metric(5, "web_180d", "web_180d", "field-7310035", "180d Web Traffic Growth", "ramp"),
    Metric(6, "last_funding", "last_funding_total", "field-7310022", "Last Funding Amount", "tent_positive"),
    Metric(7, "total_raised", "funding_total", "field-7310023", "Total Raised", "lower"),
    Metric(8, "valuation", "last_round_post_val", "field-7310024", "Last Round Valuation", "lower_positive"),
    Metric(9, "employees", "headcount", "field-7310021", "Total Employees", "tent"),
    Metric(10, "days_since_funding", None, "field-7310041", "Last Fundraise Date", "reflected_tent"),
    Metric(11, "sales_180d", "sales_180d", "field-7310037", "180d Sales Growth", "ramp"),
    Metric(12, "headcount_2y", "headcount_2y", "field-7310033", "2 Year Headcount Growth", "ramp"),
    Metric(13, "engineering_1y", "engineering_1y", "field-7310039", "1 Year Engineering Headcount Growth", "ramp"),
    Metric(14, "operations_1y", "operations_1y", "field-7310040", "1 Year Operations Headcount Growth", "ramp"),
    Metric(15, "followers_1y", "followers_1y", "field-7310038", "1 Year Linkedin Followers Growth", "ramp"),
    Metric(16, "days_since_founded", None, "field-7310042", "Founded Year", "band"),
)

METRIC_NAMES: tuple[str, ...] = tuple(m.name for m in METRICS)
METRIC_BY_NAME: dict[str, Metric] = {m.name: m for m in METRICS}
GROWTH_METRICS: tuple[str, ...] = tuple(m.name for m in METRICS if m.curve == "ramp")

# Numeric training columns of the exemplar file, in file order.
TRAINING_NUMERIC_COLUMNS: tuple[str, ...] = (
    "headcount", "last_funding_total", "funding_total", "last_round_post_val",
    "headcount_1y", "sales_1y", "headcount_180d", "web_1y", "web_180d",
    "sales_180d", "headcount_2y", "engineering_1y", "operations_1y", "followers_1y",
)

# Candidate-list field ids and the candidate column each one fills, in field order.
CANDIDATE_FIELDS: tuple[tuple[str, str], ...] = (
    ("field-7310021", "employees"),
    ("field-7310022", "last_funding"),
    ("field-7310023", "total_raised"),
    ("field-7310024", "valuation"),
    ("field-7310031", "headcount_1y"),
    ("field-7310032", "headcount_180d"),
    ("field-7310033", "headcount_2y"),
    ("field-7310034", "web_1y"),
    ("field-7310035", "web_180d"),
    ("field-7310036", "sales_1y"),
    ("field-7310037", "sales_180d"),
    ("field-7310038", "followers_1y"),
    ("field-7310039", "engineering_1y"),
    ("field-7310040", "operations_1y"),
    ("field-7310041", "funding_date"),
    ("field-7310042", "founded_date"),
    ("field-7310051", "business_model"),
    ("field-7310052", "hq_country"),
    ("field-7310053", "investors"),
    ("field-7310054", "status"),
    ("field-7310055", "last_round"),
    ("field-7310056", "end_market"),
    ("field-7310057", "workforce"),
)
FIELD_ID_BY_COLUMN: dict[str, str] = {c: f for f, c in CANDIDATE_FIELDS}
NUMERIC_FIELDS: tuple[str, ...] = tuple(c for _, c in CANDIDATE_FIELDS[:14])

# Field of the investor-firm list holding the firm's priority status.
FIRM_STATUS_FIELD = "field-7310090"

# Field-value store ids written back after scoring.
SCORE_FIELD_ID = 6100101
REASONING_FIELD_ID = 6100102
CONNECTIONS_FIELD_ID = 6100103


@dataclass(frozen=True)
class ScoringRules:
    """Bonuses, penalties and thresholds applied on top of the metric curves."""

    as_of: dt.date = dt.date(2025, 9, 1)
    # Calibration stages and the upper-cased training labels that feed them.
    training_stage_labels: tuple[tuple[str, str], ...] = (
        ("SEED", "SEED"), ("PRE_SEED", "SEED"), ("SERIES_A", "SERIES_A"), ("SERIES_B", "SERIES_B"),
    )
    default_stage: str = "SERIES_A"
    # Round tokens a candidate label must contain to be scored.
    valid_round_tokens: tuple[str, ...] = ("PRE_SEED", "SEED", "SERIES_A", "SERIES_B")
    unknown_round: str = "VENTURE_UNKNOWN"
    # Cohort labels (trimmed, lower-cased) that set the relative score thresholds.
    threshold_cohort_labels: tuple[str, ...] = ("seed", "series a", "series b")
    # Headquarters bonus points by exact country text.
    location_bonus: tuple[tuple[str, float], ...] = (
        ("United States", 10.0), ("Israel", 6.0), ("Canada", 6.0),
        ("United Kingdom", 4.0), ("Australia", 4.0), ("UK", 4.0),
    )
    # Countries with no location penalty.
    home_countries: tuple[str, ...] = ("United States", "Israel", "Canada", "United Kingdom")
    # Countries with the middle location penalty.
    europe_countries: tuple[str, ...] = (
        "Austria", "Belgium", "Croatia", "Czech Republic", "France", "Germany", "Ireland", "Italy",
        "Netherlands", "Poland", "Portugal", "Slovakia", "Slovenia", "Spain", "Switzerland", "Ukraine",
    )
    europe_penalty: float = -25.0
    other_country_penalty: float = -50.0
    business_model_keyword: str = "vertical saas"
    business_model_bonus: float = 10.0
    # Workforce-share spellings that count as home (onshore) staff.
    workforce_home: tuple[str, ...] = (
        "United States", "USA", "U.S.A.", "Israel", "Canada", "United Kingdom", "UK", "U.K.",
    )
    offshore_country: str = "India"
    offshore_home_max: float = 35.0
    offshore_country_min: float = 40.0
    offshore_other_min: float = 70.0
    offshore_penalty: float = -50.0
    # Size caps: total raised and last round in dollars, valuation in millions.
    max_total_raised: float = 45_000_000.0
    max_valuation: float = 175.0
    max_last_round: float = 25_000_000.0
    oversize_penalty: float = -100.0
    small_company_penalty: float = -50.0
    age_band_points: float = 10.0
    bonus_possible_points: float = 20.0
    top_metric_count: int = 9
    # Fixed first-pass band cut-offs.
    fixed_good_above: float = 40.0
    fixed_middle_above: float = 35.0
    relative_middle_gap: float = 10.0
    top_k: int = 200


@dataclass(frozen=True)
class CalibrationParams:
    """Outlier clustering parameters of the calibration run."""

    eps: float = 1.5
    min_samples: tuple[tuple[str, int], ...] = (("SEED", 2), ("SERIES_A", 2), ("SERIES_B", 3))
    components: int = 2
    fixed_weight_metric: str = "days_since_founded"
    max_label_rounds: int = 200


@dataclass(frozen=True)
class MatchingRules:
    """Investor-to-firm name matching rules."""

    priority_labels: tuple[str, ...] = ("Low Priority", "Medium Priority", "High Priority")
    # Corporate suffixes stripped from firm names, tried in this order, each once.
    suffixes: tuple[str, ...] = (
        "capital", "ventures", "venture partners", "partners", "vc",
        "venture capital", "fund", "equity", "management", "group",
    )
    min_contained_length: int = 4
    placeholder_investors: tuple[str, ...] = ("", "n/a", "unknown")


@dataclass(frozen=True)
class Config:
    rules: ScoringRules = field(default_factory=ScoringRules)
    calibration: CalibrationParams = field(default_factory=CalibrationParams)
    matching: MatchingRules = field(default_factory=MatchingRules)


DEFAULT = Config()
