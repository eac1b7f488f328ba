"""Each query with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from cohortscore.plans import queries as Q
from cohortscore.plans.reference_sql import BY_QUERY
from compare import diff

# Queries whose reference SQL is quick enough to also run on the table copy
# with nulls, repeated rows and repeated keys.
ODD = ["entry_flatten", "field_pivot", "dropdown_decode", "multiselect_decode", "scalar_decode",
       "utc_to_local_date", "ingest_candidates", "workforce_shares", "investor_explode", "ingest_firms",
       "priority_filter", "entry_field_audit", "numeric_coerce", "days_since_funding", "days_since_founded",
       "training_cohorts", "exemplar_long", "median_impute", "standardize", "stage_model",
       "current_locations", "report_date_stamp", "field_value_counts", "orphan_field_values",
       "replace_single_value", "replace_multi_value", "field_values_snapshot", "simple_score",
       "explain_relative", "investor_connections", "match_base_name"]


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, name):
    base = str(data_dir / "sf0.001")
    assert diff(getattr(Q, name)(spark, base), BY_QUERY[name], base) is None


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    base = str(data_dir / "odd")
    assert diff(getattr(Q, name)(spark, base), BY_QUERY[name], base) is None
