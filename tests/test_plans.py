"""Physical-plan properties: scoring stays JVM-side and scans read only the columns they need."""

from cohortscore.operators import entries as E
from cohortscore.operators import scoring as S
from cohortscore.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_and_does_not_shuffle_candidates(spark, data_dir):
    run = Q.Run(spark, str(data_dir / "sf0.001"))
    plan = _plan(S.simple_scores(run.candidates, run.model))
    assert "EvalPython" not in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_decode_prunes_the_entry_scan(spark, data_dir):
    entries = spark.read.parquet(str(data_dir / "sf0.001" / "org_entries.parquet"))
    plan = _plan(E.entry_flatten(entries).select("row_id", "page_no"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "entity" not in scan and "fetched_at" not in scan
