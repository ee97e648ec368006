"""Physical plans of the reports: no Python evaluation, map-side limits."""

from __future__ import annotations

import pytest

from quarry.plans import links, mirror, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        series.best_year,
        series.top_series_per_year,
        series.series_with_population,
        links.harvest_links,
        mirror.plan_by_fingerprint,
        mirror.stale_local_files,
    ],
)
def test_reports_run_without_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_limits_before_shuffle(spark, sf_small):
    plan = _plan(series.top_series_per_year(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(series.best_year(spark, sf_small))
    assert "ReadSchema: struct<series_id:string,year:string,value:string>" in plan
