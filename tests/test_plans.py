"""Physical-plan checks: pushdown and pruning reach the scan, the text path stays in the JVM."""

import pytest

from newsprism.plans import article_jobs, history_jobs, report_jobs
from newsprism.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_python_udf(spark, data_root):
    plan = _plan(article_jobs.enriched_articles(spark, f"{data_root}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_keep_first_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(article_jobs.dedup_keep_first(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = report_jobs.active_sources(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "url" not in read_schema and "launches" not in read_schema


def test_dynamic_overwrite_keeps_other_years(spark, data_root):
    folder = f"{data_root}/sf0.001"
    both = history_jobs.history_dynamic_overwrite(spark, folder)
    full = history_jobs.history_archive_by_year(spark, folder)
    assert both.count() > 0
    years_full = {r["year"] for r in full.select("year").distinct().collect()}
    years_both = {r["year"] for r in both.select("year").distinct().collect()}
    assert years_both == years_full


@pytest.mark.parametrize("years", [[2024], [None], [2023, 2025]])
def test_history_year_read_returns_selected_years(spark, data_root, years):
    got = history_jobs.history_year_read(spark, f"{data_root}/sf0.001", years)
    assert {r["year"] for r in got.select("year").distinct().collect()} <= set(years)
