"""Plan checks: no Python on executors, no Cartesian products, filters and columns pushed to scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelterlens.plans import jobs

READ_ONLY_JOBS = [
    jobs.latest_day_count, jobs.in_care_count, jobs.outcome_counts, jobs.outcome_share_by_infancy,
    jobs.outcome_by_org, jobs.outcome_by_species, jobs.quarterly_counts, jobs.province_counts,
    jobs.region_code_counts, jobs.income_vs_cases, jobs.age_distribution, jobs.breed_stray_vs_registered,
    jobs.in_care_listing, jobs.outcome_share_by_org, jobs.outcome_share_by_infancy_species,
    jobs.outcome_subtotals, jobs.quarterly_counts_by_species, jobs.monthly_intake_by_species, jobs.org_top_k,
    jobs.region_intensity, jobs.current_notice_versions, jobs.approx_distinct_notices_by_org, jobs.breed_rollup,
    jobs.quarter_pivot, jobs.outcome_series, jobs.org_label_order, jobs.value_bands, jobs.status_latest,
    jobs.notice_state_timeline, jobs.care_duration_by_outcome, jobs.approx_stay_quantiles,
    jobs.shelter_occupancy_daily, jobs.decode_failures, jobs.raw_duplicate_audit, jobs.notice_lookup,
    jobs.response_health_by_date, jobs.completeness_gate, jobs.ingest_run_metrics, jobs.snapshot_change_metrics,
    jobs.listing_labels, jobs.listing_page_forward, jobs.listing_page_backward, jobs.listing_page_last,
    jobs.listing_page_count,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_or_cartesian(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_in_care_count_pushes_filters_and_prunes(spark, sf_small):
    text = plan_text(jobs.in_care_count(spark, sf_small))
    assert "PushedFilters: [IsNotNull(processState), IsNotNull(happenDt), EqualTo(processState,보호중)" in text
    assert "GreaterThanOrEqual(happenDt,2023-05-01)" in text
    assert "ReadSchema: struct<happenDt:date,processState:string>" in text


def test_reports_read_only_needed_columns(spark, sf_small):
    text = plan_text(jobs.monthly_intake_by_species(spark, sf_small))
    assert "ReadSchema: struct<desertionNo:bigint,happenDt:date,kindCd:string>" in text
    text = plan_text(jobs.status_latest(spark, sf_small))
    assert "HashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_duplicate_audit_shuffles_no_whole_rows(spark, sf_small):
    text = plan_text(jobs.raw_duplicate_audit(spark, sf_small))
    assert "Join" not in text


def test_latest_landing_broadcasts_the_day_table(spark, sf_small):
    text = plan_text(jobs.snapshot_change_metrics(spark, sf_small))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
