"""Report documents: one per catalog report, rows in display order; the stream publishes the same."""

from __future__ import annotations

import json

from shelterlens.plans import catalog as K
from shelterlens.plans import jobs
from shelterlens.sources import tables as T


def test_report_documents_hold_each_report(spark, sf_small):
    docs = {r.doc_id: json.loads(r.body)["data"] for r in jobs.report_documents(spark, sf_small).collect()}
    assert sorted(docs) == sorted(r.name for r in K.CATALOG)
    counts = docs["outcome_counts"]
    assert [d["count"] for d in counts] == sorted((d["count"] for d in counts), reverse=True)
    assert len(docs["outcome_by_org"]) == jobs.outcome_by_org(spark, sf_small).count()
    assert docs["latest_day_count"] == [{"cnt": jobs.latest_day_count(spark, sf_small).first().cnt}]


def test_report_stream_equals_batch(spark, sf_small):
    batch = sorted(tuple(r) for r in jobs.report_documents(spark, sf_small).collect())
    stream = sorted(tuple(r) for r in jobs.report_refresh_stream(spark, sf_small).collect())
    assert batch == stream


def test_register_views(spark, sf_small):
    names = T.register_views(spark, sf_small)
    assert "animal_info" in names
    n = spark.sql("SELECT count(*) AS n FROM animal_info WHERE processState = '보호중'").first().n
    assert n == T.animal_info(spark, sf_small).where("processState = '보호중'").count()


def test_counts_derived_reports_equal_direct_reports(spark, sf_mid):
    from shelterlens.plans import pipelines as PL

    inputs = PL.report_inputs(spark, T.animal_info(spark, sf_mid), jobs.analytics_versions(spark, sf_mid),
                              T.iso_kr(spark, sf_mid), T.family_income_info(spark, sf_mid),
                              T.animal_register(spark, sf_mid), jobs.REPORT_AS_OF)
    for report in K.CATALOG:
        derived = sorted((tuple(r) for r in report.build(inputs).collect()), key=repr)
        direct = sorted((tuple(r) for r in getattr(jobs, report.name)(spark, sf_mid).collect()), key=repr)
        assert derived == direct, report.name
