"""The incremental analytics table and report counts equal a full build after any split into batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelterlens.operators import analytics as A
from shelterlens.operators import cube as CB
from shelterlens.plans import jobs
from shelterlens.session import new_run_dir
from shelterlens.sources import tables as T
from shelterlens.streaming import sources as SS
from shelterlens.streaming import upkeep


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_restarts_and_late_days_change_nothing(spark, sf_small):
    run = new_run_dir(spark, "test_upkeep")
    src, root, checkpoint = (os.path.join(run, x) for x in ("src", "store", "checkpoint"))
    raw = T.animal_info(spark, sf_small).where("desertionNo % 5 = 0")
    day = F.col("created_date")
    late = raw.where((day == "2023-03-31") & (F.dayofmonth("happenDt") < 15))

    def land(df):
        df.coalesce(1).write.mode("append").parquet(src)
        stream = SS.stream_folder(spark, src, raw, max_files_per_trigger=1)
        upkeep.start_upkeep(stream, root, checkpoint).awaitTermination()

    land(raw.where(day > "2023-04-20"))
    land(raw.where(day <= "2023-04-20").subtract(late))
    land(late)
    versions = spark.read.parquet(os.path.join(root, "versions")).count()
    again = raw.where(day == "2023-05-20")
    land(again)  # a load day with known versions only
    assert spark.read.parquet(os.path.join(root, "versions")).count() == versions
    assert spark.read.schema("desertionNo long").parquet(os.path.join(root, "decoded", "batch=3")).count() == 0
    upkeep.take_in(late, 2, root)  # a replay

    got = upkeep.analytics_table(spark, root)
    decoded = A.decode_notices(raw, keep=("created_date",))
    want = decoded.groupBy(*A.ANALYTICS_COLUMNS).agg(F.min("created_date").alias("first_day"))
    assert _rows(got) == _rows(want)
    assert _rows(upkeep.report_counts(spark, root)) == _rows(CB.report_counts(A.build_analytics(raw)))
    assert _rows(upkeep.day_counts(spark, root)) == _rows(CB.day_counts(raw.union(again)))


def test_fingerprints_tell_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None)], "x string, y string")
    assert df.select(upkeep.fingerprint(["x", "y"])).distinct().count() == 4


def test_the_job_equals_the_full_build(spark, sf_small):
    got = upkeep.analytics_upkeep_stream(spark, sf_small)
    assert _rows(got.drop("first_day")) == _rows(jobs.analytics_versions(spark, sf_small))
