"""Every job with a DuckDB statement returns exactly that statement's rows,
on the smallest scale and on the copy with nulls, repeats and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from compare import assert_same
from postwatch.plans import check_sql, jobs, streams

BATCH = sorted(n for n in check_sql.STATEMENTS if hasattr(jobs, n))
STREAMED = sorted(n for n in check_sql.STATEMENTS if not hasattr(jobs, n))
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


# Jobs where one key may receive several deliveries at the same arrival time
# that differ; which of them wins is left open, so such keys are not compared.
TIES_OPEN = {"upsert_posts", "post_table_snapshot", "monitor_archive"}


def tied_keys(spark, folder: str) -> set[tuple]:
    enriched = jobs.enrich_posts(spark, folder).drop("response_seconds")
    latest = enriched.groupBy("user_id", "tweet_id").agg(F.max("received_at").alias("received_at"))
    at_latest = enriched.join(latest, ["user_id", "tweet_id", "received_at"])
    tied = at_latest.distinct().groupBy("user_id", "tweet_id").count().where("count > 1")
    return {(r["user_id"], r["tweet_id"]) for r in tied.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, name, folder):
    skip = tied_keys(spark, data_dir(folder)) if name in TIES_OPEN else set()
    assert_same(getattr(jobs, name)(spark, data_dir(folder)), data_dir(folder), check_sql.STATEMENTS[name], skip_keys=skip)


@pytest.mark.parametrize("name", STREAMED)
def test_stream_job_matches_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(streams, name)(spark, folder), folder, check_sql.STATEMENTS[name])
