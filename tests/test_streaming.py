"""Streams equal batch, replays change nothing, restarts lose nothing."""

from __future__ import annotations

import datetime as dt

from builders import CONFIG, LEXICON, T0, data_dir, status, statuses
from postwatch.plans import jobs, streams
from postwatch.session import new_work_dir
from postwatch.sinks.tables import BatchTable, VOLUME
from postwatch.streaming.monitor import Monitor


def bag(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_batch_table_rewrite_is_idempotent(spark):
    table = BatchTable(spark, new_work_dir(spark, "t"), VOLUME).create()
    assert table.read().count() == 0
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 2), 3)], "date timestamp, count long")
    table.write(rows, 0)
    table.write(rows, 1)
    before = bag(table.read())
    table.write(rows, 1)
    assert bag(table.read()) == before


def test_monitor_batch_written_twice_changes_nothing(spark):
    rows = [
        status(1, "velora merci", at=T0),
        status(2, "velora nul", at=T0 + dt.timedelta(seconds=30), reply_to=1),
        status(3, "RT velora merci", at=T0 + dt.timedelta(minutes=1), repost_of=(1, 1, 4)),
        status(4, "velora #t #t", at=T0 + dt.timedelta(minutes=2)),
    ]
    monitor = Monitor(spark, CONFIG, LEXICON, new_work_dir(spark, "m"))
    batch = statuses(spark, rows, keep_raw_time=True)
    monitor.process_batch(batch, 0)
    first = (bag(monitor.post_table()), bag(monitor.volume.totals()), bag(monitor.trends.counts()))
    monitor.process_batch(batch, 0)
    again = (bag(monitor.post_table()), bag(monitor.volume.totals()), bag(monitor.trends.counts()))
    assert first == again
    table = {r["tweet_id"]: r for r in monitor.post_table().collect()}
    assert table[1]["retweet_count"] == 4
    assert table[2]["response_time"] == "00:00:30"
    assert bag(monitor.volume.totals(), ["count"]) == [(1,), (2,)]


def test_late_original_picks_up_earlier_repost(spark):
    monitor = Monitor(spark, CONFIG, LEXICON, new_work_dir(spark, "m"))
    monitor.process_batch(statuses(spark, [status(3, "RT velora", at=T0, repost_of=(1, 1, 9))], True), 0)
    assert monitor.post_table().count() == 0
    monitor.process_batch(statuses(spark, [status(1, "velora", at=T0 - dt.timedelta(hours=1))], True), 1)
    assert [r["retweet_count"] for r in monitor.post_table().collect()] == [9]


def test_stream_monitor_equals_batch_except_late_parents(spark):
    folder = data_dir("sf0.001")
    streamed = {(r["user_id"], r["tweet_id"]): r for r in streams.stream_monitor(spark, folder).collect()}
    batch = {(r["user_id"], r["tweet_id"]): r for r in jobs.monitor_archive(spark, folder).collect()}
    assert streamed.keys() == batch.keys()
    for key, row in batch.items():
        s = streamed[key]
        for col in row.asDict():
            if col == "response_time":
                assert s[col] in (row[col], None)
            else:
                assert s[col] == row[col], (key, col)


def test_streamed_latency_is_batch_latency_or_null(spark):
    folder = data_dir("sf0.001")
    batch = {}
    for r in jobs.response_times(spark, folder).collect():
        batch.setdefault(r["tweet_id"], r["response_seconds"])
    rows = streams.stream_response_times(spark, folder).collect()
    assert len(rows) == jobs.response_times(spark, folder).count()
    assert all(r["response_seconds"] in (None, batch[r["tweet_id"]]) for r in rows)


def test_windowed_stream_never_exceeds_batch(spark):
    folder = data_dir("sf0.001")
    batch = {(r["start"], r["hashtag"]): r["count"] for r in jobs.hashtag_window_counts(spark, folder).collect()}
    streamed = streams.stream_hashtag_windows(spark, folder).collect()
    assert streamed and all(r["count"] <= batch[(r["start"], r["hashtag"])] for r in streamed)


def test_trend_table_equals_batch_maps(spark):
    folder = data_dir("sf0.001")
    as_items = lambda df: sorted((r["date"], tuple(sorted(r["hashtags"].items()))) for r in df.collect())
    assert as_items(streams.write_trends(spark, folder)) == as_items(jobs.trend_maps(spark, folder))


def test_preview_shows_at_most_ten_enriched_posts_per_batch(spark):
    folder = data_dir("sf0.001")
    shown = streams.preview_stream(spark, folder)
    per_batch = shown.groupBy("batch_id").count().collect()
    assert per_batch and all(r["count"] <= 10 for r in per_batch)
    enriched = {(r["tweet_id"], r["body"], r["sentiment"]) for r in jobs.enrich_posts(spark, folder).collect()}
    assert all((r["tweet_id"], r["body"], r["sentiment"]) in enriched for r in shown.collect())


def test_stream_scores_equal_batch_scores(spark):
    folder = data_dir("sf0.001")
    assert bag(streams.stream_predict_nb(spark, folder)) == bag(jobs.score_archive_nb(spark, folder))


def test_forest_stream_scores_the_same_posts(spark):
    folder = data_dir("sf0.001")
    rf = streams.stream_predict_rf(spark, folder)
    assert bag(rf, ["tweet_id", "text"]) == bag(jobs.score_archive_nb(spark, folder), ["tweet_id", "text"])
    assert {r["prediction"] for r in rf.collect()} <= {0.0, 1.0}


def test_monitor_lookback_bounds_history(spark):
    old = status(1, "velora", at=T0 - dt.timedelta(days=5))
    recent = status(2, "velora", at=T0 - dt.timedelta(hours=2))
    replies = [
        status(3, "velora", at=T0, reply_to=1),
        status(4, "velora", at=T0, reply_to=2),
    ]
    monitor = Monitor(spark, CONFIG, LEXICON, new_work_dir(spark, "m"), lookback_seconds=3 * 86400)
    monitor.process_batch(statuses(spark, [old, recent], True), 0)
    monitor.process_batch(statuses(spark, replies, True), 1)
    latency = {r["tweet_id"]: r["response_seconds"] for r in monitor.posts.deliveries().collect()}
    assert latency[3] is None and latency[4] == 7200


def test_compaction_keeps_the_table_as_read(spark):
    root = new_work_dir(spark, "m")
    monitor = Monitor(spark, CONFIG, LEXICON, root, outputs=("posts",))
    monitor.process_batch(statuses(spark, [status(1, "velora merci"), status(2, "velora nul")], True), 0)
    monitor.process_batch(statuses(spark, [status(1, "velora nul", received=T0 + dt.timedelta(hours=1))], True), 1)
    before = bag(monitor.posts.latest())
    compacted = monitor.posts.compact(f"{root}/compacted", f"{root}/posts-after")
    assert bag(compacted.latest()) == before
    assert monitor.volume.read().count() == 0


def test_compacting_monitor_reads_the_same_and_survives_replay(spark):
    rows = [
        status(i, "velora #t merci" if i % 3 else "RT velora", at=T0 + dt.timedelta(seconds=20 * i),
               reply_to=i - 1 if i % 4 == 0 and i else None, repost_of=(i - 1, 1, i) if i % 3 == 0 and i else None)
        for i in range(12)
    ]
    batches = [statuses(spark, rows[i:i + 3], True) for i in range(0, 12, 3)]

    def run(compact_every):
        root = new_work_dir(spark, "gen")
        monitor = Monitor(spark, CONFIG, LEXICON, root, compact_every=compact_every)
        for b, df in enumerate(batches):
            monitor.process_batch(df, b)
        return root, monitor

    _, plain = run(None)
    root, compacting = run(2)
    assert compacting.generation == 2
    expect = (bag(plain.post_table()), bag(plain.volume.totals()), bag(plain.trends.counts()))
    assert (bag(compacting.post_table()), bag(compacting.volume.totals()), bag(compacting.trends.counts())) == expect
    # A restarted monitor finds the newest generation and skips batches it folded.
    again = Monitor(spark, CONFIG, LEXICON, root, compact_every=2)
    assert (again.generation, again.folded_through) == (2, 3)
    again.process_batch(batches[3], 3)
    again.process_batch(batches[1], 1)
    assert (bag(again.post_table()), bag(again.volume.totals()), bag(again.trends.counts())) == expect
