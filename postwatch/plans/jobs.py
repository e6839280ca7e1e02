"""Batch jobs over a data folder, one function per report or table.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that keep a
table (post table, quarantine, repaired store, side tables, models) write it
under a fresh folder of the shared work root and return what a reader of
that table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.functions.text import drop_stop_words, word_tokens
from postwatch.functions.timefmt import format_hms, to_minute, to_second
from postwatch.ml import models, tuning
from postwatch.ml.features import char_ngrams as add_char_ngrams
from postwatch.ml.features import hashed_counts
from postwatch.operators import conversation, latency, networks, posts as post_ops, support, trends, volume, words
from postwatch.operators.filters import (
    branch,
    drop_off_topic as drop_blocked,
    filter_language as keep_languages,
    track_keywords as keep_keywords,
)
from postwatch.operators.sentiment import lexicon_sentiment as lexicon_labels
from postwatch.plans.inputs import Inputs
from postwatch.schema import ENRICHED_COLUMNS, POST_COLUMNS, SNAPSHOT_COLUMNS
from postwatch.session import new_work_dir
from postwatch.sinks.tables import AuthorTable
from postwatch.sources.lexicon import lexicon_conflicts as find_conflicts
from postwatch.sources.statuses import quarantined_statuses, valid_statuses
from postwatch.streaming.monitor import Monitor

# ---------------------------------------------------------------- statuses


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed status flattened to one typed row."""
    return Inputs(spark, data_dir).statuses()


def validate_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine statuses whose creation time or author cannot be read.

    The quarantine is written with the reason, and the valid rows are written
    to a table beside it. Returns the quarantine.
    """
    inputs = Inputs(spark, data_dir)
    root = new_work_dir(spark, "validated")
    target = f"{root}/quarantine"
    valid_statuses(inputs.statuses(keep_raw_time=True)).write.parquet(f"{root}/valid")
    quarantined_statuses(inputs.statuses(keep_raw_time=True)).write.parquet(target)
    return spark.read.parquet(target)


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation second and minute of every status, in UTC."""
    s = Inputs(spark, data_dir).statuses()
    return s.select(
        "tweet_id",
        to_second(F.col("created_at")).alias("created_at"),
        to_minute(F.col("created_at")).alias("date"),
    )


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return keep_languages(inputs.statuses(), inputs.config.languages).select("tweet_id", "lang", "received_at")


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return keep_keywords(inputs.statuses(), inputs.config.track).select("tweet_id", "body", "received_at")


def drop_off_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return drop_blocked(inputs.statuses(), inputs.config.blocked).select("tweet_id", "body", "received_at")


def drop_off_topic_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return drop_blocked(inputs.statuses(), inputs.config.blocked, normalize=True).select(
        "tweet_id", "body", "received_at"
    )


def split_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch(Inputs(spark, data_dir).statuses()).select("tweet_id", "received_at", "branch")


def on_topic_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).on_topic().select(
        "tweet_id", "user_id", "body", "created_at", "is_retweet", "received_at"
    )


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).statuses().select(
        "tweet_id", "received_at", "user_mentions", "hashtags", "urls"
    )


# ---------------------------------------------------------------- sentiment


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Inputs(spark, data_dir).statuses()
    return s.select("tweet_id", "received_at", word_tokens(F.col("body")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    tokens = drop_stop_words(word_tokens(F.col("body")), inputs.lexicon.stop)
    return inputs.statuses().select("tweet_id", "received_at", tokens.alias("tokens"))


def lexicon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.with_weights(inputs.statuses()).select(
        "tweet_id", "received_at", "pos_weight", "neg_weight"
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.with_sentiment(inputs.statuses()).select(
        "tweet_id", "received_at", "score", "sentiment"
    )


def lexicon_sentiment_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.with_sentiment(inputs.statuses(), fold=True).select(
        "tweet_id", "received_at", "score", "sentiment"
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).lexicon_entries


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_conflicts(Inputs(spark, data_dir).lexicon_entries)


# ---------------------------------------------------------------- volume


def _scored_posts(inputs: Inputs) -> DataFrame:
    return inputs.with_sentiment(inputs.posts())


def post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.post_volume(Inputs(spark, data_dir).posts())


def sentiment_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.sentiment_by_minute(_scored_posts(Inputs(spark, data_dir)))


def top_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active on-topic authors of each UTC day."""
    return volume.top_authors_per_day(Inputs(spark, data_dir).posts())


def distinct_authors_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors of every hour, day and week, from a written table of minute sketches."""
    table = AuthorTable(spark, new_work_dir(spark, "author-sketches")).create()
    table.write(volume.author_sketches(Inputs(spark, data_dir).on_topic()), 0)
    return volume.authors_per_period(table.minutes())


def distinct_authors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.distinct_authors_per_minute(Inputs(spark, data_dir).posts())


# ---------------------------------------------------------------- trends


def _tags(inputs: Inputs, normalize: bool = False) -> DataFrame:
    return trends.explode_hashtags(inputs.on_topic(), normalize=normalize)


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(Inputs(spark, data_dir))


def explode_hashtags_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(Inputs(spark, data_dir), normalize=True)


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    cfg = inputs.config
    return trends.hashtag_window_counts(_tags(inputs), cfg.trend_window, cfg.trend_slide)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return trends.top_hashtags(trends.minute_tag_counts(_tags(inputs)), inputs.config.top_k)


def trend_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    ranked = trends.top_hashtags(trends.minute_tag_counts(_tags(inputs)), inputs.config.top_k)
    return trends.trend_maps(ranked)


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag first appeared on-topic and its uses in its first hour."""
    return trends.hashtag_first_seen(_tags(Inputs(spark, data_dir)))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative posts per day and hashtag."""
    return trends.sentiment_by_hashtag(_scored_posts(Inputs(spark, data_dir)))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag was used far more than usual, to date outages and campaigns."""
    return trends.hashtag_bursts(_tags(Inputs(spark, data_dir)))


def heavy_hitter_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.heavy_hitter_hashtags(_tags(Inputs(spark, data_dir)))


# ---------------------------------------------------------------- replies and reposts


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return conversation.response_times(inputs.posts(), inputs.known()).select(
        "tweet_id", "received_at", "reply_id", "response_seconds"
    )


def response_times_lookback(spark: SparkSession, data_dir: str, lookback_days: int = 3) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return conversation.response_times(
        inputs.posts(), inputs.known(), lookback_seconds=lookback_days * 86_400
    ).select("tweet_id", "received_at", "reply_id", "response_seconds")


def format_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_times(spark, data_dir).select(
        "tweet_id",
        "received_at",
        "response_seconds",
        format_hms(F.col("response_seconds")).alias("response_time"),
    )


def _enriched(inputs: Inputs) -> DataFrame:
    return post_ops.enrich_posts(inputs.posts(), inputs.lexicon, inputs.known())


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(Inputs(spark, data_dir)).select(*ENRICHED_COLUMNS)


def reposts_of_known_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return conversation.reposts_of_known_posts(inputs.reposts(), inputs.known()).select(
        "tweet_id", "received_at", "retweeted_id", "retweeted_user_id", "retweeted_count", "created_at"
    )


def orphan_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts of unknown originals, kept in a side table until the original
    appears."""
    inputs = Inputs(spark, data_dir)
    target = new_work_dir(spark, "orphan-reposts")
    conversation.orphan_reposts(inputs.reposts(), inputs.known()).select(
        "tweet_id", "received_at", "retweeted_id", "retweeted_count"
    ).write.parquet(target)
    return spark.read.parquet(target)


def _refreshed(inputs: Inputs) -> DataFrame:
    totals = conversation.latest_repost_totals(inputs.reposts())
    return conversation.refresh_repost_counts(totals, inputs.known())


def refresh_repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refreshed(Inputs(spark, data_dir))


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's influence in the network of brand reposts."""
    return networks.influential_authors(networks.repost_links(Inputs(spark, data_dir).reposts()))


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that repost one another."""
    return networks.repost_communities(networks.repost_links(Inputs(spark, data_dir).reposts()))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that repost largely the same posts, a sign of a coordinated campaign."""
    return networks.coordinated_accounts(Inputs(spark, data_dir).reposts())


# ---------------------------------------------------------------- post table


def _write_posts(inputs: Inputs) -> DataFrame:
    """Merge the enriched archive into the stored table; write and reread."""
    target = new_work_dir(inputs.spark, "post-table")
    merged = post_ops.merge_posts(inputs.post_store(), _enriched(inputs))
    merged.write.parquet(target)
    return inputs.spark.read.parquet(target)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_posts(Inputs(spark, data_dir)).select(*POST_COLUMNS)


def _snapshot_full(inputs: Inputs) -> DataFrame:
    return post_ops.apply_repost_counts(_write_posts(inputs), _refreshed(inputs))


def post_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_full(Inputs(spark, data_dir)).select(*SNAPSHOT_COLUMNS)


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.author_sentiment_summary(_snapshot_full(Inputs(spark, data_dir))).select(
        "user_id", "screen_name", "posts", "positive", "neutral", "negative", "unscored"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation.reply_threads(_snapshot_full(Inputs(spark, data_dir)))


def reply_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = latency.matched_replies(_enriched(Inputs(spark, data_dir)))
    return latency.reply_latency_summary(replies)


def reply_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = latency.matched_replies(_enriched(Inputs(spark, data_dir)))
    return latency.reply_latency_percentiles(replies)


def support_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning a brand account that no brand account answered,
    with how long they have waited."""
    inputs = Inputs(spark, data_dir)
    columns = ["user_id", "user_screen_name", "reply_id"]
    replies = inputs.statuses().select(*columns).unionByName(inputs.post_store().select(*columns))
    return support.support_backlog(_write_posts(inputs), inputs.config.track, replies)


def _support_rows(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """On-topic and stored posts, and every status or stored post that may be an answer."""
    stored = inputs.post_store()
    columns = ["user_id", "tweet_id", "created_at", "body"]
    posts = inputs.posts().select(*columns).unionByName(stored.select(*columns))
    columns += ["user_screen_name", "reply_id"]
    replies = inputs.statuses().select(*columns, "is_retweet").unionByName(
        stored.select(*columns, F.lit(False).alias("is_retweet"))
    )
    return posts, replies


def response_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of posts to brand accounts that got a brand reply within an hour."""
    inputs = Inputs(spark, data_dir)
    return support.response_rate_by_hour(*_support_rows(inputs), inputs.config.track)


def support_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations with their length and the customer's mood at both ends."""
    inputs = Inputs(spark, data_dir)
    messages = support.support_messages(*_support_rows(inputs), inputs.config.track)
    return support.support_sessions(messages, inputs.lexicon)


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose negative share jumps above the trailing hour's."""
    return volume.sentiment_shift_alerts(volume.sentiment_by_minute(_scored_posts(Inputs(spark, data_dir))))


def find_posts(spark: SparkSession, data_dir: str, author: str | None = "Velora_aide", sentiment: str | None = "NEGATIVE") -> DataFrame:
    """Stored posts of one author with one sentiment."""
    found = post_ops.find_posts(Inputs(spark, data_dir).post_store(), author=author, sentiment=sentiment)
    return found.select("tweet_id", "user_id", "body", "user_screen_name", "created_at", "sentiment")


def repair_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the legacy store in current conventions, as a new table."""
    target = new_work_dir(spark, "repaired-store")
    repaired = post_ops.repair_stored_posts(Inputs(spark, data_dir).post_store())
    repaired.write.parquet(target)
    return spark.read.parquet(target).select(
        "tweet_id", "user_id", "reply_id", "user_mentions", "hashtags", "urls", "response_seconds", "response_time"
    )


def rescore_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored posts with the sentiment that today's word lists give.

    Returns the old and new sentiment of every post.
    """
    inputs = Inputs(spark, data_dir)
    stored = inputs.post_store()
    inputs.with_sentiment(stored).select(*stored.columns).write.parquet(new_work_dir(spark, "rescored-store"))
    rescored = inputs.with_sentiment(stored.withColumnRenamed("sentiment", "old_sentiment"))
    changed = ~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))
    return rescored.select("tweet_id", "user_id", "old_sentiment", "sentiment", changed.alias("changed"))


def surging_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose share of an hour's posts is three times that of the day before."""
    inputs = Inputs(spark, data_dir)
    return words.surging_words(_write_posts(inputs), inputs.lexicon)


def monitor_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor once over the whole archive as a single batch.

    Writes the quarantine, post, volume, trend and repost tables exactly as
    the stream would, and returns the post table readers see.
    """
    inputs = Inputs(spark, data_dir)
    monitor = Monitor(spark, inputs.config, inputs.lexicon, new_work_dir(spark, "monitor"), inputs.post_store())
    monitor.process_batch(inputs.statuses(keep_raw_time=True), 0, stage_as_table=True)
    return monitor.post_table().select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- models


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).labelled()


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return models.train_test_split(Inputs(spark, data_dir).labelled(), seed).select("line_no", "id", "side")


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_char_ngrams(Inputs(spark, data_dir).labelled()).select("line_no", "grams")


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashed_counts(add_char_ngrams(Inputs(spark, data_dir).labelled()))


_NB_PARAMS = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("log_prob", T.DoubleType()),
    ]
)


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-bucket log probabilities of the fitted model."""
    model = models.fit(models.naive_bayes_pipeline(), Inputs(spark, data_dir).labelled())
    return spark.createDataFrame(models.naive_bayes_parameters(model), _NB_PARAMS)


def _held_out(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    rows = inputs.labelled()
    test = F.col("id").isNotNull() & (F.pmod(F.col("id"), F.lit(5)) == 0)
    return rows.where(~test), rows.where(test)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on ids not divisible by 5, scored on the rest."""
    train, test = _held_out(Inputs(spark, data_dir))
    model = models.fit(models.naive_bayes_pipeline(), train)
    return models.score(model, test).select("line_no", "id", "label", "prediction", "text")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.accuracy(score_batch(spark, data_dir))


def compare_sentiment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word lists and the Naive Bayes model label the same held-out texts."""
    inputs = Inputs(spark, data_dir)
    scored = lexicon_labels(score_batch(spark, data_dir), inputs.lexicon, body="text")
    return models.compare_methods(scored.withColumnRenamed("sentiment", "word_lists"))


def suggest_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark positive or negative labelled texts but are in no word list."""
    inputs = Inputs(spark, data_dir)
    return words.suggest_lexicon_words(inputs.labelled(), inputs.lexicon)


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sample_predictions(score_batch(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the held-out model with its featurizer, load it in a new session
    from the returned path, and score the held-out rows there."""
    train, test = _held_out(Inputs(spark, data_dir))
    model = models.fit(models.naive_bayes_pipeline(), train)
    path = models.save_model(model, f"{new_work_dir(spark, 'models')}/naive_bayes")
    later = models.in_new_session(spark)
    loaded = models.load_model(path, later)
    rows = Inputs(later, data_dir)
    _, test_later = _held_out(rows)
    return models.score(loaded, test_later).select("line_no", "label", "prediction", "text")


def _training_job(spark: SparkSession, data_dir: str, pipeline, name: str, seed: int) -> DataFrame:
    rows = models.train_test_split(Inputs(spark, data_dir).labelled(), seed)
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = models.fit(pipeline, train)
    scored = models.score(model, test)
    # Only the rows shown are scored here, not all held-out rows once more.
    models.sample_predictions(models.score(model, models.first_rows(test))).show(10, truncate=60)
    path = models.save_model(model, f"{new_work_dir(spark, 'models')}/{name}")
    return models.accuracy(scored).select(
        F.col("n").alias("n_test"), "correct", "accuracy", "majority_rate", F.lit(path).alias("model_path")
    )


def train_nb_sentiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Parse, split 80/20, fit Naive Bayes, evaluate, show samples, save."""
    return _training_job(spark, data_dir, models.naive_bayes_pipeline(), "naive_bayes", seed)


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Naive Bayes settings on unseen texts, then fit and save the model with the best."""
    rows = Inputs(spark, data_dir).labelled()
    settings = tuning.tune_naive_bayes(rows)
    best = settings.where("chosen AND n > 0").first()
    if best:
        pipeline = models.naive_bayes_pipeline(smoothing=best.smoothing, num_features=best.buckets, gram_size=best.grams)
        models.save_model(models.fit(pipeline, rows), f"{new_work_dir(spark, 'models')}/naive_bayes_tuned")
    return settings


def train_rf_sentiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Parse, split 80/20, fit the 200-tree forest, evaluate, show samples, save."""
    return _training_job(spark, data_dir, models.random_forest_pipeline(), "random_forest", seed)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on every labelled row; report its feature importances."""
    model = models.fit(models.random_forest_pipeline(), Inputs(spark, data_dir).labelled())
    forest = model.stages[-1]
    imp = forest.featureImportances
    rows = [(int(i), float(v)) for i, v in zip(imp.indices, imp.values)]
    schema = T.StructType([T.StructField("feature", T.IntegerType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def score_archive_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every on-topic post of the archive with the saved model and
    write the scores to a table."""
    inputs = Inputs(spark, data_dir)
    model = models.fit(models.naive_bayes_pipeline(), inputs.labelled())
    path = models.save_model(model, f"{new_work_dir(spark, 'models')}/naive_bayes")
    loaded = models.load_model(path)
    texts = inputs.posts().select("tweet_id", F.col("body").alias("text"))
    target = new_work_dir(spark, "scored-posts")
    models.score(loaded, texts).write.parquet(target)
    return spark.read.parquet(target)
