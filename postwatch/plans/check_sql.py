"""DuckDB SQL stating what each job returns, over the same tables as views.

Views are named after the tables (`statuses`, `post_store`, `training_lines`,
`lexicon_lines`, `watch_terms`). The statements are written independently of
the Spark jobs, row by row and with no shared code, so that tests can compare
the two. Each constant is named for what it computes; `STATEMENTS` maps job
names to them.
"""

from __future__ import annotations

# Flattened statuses with the creation time parsed (null for any other form).
_FLAT = r"""
flat AS (
  SELECT id AS tweet_id, "user".id AS user_id, "user".screen_name AS user_screen_name,
         text AS body, lang,
         CASE WHEN regexp_full_match(created_at,
                '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
              THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS created_at,
         favorite_count, retweet_count,
         CASE WHEN in_reply_to_status_id > 0 THEN in_reply_to_status_id END AS reply_id,
         coalesce(list_filter(list_transform(entities.user_mentions, lambda m: m.screen_name),
                              lambda v: v IS NOT NULL), []::VARCHAR[]) AS user_mentions,
         coalesce(list_filter(list_transform(entities.hashtags, lambda h: h."text"),
                              lambda v: v IS NOT NULL), []::VARCHAR[]) AS hashtags,
         coalesce(list_filter(list_transform(entities.urls, lambda u: u.expanded_url),
                              lambda v: v IS NOT NULL), []::VARCHAR[]) AS urls,
         retweeted_status IS NOT NULL AS is_retweet,
         retweeted_status.id AS retweeted_id,
         retweeted_status."user".id AS retweeted_user_id,
         retweeted_status.retweet_count AS retweeted_count,
         received_at,
         created_at AS raw_created_at
  FROM statuses
)"""

# Valid, in a kept language, naming a tracked term, holding no blocked token.
_TOPICAL = r"""
topical AS (
  SELECT f.* FROM flat f
  WHERE f.created_at IS NOT NULL AND f.user_id IS NOT NULL
    AND f.lang IN (SELECT term FROM watch_terms WHERE kind = 'language')
    AND NOT EXISTS (SELECT 1 FROM watch_terms w
                    WHERE w.kind = 'block' AND list_contains(string_split(f.body, ' '), w.term))
    AND EXISTS (SELECT 1 FROM watch_terms w
                WHERE w.kind = 'track'
                  AND regexp_matches(lower(f.body),
                        '(^|[^\p{L}\p{N}_])' || regexp_replace(lower(w.term), '([.^$|()\[\]{}*+?\\])', '\\\1', 'g')
                        || '($|[^\p{L}\p{N}_])'))
),
posts AS (SELECT * FROM topical WHERE NOT is_retweet),
reposts AS (SELECT * FROM topical WHERE is_retweet)"""

_TOKEN_RE = r"https?://\S+|[@#][\p{L}\p{N}_]+|:[()D]|(?i:jusqu|lorsqu|puisqu|qu|[cdjlmnst])'|[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*"

# The three word lists as DuckDB lists, entries exactly as written.
_SETS = r"""
lex AS (SELECT DISTINCT word, list_name AS kind FROM lexicon_lines
        WHERE list_name IN ('positive', 'negative', 'stop') AND word IS NOT NULL),
sets AS (SELECT coalesce(list(word) FILTER (WHERE kind = 'stop'), []::VARCHAR[]) AS stop,
                coalesce(list(word) FILTER (WHERE kind = 'positive'), []::VARCHAR[]) AS pos,
                coalesce(list(word) FILTER (WHERE kind = 'negative'), []::VARCHAR[]) AS neg
         FROM lex)"""


def _tokens(source: str, folded: bool = False) -> str:
    pattern = ("(?i)" + _TOKEN_RE) if folded else _TOKEN_RE
    pattern = pattern.replace("'", "''")
    return f"""
toks AS (
  SELECT r.*, list_filter(coalesce(regexp_extract_all(replace(r.body, '’', ''''), '{pattern}'), []::VARCHAR[]),
                          lambda x: length(x) >= 2 AND NOT list_contains(s.stop, lower(x))) AS kept
  FROM {source} r, sets s
)"""


_MINUTE = "to_timestamp(floor(epoch({c}) / 60) * 60)"
_DAY = "CAST(to_timestamp(floor(epoch({c}) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"


def _hms(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE "
        f"(CASE WHEN {c} < 0 THEN '-' ELSE '' END) || "
        f"printf('%02d:%02d:%02d', abs({c}) // 3600, (abs({c}) % 3600) // 60, abs({c}) % 60) END"
    )


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


READ_STATUSES = _with(_FLAT) + """
SELECT tweet_id, user_id, user_screen_name, body, lang, created_at, favorite_count, retweet_count,
       reply_id, user_mentions, hashtags, urls, is_retweet, retweeted_id, retweeted_user_id,
       retweeted_count, received_at
FROM flat"""

QUARANTINED_STATUSES = _with(_FLAT) + """
SELECT tweet_id, received_at, raw_created_at,
       CASE WHEN created_at IS NULL THEN 'bad_created_at' ELSE 'no_author' END AS reason
FROM flat WHERE created_at IS NULL OR user_id IS NULL"""

CREATION_SECOND_AND_MINUTE = _with(_FLAT) + f"""
SELECT tweet_id, to_timestamp(floor(epoch(created_at))) AS created_at, {_MINUTE.format(c='created_at')} AS date
FROM flat"""

KEPT_LANGUAGES = _with(_FLAT) + """
SELECT tweet_id, lang, received_at FROM flat
WHERE lang IN (SELECT term FROM watch_terms WHERE kind = 'language')"""

TRACKED_TERM_MATCHES = _with(_FLAT) + r"""
SELECT tweet_id, body, received_at FROM flat f
WHERE EXISTS (SELECT 1 FROM watch_terms w WHERE w.kind = 'track'
              AND regexp_matches(lower(f.body), '(^|[^\p{L}\p{N}_])' ||
                    regexp_replace(lower(w.term), '([.^$|()\[\]{}*+?\\])', '\\\1', 'g') || '($|[^\p{L}\p{N}_])'))"""

WITHOUT_BLOCKED_TOKENS = _with(_FLAT) + """
SELECT tweet_id, body, received_at FROM flat f
WHERE NOT EXISTS (SELECT 1 FROM watch_terms w
                  WHERE w.kind = 'block' AND list_contains(string_split(f.body, ' '), w.term))"""

WITHOUT_BLOCKED_TOKENS_NORMALIZED = _with(_FLAT) + r"""
SELECT tweet_id, body, received_at FROM flat f
WHERE NOT EXISTS (
  SELECT 1 FROM watch_terms w
  WHERE w.kind = 'block'
    AND regexp_replace(lower(w.term), '\p{P}+$', '') <> ''
    AND list_contains(list_transform(string_split(f.body, ' '), lambda t: regexp_replace(lower(t), '\p{P}+$', '')),
                      regexp_replace(lower(w.term), '\p{P}+$', '')))"""

STATUS_BRANCHES = _with(_FLAT) + """
SELECT tweet_id, received_at, CASE WHEN is_retweet THEN 'repost' ELSE 'post' END AS branch FROM flat"""

ON_TOPIC_STATUSES = _with(_FLAT, _TOPICAL) + """
SELECT tweet_id, user_id, body, created_at, is_retweet, received_at FROM topical"""

ENTITY_LISTS = _with(_FLAT) + """
SELECT tweet_id, received_at, user_mentions, hashtags, urls FROM flat"""

WORD_TOKENS = _with(_FLAT) + f"""
SELECT tweet_id, received_at,
       coalesce(regexp_extract_all(replace(body, '’', ''''), '{_TOKEN_RE.replace("'", "''")}'), []::VARCHAR[]) AS tokens
FROM flat"""

TOKENS_WITHOUT_STOP_WORDS = _with(_FLAT, _SETS, _tokens("flat")) + """
SELECT tweet_id, received_at, kept AS tokens FROM toks"""

WORD_LIST_WEIGHTS = _with(_FLAT, _SETS, _tokens("flat")) + """
SELECT t.tweet_id, t.received_at,
       CAST(len(list_filter(t.kept, lambda x: list_contains(s.pos, x))) AS INTEGER) AS pos_weight,
       CAST(len(list_filter(t.kept, lambda x: list_contains(s.neg, x))) AS INTEGER) AS neg_weight
FROM toks t, sets s"""

_SCORE = """
scored AS (
  SELECT t.*, CAST(len(list_filter(t.kept, lambda x: list_contains(s.pos, x)))
                   - len(list_filter(t.kept, lambda x: list_contains(s.neg, x))) AS INTEGER) AS score
  FROM toks t, sets s
)"""

_SCORE_FOLDED = """
scored AS (
  SELECT t.*, CAST(len(list_filter(t.kept, lambda x: list_contains(list_transform(s.pos, lambda w: lower(w)), lower(x))))
                   - len(list_filter(t.kept, lambda x: list_contains(list_transform(s.neg, lambda w: lower(w)), lower(x))))
                   AS INTEGER) AS score
  FROM toks t, sets s
)"""

_LABEL = "CASE WHEN score > 0 THEN 'POSITIVE' WHEN score < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END"

WORD_LIST_SENTIMENT = _with(_FLAT, _SETS, _tokens("flat"), _SCORE) + f"""
SELECT tweet_id, received_at, score, {_LABEL} AS sentiment FROM scored"""

WORD_LIST_SENTIMENT_FOLDED = _with(_FLAT, _SETS, _tokens("flat", folded=True), _SCORE_FOLDED) + f"""
SELECT tweet_id, received_at, score, {_LABEL} AS sentiment FROM scored"""

LEXICON_ENTRIES = _with(_SETS) + """
SELECT word, kind FROM lex"""

LEXICON_ENTRIES_THAT_NEVER_SCORE = _with(_SETS) + r"""
, polar AS (SELECT DISTINCT word FROM lex WHERE kind IN ('positive', 'negative'))
SELECT word, 'both_polarities' AS problem FROM lex WHERE kind IN ('positive', 'negative')
  GROUP BY word HAVING count(DISTINCT kind) = 2
UNION ALL
SELECT word, 'stop_word' FROM polar WHERE lower(word) IN (SELECT word FROM lex WHERE kind = 'stop')
UNION ALL
SELECT word, 'white_space' FROM polar WHERE regexp_replace(word, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> word
UNION ALL
SELECT word, 'one_character' FROM polar WHERE length(word) < 2"""

POSTS_PER_MINUTE = _with(_FLAT, _TOPICAL) + f"""
SELECT {_MINUTE.format(c='created_at')} AS date, count(*) AS count FROM posts GROUP BY 1"""

POSTS_PER_MINUTE_AND_SENTIMENT = _with(_FLAT, _TOPICAL, _SETS, _tokens("posts"), _SCORE) + f"""
SELECT {_MINUTE.format(c='created_at')} AS date, {_LABEL} AS sentiment, count(*) AS count
FROM scored GROUP BY 1, 2"""

_TAGS = """
tags AS (
  SELECT tweet_id, created_at, unnest(list_filter(string_split(body, ' '), lambda t: starts_with(t, '#'))) AS hashtag
  FROM topical
)"""

HASHTAG_ROWS = _with(_FLAT, _TOPICAL, _TAGS) + """
SELECT tweet_id, created_at, hashtag FROM tags"""

HASHTAG_ROWS_NORMALIZED = _with(_FLAT, _TOPICAL, _TAGS) + r"""
SELECT tweet_id, created_at, h AS hashtag FROM (
  SELECT tweet_id, created_at, '#' || regexp_replace(lower(substr(hashtag, 2)), '\p{P}+$', '') AS h FROM tags)
WHERE h <> '#'"""

SLIDING_MINUTE_HASHTAG_COUNTS = _with(_FLAT, _TOPICAL, _TAGS) + """
, w AS (
  SELECT hashtag, floor(epoch(created_at) / 5) * 5 - 5 * k AS start_s
  FROM tags, range(0, 12) AS r(k)
)
SELECT to_timestamp(start_s) AS start, to_timestamp(start_s + 60) AS "end", hashtag, count(*) AS count
FROM w GROUP BY start_s, hashtag"""

_RANKED = f"""
ranked AS (
  SELECT date, hashtag, count,
         row_number() OVER (PARTITION BY date ORDER BY count DESC, hashtag COLLATE "binary" ASC) AS rank
  FROM (SELECT {_MINUTE.format(c='created_at')} AS date, hashtag, count(*) AS count FROM tags GROUP BY 1, 2)
)"""

TOP_TEN_HASHTAGS_PER_MINUTE = _with(_FLAT, _TOPICAL, _TAGS, _RANKED) + """
SELECT date, CAST(rank AS INTEGER) AS rank, hashtag, count FROM ranked WHERE rank <= 10"""

DAILY_HEAVY_HITTER_HASHTAGS = _with(_FLAT, _TOPICAL, _TAGS) + f"""
, per_tag AS (SELECT {_DAY.format(c='created_at')} AS day, hashtag, count(*) AS n FROM tags GROUP BY 1, 2),
totals AS (SELECT day, sum(n) AS total FROM per_tag GROUP BY day)
SELECT p.day, p.hashtag, p.n AS count_estimate FROM per_tag p JOIN totals t USING (day)
WHERE p.n >= 0.01 * t.total"""

_PARENTS = """
known AS (SELECT user_id, tweet_id, created_at FROM posts
          UNION ALL SELECT user_id, tweet_id, created_at FROM post_store),
parents AS (SELECT tweet_id AS parent_id, min(created_at) AS parent_created_at FROM known GROUP BY 1),
timed AS (
  SELECT p.*, CAST(epoch(p.created_at) - epoch(pa.parent_created_at) AS BIGINT) AS response_seconds
  FROM posts p LEFT JOIN parents pa ON p.reply_id = pa.parent_id
)"""

REPLY_LATENCY_SECONDS = _with(_FLAT, _TOPICAL, _PARENTS) + """
SELECT tweet_id, received_at, reply_id, response_seconds FROM timed"""

REPLY_LATENCY_SECONDS_WITHIN_THREE_DAYS = _with(_FLAT, _TOPICAL, _PARENTS) + """
SELECT tweet_id, received_at, reply_id,
       CASE WHEN response_seconds BETWEEN 0 AND 259200 THEN response_seconds END AS response_seconds
FROM timed"""

REPLY_LATENCY_TEXT = _with(_FLAT, _TOPICAL, _PARENTS) + f"""
SELECT tweet_id, received_at, response_seconds, {_hms('response_seconds')} AS response_time FROM timed"""

_ENRICHED = _with(_FLAT, _TOPICAL, _PARENTS, _SETS, _tokens("timed"), _SCORE)

ENRICHED_POSTS = _ENRICHED + f"""
SELECT tweet_id, user_id, body, user_screen_name, lang, created_at, favorite_count, retweet_count,
       reply_id, response_seconds, {_hms('response_seconds')} AS response_time,
       user_mentions, hashtags, urls, {_LABEL} AS sentiment, received_at
FROM scored"""

REPOSTS_OF_KNOWN_ORIGINALS = _with(_FLAT, _TOPICAL) + """
SELECT tweet_id, received_at, retweeted_id, retweeted_user_id, retweeted_count, created_at FROM reposts r
WHERE r.retweeted_id IN (SELECT tweet_id FROM posts UNION ALL SELECT tweet_id FROM post_store)"""

REPOSTS_OF_UNKNOWN_ORIGINALS = _with(_FLAT, _TOPICAL) + """
SELECT tweet_id, received_at, retweeted_id, retweeted_count FROM reposts r
WHERE r.retweeted_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM (SELECT tweet_id FROM posts UNION ALL SELECT tweet_id FROM post_store) k
                  WHERE k.tweet_id = r.retweeted_id)"""

_REFRESHED = """
keys AS (SELECT DISTINCT user_id, tweet_id FROM (SELECT user_id, tweet_id FROM posts
                                                UNION ALL SELECT user_id, tweet_id FROM post_store)),
refreshed AS (
  SELECT k.user_id, k.tweet_id, arg_max(r.retweeted_count, (r.created_at, r.tweet_id)) AS retweet_count
  FROM keys k JOIN reposts r ON r.retweeted_id = k.tweet_id AND r.retweeted_user_id = k.user_id
  WHERE r.retweeted_count IS NOT NULL
  GROUP BY k.user_id, k.tweet_id
)"""

LATEST_REPOST_TOTALS = _with(_FLAT, _TOPICAL, _REFRESHED) + """
SELECT user_id, tweet_id, retweet_count FROM refreshed"""

_MERGED = f"""
incoming AS (
  SELECT user_id, tweet_id,
         arg_max(struct_pack(body, user_screen_name, lang, created_at, favorite_count, retweet_count,
                             reply_id, response_time := {_hms('response_seconds')}, user_mentions, hashtags, urls,
                             sentiment := {_LABEL}), received_at) AS r
  FROM scored GROUP BY user_id, tweet_id
),
merged AS (
  SELECT i.user_id, i.tweet_id, i.r.body, i.r.user_screen_name, i.r.lang, i.r.created_at, i.r.favorite_count,
         i.r.retweet_count, i.r.reply_id, i.r.response_time, i.r.user_mentions, i.r.hashtags, i.r.urls, i.r.sentiment
  FROM incoming i
  UNION ALL
  SELECT s.user_id, s.tweet_id, s.body, s.user_screen_name, s.lang, s.created_at, s.favorite_count,
         s.retweet_count, s.reply_id, s.response_time, s.user_mentions, s.hashtags, s.urls, s.sentiment
  FROM post_store s
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.user_id = s.user_id AND i.tweet_id = s.tweet_id)
)"""

MERGED_POST_TABLE = _ENRICHED + "," + _MERGED + """
SELECT user_id, tweet_id, body, user_screen_name, lang, created_at, favorite_count, retweet_count,
       reply_id, response_time, user_mentions, hashtags, urls, sentiment
FROM merged"""

_SNAPSHOT = _ENRICHED + "," + _MERGED + "," + _REFRESHED + """
, snapshot AS (
  SELECT m.user_id, m.tweet_id, m.body, m.user_screen_name, m.created_at, m.favorite_count,
         coalesce(f.retweet_count, m.retweet_count) AS retweet_count, m.reply_id, m.response_time, m.sentiment
  FROM merged m LEFT JOIN refreshed f ON f.user_id = m.user_id AND f.tweet_id = m.tweet_id
)"""

POST_TABLE_AS_READ = _SNAPSHOT + """
SELECT user_id, tweet_id, body, created_at, favorite_count, retweet_count, reply_id, response_time, sentiment
FROM snapshot"""

SENTIMENT_PER_AUTHOR = _SNAPSHOT + """
SELECT user_id, arg_max_null(user_screen_name, (created_at, tweet_id)) AS screen_name, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')) AS unscored
FROM snapshot GROUP BY user_id"""

REPLY_THREAD_ROOTS = "WITH RECURSIVE " + _SNAPSHOT.removeprefix("WITH ") + """
, nodes AS (SELECT DISTINCT tweet_id FROM snapshot),
links AS (SELECT s.tweet_id, min(s.reply_id) AS parent FROM snapshot s
          WHERE s.reply_id > 0 AND s.reply_id IN (SELECT tweet_id FROM nodes) GROUP BY s.tweet_id),
graph AS (SELECT n.tweet_id, l.parent FROM nodes n LEFT JOIN links l USING (tweet_id)),
walk AS (
  SELECT tweet_id, tweet_id AS at, 0 AS steps FROM graph
  UNION ALL
  SELECT w.tweet_id, g.parent, w.steps + 1
  FROM walk w JOIN graph g ON g.tweet_id = w.at
  WHERE g.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM nodes)
),
ends AS (
  SELECT w.tweet_id, arg_max(w.at, w.steps) AS root_id, max(w.steps) AS depth FROM walk w GROUP BY w.tweet_id
)
SELECT e.tweet_id,
       CASE WHEN g.parent IS NULL THEN e.root_id END AS root_id,
       CASE WHEN g.parent IS NULL THEN CAST(e.depth AS INTEGER) END AS depth
FROM ends e JOIN graph g ON g.tweet_id = e.root_id"""

_REPLIES = _ENRICHED + """
, replies AS (
  SELECT user_id, tweet_id, arg_max(created_at, received_at) AS created_at,
         arg_max(response_seconds, received_at) AS response_seconds
  FROM scored WHERE response_seconds IS NOT NULL GROUP BY user_id, tweet_id
)"""

REPLY_LATENCY_PER_ACCOUNT_AND_DAY = _REPLIES + f"""
SELECT user_id, {_DAY.format(c='created_at')} AS day, count(*) AS replies,
       avg(response_seconds) AS mean_seconds, max(response_seconds) AS max_seconds,
       count(*) FILTER (WHERE response_seconds >= 86400) AS over_day
FROM replies GROUP BY 1, 2"""

NEGATIVE_SUPPORT_POSTS = """
SELECT tweet_id, user_id, body, user_screen_name, created_at, sentiment FROM post_store
WHERE user_screen_name = 'Velora_aide' AND sentiment = 'NEGATIVE'"""

REPAIRED_POST_STORE = f"""
WITH cleaned AS (
  SELECT tweet_id, user_id, created_at, CASE WHEN reply_id > 0 THEN reply_id END AS reply_id,
         list_filter(user_mentions, lambda x: x <> '') AS user_mentions,
         list_filter(hashtags, lambda x: x <> '') AS hashtags,
         list_filter(urls, lambda x: x <> '') AS urls, response_time
  FROM post_store
), timed AS (
  SELECT c.*, CAST(epoch(c.created_at) - epoch(p.created_at) AS BIGINT) AS response_seconds
  FROM cleaned c LEFT JOIN post_store p ON p.tweet_id = c.reply_id
)
SELECT tweet_id, user_id, reply_id, user_mentions, hashtags, urls, response_seconds,
       coalesce({_hms('response_seconds')}, response_time) AS response_time
FROM timed"""

_LABELLED = r"""
labelled AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(split_part(line, ';', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(line, ';', 1) AS BIGINT) END AS id,
         CAST(split_part(line, ';', 2) AS DOUBLE) AS label,
         substr(line, strpos(line, ';') + strpos(substr(line, strpos(line, ';') + 1), ';') + 1) AS text
  FROM training_lines
  WHERE length(line) - length(replace(line, ';', '')) >= 2
    AND regexp_full_match(split_part(line, ';', 2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND substr(line, strpos(line, ';') + strpos(substr(line, strpos(line, ';') + 1), ';') + 1) <> ''
)"""

LABELLED_TEXTS = _with(_LABELLED) + """
SELECT line_no, id, label, text FROM labelled"""

_GRAMS = """
grams AS (
  SELECT line_no, label, id, text,
         CASE WHEN length(text) >= 2 THEN list_transform(range(1, length(text)), lambda i: substr(text, i, 2))
              WHEN length(text) = 1 THEN [text] ELSE []::VARCHAR[] END AS grams
  FROM labelled
)"""

CHARACTER_PAIRS = _with(_LABELLED, _GRAMS) + """
SELECT line_no, grams FROM grams"""

_BUCKETS = """
buckets AS (
  SELECT line_no, label, id,
         CAST(CASE WHEN length(g) >= 2 THEN (31 * unicode(substr(g, 1, 1)) + unicode(substr(g, 2, 1))) % 1000
                   ELSE unicode(g) % 1000 END AS INTEGER) AS bucket
  FROM (SELECT line_no, label, id, unnest(grams) AS g FROM grams)
)"""

PAIR_BUCKET_COUNTS = _with(_LABELLED, _GRAMS, _BUCKETS) + """
SELECT line_no, bucket, CAST(count(*) AS INTEGER) AS count FROM buckets GROUP BY 1, 2"""

_NB = """
classes AS (SELECT label, count(*) AS n_c FROM training GROUP BY label),
totals AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM training),
features AS (SELECT * FROM range(0, 1000) AS f(feature)),
tcf AS (SELECT b.label, b.bucket AS feature, count(*) AS t FROM train_buckets b GROUP BY 1, 2),
tc AS (SELECT label, sum(t) AS t_c FROM tcf GROUP BY label),
params AS (
  SELECT c.label, NULL::INTEGER AS feature, ln((c.n_c + 1) / (t.n + t.c)) AS log_prob FROM classes c, totals t
  UNION ALL
  SELECT c.label, CAST(f.feature AS INTEGER),
         ln((coalesce(x.t, 0) + 1) / (coalesce(tc.t_c, 0) + 1000)) AS log_prob
  FROM classes c CROSS JOIN features f
  LEFT JOIN tcf x ON x.label = c.label AND x.feature = f.feature
  LEFT JOIN tc ON tc.label = c.label
)"""

NAIVE_BAYES_LOG_PROBABILITIES = _with(_LABELLED, _GRAMS, _BUCKETS) + """
, training AS (SELECT * FROM labelled),
train_buckets AS (SELECT * FROM buckets),""" + _NB + """
SELECT label, feature, log_prob FROM params"""

_HELD_OUT = _with(_LABELLED, _GRAMS, _BUCKETS) + """
, training AS (SELECT * FROM labelled WHERE id IS NULL OR id % 5 <> 0),
train_buckets AS (SELECT b.* FROM buckets b WHERE b.id IS NULL OR b.id % 5 <> 0),""" + _NB + """
, test AS (SELECT * FROM labelled WHERE id IS NOT NULL AND id % 5 = 0),
test_counts AS (SELECT line_no, bucket, count(*) AS tf FROM buckets WHERE id IS NOT NULL AND id % 5 = 0 GROUP BY 1, 2),
class_scores AS (
  SELECT t.line_no, c.label,
         (SELECT log_prob FROM params p WHERE p.label = c.label AND p.feature IS NULL)
         + coalesce((SELECT sum(tc.tf * p.log_prob) FROM test_counts tc JOIN params p
                     ON p.feature = tc.bucket AND p.label = c.label WHERE tc.line_no = t.line_no), 0) AS score
  FROM test t, classes c
),
predicted AS (
  SELECT line_no, arg_max(label, (round(score, 9), -label)) AS prediction FROM class_scores GROUP BY line_no
),
scored AS (SELECT t.line_no, t.id, t.label, p.prediction, t.text FROM test t JOIN predicted p USING (line_no))"""

HELD_OUT_PREDICTIONS = _HELD_OUT + """
SELECT line_no, id, label, prediction, text FROM scored"""

HELD_OUT_PREDICTIONS_FROM_SAVED_MODEL = _HELD_OUT + """
SELECT line_no, label, prediction, text FROM scored"""

HELD_OUT_ACCURACY = _HELD_OUT + """
, per_label AS (SELECT label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct
                FROM scored GROUP BY label)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n, CAST(coalesce(sum(correct), 0) AS BIGINT) AS correct,
       sum(correct) / sum(n) AS accuracy, max(n) / sum(n) AS majority_rate
FROM per_label"""

TEN_SAMPLE_PREDICTIONS = _HELD_OUT + """
SELECT line_no, text,
       CASE WHEN label = 1 THEN 'positive' ELSE 'negative' END AS actual,
       CASE WHEN prediction = 1 THEN 'positive' ELSE 'negative' END AS predicted
FROM scored ORDER BY id, line_no LIMIT 10"""

TEN_MOST_ACTIVE_AUTHORS_PER_DAY = _with(_FLAT, _TOPICAL) + f"""
, per_author AS (
  SELECT {_DAY.format(c='created_at')} AS day, user_id, count(*) AS posts, count(reply_id) AS replies
  FROM posts GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, posts, replies FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, replies DESC, user_id ASC) AS rank
  FROM per_author)
WHERE rank <= 10"""

HASHTAG_FIRST_USE_AND_FIRST_HOUR = _with(_FLAT, _TOPICAL, _TAGS) + f"""
, firsts AS (SELECT hashtag, min(created_at) AS first_at, count(*) AS total_count FROM tags GROUP BY hashtag)
SELECT t.hashtag, {_MINUTE.format(c='f.first_at')} AS first_seen,
       count(*) FILTER (WHERE epoch(t.created_at) < epoch(f.first_at) + 3600) AS first_hour_count,
       f.total_count
FROM tags t JOIN firsts f USING (hashtag)
GROUP BY t.hashtag, f.first_at, f.total_count"""

NEGATIVE_SHARE_JUMPS_OVER_TRAILING_HOUR = _with(_FLAT, _TOPICAL, _SETS, _tokens("posts"), _SCORE) + f"""
, minutes AS (
  SELECT {_MINUTE.format(c='created_at')} AS date, count(*) AS posts, count(*) FILTER (WHERE score < 0) AS negative
  FROM scored GROUP BY 1
),
baseline AS (
  SELECT m.date, sum(b.posts) AS base_posts, sum(b.negative) AS base_negative
  FROM minutes m JOIN minutes b
    ON epoch(b.date) >= epoch(m.date) - 3600 AND epoch(b.date) < epoch(m.date)
  GROUP BY m.date
)
SELECT m.date, m.posts, m.negative, m.negative / m.posts AS negative_share,
       b.base_negative / b.base_posts AS baseline_share
FROM minutes m JOIN baseline b USING (date)
WHERE m.posts >= 5 AND b.base_posts > 0 AND 5 * (m.negative * b.base_posts - b.base_negative * m.posts) >= m.posts * b.base_posts"""

_BRAND = """
names AS (SELECT DISTINCT lower(term) AS name FROM watch_terms WHERE kind = 'track'),
brand AS (SELECT user_id FROM flat WHERE lower(user_screen_name) IN (SELECT name FROM names)
          UNION SELECT user_id FROM post_store WHERE lower(user_screen_name) IN (SELECT name FROM names))"""

SHARE_ANSWERED_WITHIN_AN_HOUR = _with(_FLAT, _TOPICAL, _BRAND) + f"""
, every AS (SELECT tweet_id, user_id, body, created_at FROM posts
            UNION ALL SELECT tweet_id, user_id, body, created_at FROM post_store),
addressed AS (
  SELECT tweet_id, min(created_at) AS since FROM every e
  WHERE created_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brand b WHERE b.user_id = e.user_id)
    AND list_has_any(list_transform(regexp_extract_all(replace(body, '’', ''''), '{_TOKEN_RE.replace("'", "''")}'),
                                    lambda t: lower(t)), (SELECT list('@' || name) FROM names))
  GROUP BY tweet_id),
answers AS (
  SELECT reply_id, user_id, created_at FROM flat WHERE created_at IS NOT NULL AND NOT is_retweet
  UNION ALL SELECT reply_id, user_id, created_at FROM post_store),
judged AS (
  SELECT since, EXISTS (SELECT 1 FROM answers r WHERE r.reply_id = a.tweet_id AND r.user_id IN (SELECT user_id FROM brand)
                     AND epoch(r.created_at) - epoch(a.since) BETWEEN 0 AND 3600) AS ok
  FROM addressed a)
SELECT CAST(CAST(floor(epoch(since) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour, count(*) AS posts, count(*) FILTER (WHERE ok) AS answered,
       count(*) FILTER (WHERE ok) / count(*) AS response_rate
FROM judged GROUP BY 1"""

SENTIMENT_PER_DAY_AND_HASHTAG = _with(_FLAT, _TOPICAL, _SETS, _tokens("posts"), _SCORE) + f"""
, tagged AS (
  SELECT {_DAY.format(c='created_at')} AS day, {_LABEL} AS sentiment,
         unnest(list_distinct(list_filter(string_split(body, ' '), lambda t: starts_with(t, '#')))) AS hashtag
  FROM scored)
SELECT day, hashtag, count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral, count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative
FROM tagged GROUP BY day, hashtag"""

STORED_POSTS_RESCORED = _with(_SETS, _tokens("post_store"), _SCORE) + f"""
SELECT tweet_id, user_id, sentiment AS old_sentiment, {_LABEL} AS sentiment,
       sentiment IS DISTINCT FROM {_LABEL} AS changed
FROM scored"""

WORDS_THREE_TIMES_AS_FREQUENT_AS_THE_DAY_BEFORE = _SNAPSHOT + f"""
, kept_words AS (
  SELECT CAST(floor(epoch(m.created_at) / 3600) AS BIGINT) AS h,
         list_distinct(list_transform(list_filter(
           coalesce(regexp_extract_all(replace(m.body, '’', ''''), '{_TOKEN_RE.replace("'", "''")}'), []::VARCHAR[]),
           lambda x: length(x) >= 2 AND NOT list_contains(s.stop, lower(x))), lambda x: lower(x))) AS words
  FROM merged m, sets s WHERE m.created_at IS NOT NULL),
totals AS (SELECT h, count(*) AS total FROM kept_words GROUP BY h),
uses AS (SELECT h, word, count(*) AS posts FROM (SELECT h, unnest(words) AS word FROM kept_words) GROUP BY h, word),
based AS (
  SELECT u.*, t.total,
         coalesce((SELECT sum(b.posts) FROM uses b WHERE b.word = u.word AND b.h BETWEEN u.h - 24 AND u.h - 1), 0) AS base_posts,
         coalesce((SELECT sum(b.total) FROM totals b WHERE b.h BETWEEN u.h - 24 AND u.h - 1), 0) AS base_total
  FROM uses u JOIN totals t ON t.h = u.h WHERE u.posts >= 10)
SELECT to_timestamp(h * 3600) AS hour, word, posts, total, CAST(base_posts AS BIGINT) AS base_posts, CAST(base_total AS BIGINT) AS base_total
FROM based WHERE base_total > 0 AND posts * base_total >= 3 * base_posts * total"""

_LABELLED_TOKENS = """
bodies AS (SELECT *, text AS body FROM labelled)"""

WORDS_MISSING_FROM_THE_LISTS = _with(_LABELLED, _LABELLED_TOKENS, _SETS, _tokens("bodies")) + """
, sides AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM labelled),
uses AS (
  SELECT word, count(*) FILTER (WHERE label = 1) AS pos_texts, count(*) FILTER (WHERE label <> 1) AS neg_texts
  FROM (SELECT label, unnest(list_distinct(kept)) AS word FROM toks) GROUP BY word)
SELECT word, CASE WHEN pos_texts * n >= 2 * neg_texts * p THEN 'positive' ELSE 'negative' END AS kind, pos_texts, neg_texts
FROM uses, sides
WHERE p > 0 AND n > 0 AND pos_texts + neg_texts >= 10
  AND (pos_texts * n >= 2 * neg_texts * p OR neg_texts * p >= 2 * pos_texts * n)
  AND word NOT IN (SELECT word FROM lex WHERE kind <> 'stop')"""

STATEMENTS = {
    "read_statuses": READ_STATUSES,
    "validate_statuses": QUARANTINED_STATUSES,
    "time_buckets": CREATION_SECOND_AND_MINUTE,
    "filter_language": KEPT_LANGUAGES,
    "track_keywords": TRACKED_TERM_MATCHES,
    "drop_off_topic": WITHOUT_BLOCKED_TOKENS,
    "drop_off_topic_normalized": WITHOUT_BLOCKED_TOKENS_NORMALIZED,
    "split_reposts": STATUS_BRANCHES,
    "on_topic_statuses": ON_TOPIC_STATUSES,
    "extract_entities": ENTITY_LISTS,
    "tokenize": WORD_TOKENS,
    "remove_stop_words": TOKENS_WITHOUT_STOP_WORDS,
    "lexicon_weights": WORD_LIST_WEIGHTS,
    "lexicon_sentiment": WORD_LIST_SENTIMENT,
    "lexicon_sentiment_folded": WORD_LIST_SENTIMENT_FOLDED,
    "read_lexicon": LEXICON_ENTRIES,
    "lexicon_conflicts": LEXICON_ENTRIES_THAT_NEVER_SCORE,
    "post_volume": POSTS_PER_MINUTE,
    "sentiment_by_minute": POSTS_PER_MINUTE_AND_SENTIMENT,
    "explode_hashtags": HASHTAG_ROWS,
    "explode_hashtags_normalized": HASHTAG_ROWS_NORMALIZED,
    "hashtag_window_counts": SLIDING_MINUTE_HASHTAG_COUNTS,
    "top_hashtags": TOP_TEN_HASHTAGS_PER_MINUTE,
    "heavy_hitter_hashtags": DAILY_HEAVY_HITTER_HASHTAGS,
    "response_times": REPLY_LATENCY_SECONDS,
    "response_times_lookback": REPLY_LATENCY_SECONDS_WITHIN_THREE_DAYS,
    "format_response_times": REPLY_LATENCY_TEXT,
    "enrich_posts": ENRICHED_POSTS,
    "reposts_of_known_posts": REPOSTS_OF_KNOWN_ORIGINALS,
    "orphan_reposts": REPOSTS_OF_UNKNOWN_ORIGINALS,
    "refresh_repost_counts": LATEST_REPOST_TOTALS,
    "upsert_posts": MERGED_POST_TABLE,
    "post_table_snapshot": POST_TABLE_AS_READ,
    "monitor_archive": POST_TABLE_AS_READ,
    "author_sentiment_summary": SENTIMENT_PER_AUTHOR,
    "reply_threads": REPLY_THREAD_ROOTS,
    "reply_latency_summary": REPLY_LATENCY_PER_ACCOUNT_AND_DAY,
    "find_posts": NEGATIVE_SUPPORT_POSTS,
    "repair_stored_posts": REPAIRED_POST_STORE,
    "read_labelled": LABELLED_TEXTS,
    "char_ngrams": CHARACTER_PAIRS,
    "hashed_features": PAIR_BUCKET_COUNTS,
    "train_naive_bayes": NAIVE_BAYES_LOG_PROBABILITIES,
    "score_batch": HELD_OUT_PREDICTIONS,
    "score_with_saved_model": HELD_OUT_PREDICTIONS_FROM_SAVED_MODEL,
    "accuracy": HELD_OUT_ACCURACY,
    "sample_predictions": TEN_SAMPLE_PREDICTIONS,
    "top_authors_per_day": TEN_MOST_ACTIVE_AUTHORS_PER_DAY,
    "sentiment_shift_alerts": NEGATIVE_SHARE_JUMPS_OVER_TRAILING_HOUR,
    "hashtag_first_seen": HASHTAG_FIRST_USE_AND_FIRST_HOUR,
    "stream_volume": POSTS_PER_MINUTE,
    "response_rate_by_hour": SHARE_ANSWERED_WITHIN_AN_HOUR,
    "sentiment_by_hashtag": SENTIMENT_PER_DAY_AND_HASHTAG,
    "rescore_stored_posts": STORED_POSTS_RESCORED,
    "surging_words": WORDS_THREE_TIMES_AS_FREQUENT_AS_THE_DAY_BEFORE,
    "suggest_lexicon_words": WORDS_MISSING_FROM_THE_LISTS,
    "accumulate_volume": POSTS_PER_MINUTE,
    "stream_restart": POSTS_PER_MINUTE,
    "stream_sentiment_volume": POSTS_PER_MINUTE_AND_SENTIMENT,
    "stream_repost_counts": LATEST_REPOST_TOTALS,
}
