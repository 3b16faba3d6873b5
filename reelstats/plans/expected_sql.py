"""DuckDB SQL that states what each exact query returns, for tests.

Each constant runs over views named like the tables (``video_records``,
``search_pages``, ...) and returns the same columns as the Spark query of the same
name. Approximate, sampled, learned and streaming-only results have no entry; they
are tested against brute-force computations instead.

DuckDB differences handled here: integer casts accept only what the strict counter
rule accepts (checked with a regular expression first), ``x / 0`` is guarded with
``NULLIF``, 64-bit sums are cast back from HUGEINT, and string order is byte order
(equal to code-point order for UTF-8), as in Spark.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------

_INT = "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS {t})"

_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:"
       "[0-9]{{2}}:[0-9]{{2}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END")


def _int(c: str, t: str = "INTEGER") -> str:
    return _INT.format(c=c, t=t)


def _ts(c: str) -> str:
    return _TS.format(c=c)


_SURVIVOR = ("view_count DESC NULLS LAST, like_count DESC NULLS LAST, "
             "comment_count DESC NULLS LAST, publish_time DESC NULLS LAST, "
             "title DESC NULLS LAST, description DESC NULLS LAST")

_RATE = "(CAST(like_count AS BIGINT) + comment_count) / NULLIF(CAST(view_count AS DOUBLE), 0)"

_TYPED = f"""typed AS (
  SELECT channel_id, video_id, title, description,
         {_ts('publish_time')} AS publish_time,
         {_int('view_count')} AS view_count,
         {_int('like_count')} AS like_count,
         {_int('comment_count')} AS comment_count
  FROM video_records)"""

_PROCESSED = f"""WITH {_TYPED},
processed AS (
  SELECT video_id, title, description, publish_time, view_count, like_count, comment_count,
         {_RATE} AS engagement_rate
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY {_SURVIVOR}) = 1)"""

_SURVIVORS = f"""WITH {_TYPED},
survivors AS (
  SELECT channel_id, video_id, title, description, publish_time, view_count, like_count,
         comment_count, {_RATE} AS engagement_rate
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY {_SURVIVOR}) = 1)"""

_PROCESSED_COLUMNS = ("video_id, title, description, publish_time, view_count, like_count, "
                      "comment_count, engagement_rate")

# --- typing and processing ----------------------------------------------------

DEFAULT_MISSING_COUNTS_SQL = """
SELECT video_id, title, description, publish_time, coalesce(view_count, '0') AS view_count,
       coalesce(like_count, '0') AS like_count, coalesce(comment_count, '0') AS comment_count
FROM video_records"""

CAST_COUNTS_SQL = f"""
SELECT video_id, {_int('view_count')} AS view_count, {_int('like_count')} AS like_count,
       {_int('comment_count')} AS comment_count
FROM video_records"""

PARSE_PUBLISH_TIME_SQL = f"""
SELECT video_id, publish_time, {_ts('publish_time')} AS publish_ts FROM video_records"""

ENGAGEMENT_RATE_SQL = f"""
WITH t AS (
  SELECT video_id, {_int('view_count')} AS view_count, {_int('like_count')} AS like_count,
         {_int('comment_count')} AS comment_count
  FROM video_records)
SELECT video_id, view_count, like_count, comment_count, {_RATE} AS engagement_rate FROM t"""

PROCESSED_VIDEOS_SQL = _PROCESSED + f"\nSELECT {_PROCESSED_COLUMNS} FROM processed"

DEDUPLICATED_VIDEOS_SQL = _PROCESSED + """
SELECT video_id, title, description, publish_time, view_count, like_count, comment_count
FROM processed"""

RECORD_COUNT_SQL = """
SELECT CAST(count(DISTINCT video_id)
            + CASE WHEN count(*) FILTER (WHERE video_id IS NULL) > 0 THEN 1 ELSE 0 END
            AS BIGINT) AS record_count
FROM video_records"""

ENGAGEMENT_TOTALS_SQL = _PROCESSED + """
SELECT CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments
FROM processed"""

TOP_VIDEOS_SQL = _PROCESSED + f"""
SELECT {_PROCESSED_COLUMNS} FROM processed
ORDER BY like_count DESC NULLS LAST, video_id ASC NULLS LAST LIMIT 10"""

TOP_VIDEOS_BY_RATE_SQL = _PROCESSED + f"""
SELECT {_PROCESSED_COLUMNS} FROM processed
WHERE view_count >= 1000 AND engagement_rate IS NOT NULL
ORDER BY engagement_rate DESC, video_id ASC NULLS LAST LIMIT 10"""

_CHECKED = _PROCESSED + """,
checked AS (
  SELECT *, coalesce(concat_ws(',',
      CASE WHEN video_id IS NULL THEN 'id_null' END,
      CASE WHEN length(video_id) > 255 THEN 'id_too_long' END,
      CASE WHEN count(*) OVER (PARTITION BY video_id) > 1 THEN 'id_repeated' END,
      CASE WHEN title IS NULL THEN 'title_null' END,
      CASE WHEN publish_time IS NULL THEN 'publish_time_null' END), '') AS violations
  FROM processed)"""

CHECK_CONSTRAINTS_SQL = _CHECKED + "\nSELECT video_id, violations FROM checked"

VIOLATION_COUNTS_SQL = _CHECKED + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{rule}' AS rule, count(*) FILTER "
     f"(WHERE list_contains(string_split(violations, ','), '{rule}')) AS rows FROM checked"
     for rule in ["id_null", "id_too_long", "id_repeated", "title_null", "publish_time_null",
                  "counter_out_of_range"]]
    + ["SELECT 'any' AS rule, count(*) FILTER (WHERE violations <> '') AS rows FROM checked"])

VALID_PROCESSED_SQL = _PROCESSED + f"""
SELECT {_PROCESSED_COLUMNS} FROM processed
WHERE video_id IS NOT NULL AND length(video_id) <= 255 AND title IS NOT NULL
  AND publish_time IS NOT NULL"""

# --- per channel --------------------------------------------------------------

CHANNEL_ENGAGEMENT_TOTALS_SQL = _SURVIVORS + """
SELECT channel_id, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments,
       avg(engagement_rate) AS mean_rate,
       count(*) FILTER (WHERE engagement_rate IS NULL) AS null_rates
FROM survivors GROUP BY channel_id"""

CHANNEL_LEADERBOARD_SQL = _SURVIVORS + """,
totals AS (
  SELECT channel_id, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views
  FROM survivors GROUP BY channel_id)
SELECT CAST(row_number() OVER (ORDER BY t.total_views DESC NULLS LAST, t.channel_id ASC) AS INTEGER)
         AS rank,
       t.channel_id, c.channel_title, c.country, t.videos, t.total_views
FROM totals t LEFT JOIN channels c ON t.channel_id = c.channel_id"""

CHANNEL_REACH_SQL = _SURVIVORS + f""",
totals AS (
  SELECT channel_id, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views
  FROM survivors GROUP BY channel_id),
catalog AS (SELECT channel_id, {_int('subscriber_count', 'BIGINT')} AS subscribers FROM channels)
SELECT t.channel_id, c.subscribers, t.videos, t.total_views,
       CASE WHEN c.subscribers > 0 THEN CAST(t.total_views AS DOUBLE) / c.subscribers END
         AS views_per_subscriber
FROM totals t LEFT JOIN catalog c ON t.channel_id = c.channel_id"""

TOP_VIDEOS_PER_CHANNEL_SQL = _SURVIVORS + """
SELECT channel_id, CAST(rank AS INTEGER) AS rank, video_id, title, view_count, like_count,
       comment_count, engagement_rate
FROM (SELECT *, row_number() OVER (PARTITION BY channel_id
                                   ORDER BY like_count DESC NULLS LAST, video_id ASC NULLS LAST)
                AS rank FROM survivors)
WHERE rank <= 10"""

ENGAGEMENT_HISTOGRAM_SQL = _PROCESSED + """
SELECT CAST(CASE WHEN engagement_rate IS NULL THEN NULL WHEN engagement_rate >= 1 THEN 100
                 ELSE floor(engagement_rate * 100) END AS INTEGER) AS bin,
       count(*) AS videos
FROM processed GROUP BY 1"""

PUBLISH_CADENCE_MONTHLY_SQL = _SURVIVORS + """
SELECT channel_id, CAST(date_trunc('month', publish_time) AS DATE) AS month, count(*) AS videos
FROM survivors WHERE video_id IS NOT NULL AND publish_time IS NOT NULL
GROUP BY 1, 2"""

ENGAGEMENT_ANOMALIES_SQL = _SURVIVORS + """,
rated AS (SELECT * FROM survivors WHERE engagement_rate IS NOT NULL),
stats AS (
  SELECT channel_id, count(*) AS n, avg(engagement_rate) AS m, stddev_pop(engagement_rate) AS s
  FROM rated GROUP BY channel_id)
SELECT r.channel_id, r.video_id, r.engagement_rate, (r.engagement_rate - s.m) / s.s AS z
FROM rated r JOIN stats s ON r.channel_id = s.channel_id
WHERE s.n >= 10 AND s.s > 0 AND abs((r.engagement_rate - s.m) / s.s) > 3"""

PROCESSED_BY_CHANNEL_SQL = _SURVIVORS + f"""
SELECT channel_id, {_PROCESSED_COLUMNS} FROM survivors"""

# --- listing pages and statistics --------------------------------------------

_ITEMS = """items_flat AS (
  SELECT response_id, fetched_at, request_channel_id, CAST(pos - 1 AS INTEGER) AS item_index,
         items[pos].snippet.channelId AS channel_id, items[pos].id.kind AS kind,
         items[pos].id.videoId AS video_id, items[pos].snippet.title AS title,
         items[pos].snippet.description AS description,
         items[pos].snippet.publishedAt AS publish_time
  FROM (SELECT *, unnest(range(1, len(items) + 1)) AS pos FROM search_pages))"""

_CH = """ch AS (
  SELECT request_channel_id AS ch FROM search_pages GROUP BY 1
  ORDER BY count(*) DESC, request_channel_id ASC LIMIT 1)"""

_STATS = f"""stats AS (
  SELECT response_id, fetched_at, request_video_id, items[1].id AS video_id,
         items[1].statistics.viewCount AS view_count,
         items[1].statistics.likeCount AS like_count,
         items[1].statistics.commentCount AS comment_count
  FROM stat_responses WHERE len(items) > 0),
best AS (
  SELECT video_id, view_count, like_count, comment_count FROM stats
  QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY {_int('view_count', 'DECIMAL(38,0)')} DESC NULLS LAST,
             {_int('like_count', 'DECIMAL(38,0)')} DESC NULLS LAST,
             {_int('comment_count', 'DECIMAL(38,0)')} DESC NULLS LAST,
             view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST) = 1)"""

_ITEM_COLUMNS = ("response_id, item_index, channel_id, kind, video_id, title, description, "
                 "publish_time")

FLATTEN_LISTING_ITEMS_SQL = f"WITH {_ITEMS}\nSELECT {_ITEM_COLUMNS} FROM items_flat"

FILTER_CHANNEL_VIDEOS_SQL = f"""WITH {_ITEMS}, {_CH}
SELECT {_ITEM_COLUMNS} FROM items_flat, ch
WHERE kind = 'media#video' AND channel_id = ch.ch"""

SCAN_STATISTICS_SQL = "SELECT response_id, fetched_at, request_video_id, etag, items FROM stat_responses"

EXTRACT_STATISTICS_SQL = """
SELECT response_id, fetched_at, request_video_id, items[1].id AS video_id,
       items[1].statistics.viewCount AS view_count, items[1].statistics.likeCount AS like_count,
       items[1].statistics.commentCount AS comment_count
FROM stat_responses"""

JOIN_STATISTICS_SQL = f"""WITH {_ITEMS}, {_STATS}
SELECT i.response_id, i.item_index, i.video_id, i.title, i.description, i.publish_time,
       b.view_count, b.like_count, b.comment_count
FROM items_flat i JOIN best b ON i.video_id = b.video_id
WHERE i.kind = 'media#video'"""

_COLLECTED = """coalesce(b.view_count, '0') AS view_count, coalesce(b.like_count, '0') AS like_count,
       coalesce(b.comment_count, '0') AS comment_count"""

COLLECT_CHANNEL_VIDEOS_SQL = f"""WITH {_ITEMS}, {_CH}, {_STATS}
SELECT i.video_id, i.title, i.description, i.publish_time, {_COLLECTED}
FROM items_flat i JOIN best b ON i.video_id = b.video_id, ch
WHERE i.kind = 'media#video' AND i.channel_id = ch.ch"""

COLLECT_ALL_CHANNELS_SQL = f"""WITH {_ITEMS}, {_STATS}
SELECT i.request_channel_id AS channel_id, i.video_id, i.title, i.description, i.publish_time,
       {_COLLECTED}
FROM items_flat i JOIN best b ON i.video_id = b.video_id
WHERE i.kind = 'media#video' AND i.channel_id = i.request_channel_id"""

UNMATCHED_LISTINGS_PER_CHANNEL_SQL = f"""WITH {_ITEMS}, {_STATS}
SELECT i.request_channel_id AS channel_id, count(*) AS listed,
       count(b.video_id) AS matched, count(*) - count(b.video_id) AS unmatched
FROM items_flat i LEFT JOIN best b ON i.video_id = b.video_id
WHERE i.kind = 'media#video' AND i.video_id IS NOT NULL AND i.channel_id = i.request_channel_id
GROUP BY i.request_channel_id"""

MISSING_STATISTICS_SQL = f"""WITH {_ITEMS}, {_STATS}
SELECT video_id, count(*) AS listings, min(fetched_at) AS first_listed_at,
       count(DISTINCT channel_id) AS channels
FROM items_flat
WHERE kind = 'media#video' AND video_id IS NOT NULL
  AND video_id NOT IN (SELECT video_id FROM stats WHERE video_id IS NOT NULL)
GROUP BY video_id"""

ORPHAN_STATISTICS_SQL = f"""WITH {_ITEMS}, {_STATS}
SELECT video_id, count(*) AS responses, max(fetched_at) AS last_fetched_at
FROM stats
WHERE video_id IS NOT NULL AND video_id NOT IN (
  SELECT video_id FROM items_flat WHERE kind = 'media#video' AND video_id IS NOT NULL)
GROUP BY video_id"""

LISTING_COVERAGE_SQL = f"""WITH {_ITEMS},
l AS (SELECT DISTINCT channel_id, video_id FROM items_flat
      WHERE kind = 'media#video' AND video_id IS NOT NULL),
r AS (SELECT DISTINCT channel_id, video_id FROM video_records WHERE video_id IS NOT NULL),
j AS (SELECT coalesce(l.channel_id, r.channel_id) AS channel_id, l.video_id IS NOT NULL AS in_l,
             r.video_id IS NOT NULL AS in_r
      FROM l FULL OUTER JOIN r ON l.channel_id IS NOT DISTINCT FROM r.channel_id
                              AND l.video_id = r.video_id)
SELECT channel_id, count(*) FILTER (WHERE in_l) AS listed, count(*) FILTER (WHERE in_r) AS recorded,
       count(*) FILTER (WHERE in_l AND in_r) AS both,
       count(*) FILTER (WHERE in_l AND NOT in_r) AS listed_only,
       count(*) FILTER (WHERE in_r AND NOT in_l) AS recorded_only
FROM j GROUP BY channel_id"""

# --- raw record reports ---------------------------------------------------------

RAW_RECORDS_SQL = """
SELECT video_id, title, description, publish_time, view_count, like_count, comment_count
FROM video_records"""

DUPLICATE_REPORT_SQL = """
SELECT video_id, count(*) AS records,
       count(DISTINCT {'t': title, 'd': description, 'p': publish_time, 'v': view_count,
                       'l': like_count, 'c': comment_count}) AS versions,
       count(DISTINCT source_file) AS files,
       count(*) - count(DISTINCT {'i': video_id, 't': title, 'd': description, 'p': publish_time,
                                  'v': view_count, 'l': like_count, 'c': comment_count,
                                  'ch': channel_id, 'f': source_file, 'a': landed_at})
         AS exact_repeats
FROM video_records GROUP BY video_id HAVING count(*) > 1"""


def _profile(column: str, invalid: str) -> str:
    return f"""SELECT '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({column}, '\\s*')) AS blanks,
       count(*) FILTER (WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '\\s*')
                        AND {invalid}) AS invalid,
       count(DISTINCT {column}) AS distinct_values
FROM video_records"""


RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("video_id", "FALSE"), _profile("title", "FALSE"), _profile("description", "FALSE"),
    _profile("publish_time", f"({_ts('publish_time')}) IS NULL"),
    _profile("view_count", f"({_int('view_count')}) IS NULL"),
    _profile("like_count", f"({_int('like_count')}) IS NULL"),
    _profile("comment_count", f"({_int('comment_count')}) IS NULL"),
])

TITLE_CHANGES_SQL = """
SELECT video_id, count(DISTINCT title) AS titles,
       min({'a': landed_at, 'b': title}).b AS first_title,
       max({'a': landed_at, 'b': title}).b AS last_title
FROM video_records WHERE video_id IS NOT NULL AND title IS NOT NULL
GROUP BY video_id HAVING count(DISTINCT title) >= 2"""

_RUN_DATE = ("TRY_CAST(NULLIF(regexp_extract(source_file, "
             "'(?:^|/)run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '') AS DATE)")

INGESTION_LAG_SQL = f"""
WITH f AS (
  SELECT source_file, {_RUN_DATE} AS run_date, count(*) AS records,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM video_records GROUP BY source_file)
SELECT source_file, run_date, records, first_landed_at, last_landed_at,
       (epoch_us(first_landed_at) - epoch_us(CAST(run_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours,
       (epoch_us(first_landed_at) - epoch_us(CAST(run_date AS TIMESTAMP))) / 3600000000.0 > 24 AS late
FROM f"""

VIDEO_PRESENCE_SQL = f"""
WITH r AS (SELECT *, {_RUN_DATE} AS run_date FROM video_records WHERE video_id IS NOT NULL)
SELECT video_id, count(*) AS records, count(DISTINCT run_date) AS runs, min(run_date) AS first_run,
       max(run_date) AS last_run, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(DISTINCT channel_id) AS channels
FROM r GROUP BY video_id"""

CHANNEL_FRESHNESS_SQL = """
WITH l AS (SELECT channel_id, max(landed_at) AS last_landed_at FROM video_records GROUP BY 1),
p AS (SELECT request_channel_id AS channel_id, max(fetched_at) AS last_listed_at
      FROM search_pages GROUP BY 1),
m AS (SELECT max(landed_at) AS m FROM video_records)
SELECT c.channel_id, l.last_landed_at, p.last_listed_at,
       coalesce(l.last_landed_at IS NULL OR l.last_landed_at < m.m - INTERVAL 7 DAY, TRUE) AS stale
FROM channels c LEFT JOIN l ON c.channel_id = l.channel_id
LEFT JOIN p ON c.channel_id = p.channel_id, m"""

HASHTAG_COUNTS_SQL = _PROCESSED + """,
tags AS (
  SELECT DISTINCT video_id, description,
         lower(unnest(regexp_extract_all(description, '(?:^|[^\\pL\\pN_])#([\\pL\\pN_]+)', 1))) AS tag
  FROM processed WHERE description IS NOT NULL)
SELECT tag, count(*) AS videos FROM tags GROUP BY tag"""

# --- listing activity -------------------------------------------------------------

COLLECTOR_SESSIONS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                   OR epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 600000000
                 THEN 1 ELSE 0 END AS new_session
  FROM search_pages WINDOW w AS (PARTITION BY request_channel_id ORDER BY fetched_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY request_channel_id ORDER BY fetched_at
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
v AS (SELECT request_channel_id, sid, unnest(items).id.videoId AS vid FROM s)
SELECT s.request_channel_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS pages, CAST(sum(len(items)) AS BIGINT) AS items,
       (SELECT count(DISTINCT vid) FROM v WHERE v.request_channel_id = s.request_channel_id
                                          AND v.sid = s.sid) AS videos
FROM s GROUP BY s.request_channel_id, s.sid"""

PAGINATION_CHAINS_SQL = """
WITH RECURSIVE succ AS (
  SELECT p.response_id AS cur, p.next_page_token AS tok,
         (SELECT min(q.response_id) FROM search_pages q
          WHERE q.request_channel_id = p.request_channel_id AND q.page_token = p.next_page_token)
           AS nxt
  FROM search_pages p),
walk AS (
  SELECT p.response_id AS start_id, p.request_channel_id, p.response_id AS cur, 1 AS pages,
         CAST(len(p.items) AS BIGINT) AS items, [p.response_id] AS visited,
         CAST(NULL AS BOOLEAN) AS complete
  FROM search_pages p WHERE p.page_token IS NULL
  UNION ALL
  SELECT w.start_id, w.request_channel_id, s.nxt, w.pages + 1,
         w.items + (SELECT len(items) FROM search_pages WHERE response_id = s.nxt),
         list_append(w.visited, s.nxt), NULL
  FROM walk w JOIN succ s ON w.cur = s.cur
  WHERE w.complete IS NULL AND s.tok IS NOT NULL AND s.tok <> '' AND s.nxt IS NOT NULL
    AND NOT list_contains(w.visited, s.nxt)),
ends AS (
  SELECT w.*, s.tok, s.nxt FROM walk w JOIN succ s ON w.cur = s.cur
  QUALIFY row_number() OVER (PARTITION BY w.start_id ORDER BY w.pages DESC) = 1)
SELECT start_id AS start_response_id, request_channel_id, CAST(pages AS INTEGER) AS pages, items,
       (tok IS NULL OR tok = '') AS complete
FROM ends"""

# --- statistics history -------------------------------------------------------------

_TYPED_STATS = f"""ts AS (
  SELECT response_id, fetched_at, items[1].id AS video_id,
         items[1].statistics.viewCount AS raw_views,
         {_int('items[1].statistics.viewCount', 'BIGINT')} AS view_count,
         {_int('items[1].statistics.likeCount', 'BIGINT')} AS like_count,
         {_int('items[1].statistics.commentCount', 'BIGINT')} AS comment_count
  FROM stat_responses WHERE len(items) > 0)"""

LATEST_STATISTICS_SQL = f"""WITH {_TYPED_STATS}
SELECT video_id, response_id, fetched_at, view_count, like_count, comment_count FROM ts
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

STALE_VIDEOS_SQL = _PROCESSED + f""",
{_TYPED_STATS},
latest AS (SELECT video_id, max(fetched_at) AS last_fetched_at FROM ts GROUP BY video_id),
newest AS (SELECT max(fetched_at) AS t FROM stat_responses),
j AS (
  SELECT p.video_id, l.last_fetched_at,
         (epoch_us(n.t) - epoch_us(l.last_fetched_at)) / 86400000000.0 AS days_behind
  FROM processed p LEFT JOIN latest l ON p.video_id = l.video_id, newest n
  WHERE p.video_id IS NOT NULL)
SELECT video_id, last_fetched_at, days_behind FROM j
WHERE last_fetched_at IS NULL OR days_behind > 30"""

LOOKUP_RETRY_RATE_SQL = """
WITH f AS (
  SELECT *, min(response_id) OVER (PARTITION BY request_video_id, etag) AS first_id
  FROM stat_responses)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS lookups,
       count(*) FILTER (WHERE response_id > first_id) AS retries,
       count(*) FILTER (WHERE response_id > first_id) / count(*) AS retry_share
FROM f GROUP BY 1"""

COUNTER_HISTORY_SQL = f"""WITH {_TYPED_STATS},
o AS (
  SELECT *, lag({{'v': view_count, 'l': like_count, 'c': comment_count}}) OVER w AS prev,
         {{'v': view_count, 'l': like_count, 'c': comment_count}} AS cur
  FROM ts WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at, response_id)),
starts AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT video_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at, response_id) AS valid_to,
       view_count AS views, like_count AS likes, comment_count AS comments,
       lead(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at, response_id) IS NULL
         AS is_current
FROM starts"""

VIEW_GROWTH_DAILY_SQL = f"""WITH {_TYPED_STATS},
d AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS day, view_count AS views FROM ts
  WHERE regexp_full_match(raw_views, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY video_id, CAST(fetched_at AS DATE)
                             ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT video_id, day, views, views - lag(views) OVER (PARTITION BY video_id ORDER BY day) AS gained
FROM d"""

CHANNEL_VIEWS_DAILY_SQL = f"""WITH {_TYPED_STATS},
d AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS day, view_count AS views FROM ts
  WHERE regexp_full_match(raw_views, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY video_id, CAST(fetched_at AS DATE)
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
g AS (SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY day) AS gained FROM d),
owners AS (SELECT DISTINCT video_id, channel_id FROM video_records WHERE video_id IS NOT NULL),
per_day AS (
  SELECT o.channel_id, g.day, CAST(sum(coalesce(g.gained, g.views)) AS BIGINT) AS gained,
         count(*) FILTER (WHERE g.gained IS NULL) AS new_videos
  FROM g JOIN owners o ON g.video_id = o.video_id GROUP BY 1, 2)
SELECT channel_id, day,
       CAST(sum(new_videos) OVER (PARTITION BY channel_id ORDER BY day) AS BIGINT) AS videos,
       CAST(sum(gained) OVER (PARTITION BY channel_id ORDER BY day) AS BIGINT) AS total_views,
       gained
FROM per_day"""

FASTEST_GROWING_VIDEOS_SQL = f"""WITH {_TYPED_STATS},
t AS (SELECT max(fetched_at) AS t FROM stat_responses),
g AS (
  SELECT video_id, max(view_count) - min(view_count) AS gain, count(*) AS fetches
  FROM ts, t WHERE regexp_full_match(raw_views, '[0-9]+') AND fetched_at >= t.t - INTERVAL 30 DAY
  GROUP BY video_id HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, video_id ASC) AS INTEGER) AS rank, video_id, gain,
       fetches
FROM g ORDER BY gain DESC, video_id ASC LIMIT 20"""

STATS_ASOF_RECORDS_SQL = f"""WITH {_TYPED_STATS},
last_per_instant AS (
  SELECT * FROM ts WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC) = 1)
SELECT r.video_id, r.source_file, r.landed_at, r.view_count, s.response_id AS stat_response_id,
       s.fetched_at AS stat_fetched_at, s.view_count AS stat_view_count
FROM (SELECT * FROM video_records WHERE video_id IS NOT NULL) r
ASOF LEFT JOIN last_per_instant s ON r.video_id = s.video_id AND r.landed_at >= s.fetched_at"""

HEAVY_HITTER_LOOKUPS_SQL = """
WITH n AS (SELECT count(*) AS n FROM stat_responses)
SELECT request_video_id AS video_id, count(*) AS estimated_lookups, count(*) / any_value(n.n) AS share
FROM stat_responses, n GROUP BY request_video_id HAVING count(*) >= 0.01 * any_value(n.n)"""

# --- snapshot -----------------------------------------------------------------------

SNAPSHOT_CHANGES_SQL = _PROCESSED + """
SELECT coalesce(o.video_id, n.video_id) AS video_id,
       CASE WHEN o.video_id IS NULL THEN 'new' WHEN n.video_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.view_count AS old_view_count, n.view_count AS new_view_count
FROM video_snapshot o
FULL OUTER JOIN (SELECT * FROM processed WHERE video_id IS NOT NULL) n ON o.video_id = n.video_id
WHERE o.video_id IS NULL OR n.video_id IS NULL
   OR o.title IS DISTINCT FROM n.title OR o.description IS DISTINCT FROM n.description
   OR o.publish_time IS DISTINCT FROM n.publish_time OR o.view_count IS DISTINCT FROM n.view_count
   OR o.like_count IS DISTINCT FROM n.like_count
   OR o.comment_count IS DISTINCT FROM n.comment_count"""

_MERGED = _PROCESSED + f""",
merged AS (
  SELECT {_PROCESSED_COLUMNS} FROM (
    SELECT {_PROCESSED_COLUMNS}, 0 AS is_new FROM video_snapshot
    UNION ALL SELECT {_PROCESSED_COLUMNS}, 1 AS is_new FROM processed)
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY {_SURVIVOR}, is_new DESC) = 1)"""

UPSERT_VIDEO_SNAPSHOT_SQL = _MERGED + f"\nSELECT {_PROCESSED_COLUMNS} FROM merged"

REFRESH_TOP_VIDEOS_SQL = _MERGED + f"""
SELECT CAST(row_number() OVER (ORDER BY like_count DESC NULLS LAST, video_id ASC NULLS LAST)
            AS INTEGER) AS rank, {_PROCESSED_COLUMNS}
FROM merged ORDER BY like_count DESC NULLS LAST, video_id ASC NULLS LAST LIMIT 10"""

# --- streams over statistics lookups ---------------------------------------------

HOURLY_LOOKUPS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS lookups,
       count(*) FILTER (WHERE len(items) = 0) AS empty_lookups,
       count(DISTINCT request_video_id) AS videos
FROM stat_responses GROUP BY 1"""

DEDUPLICATED_RESPONSES_SQL = """
SELECT response_id, request_video_id, etag, fetched_at, items FROM stat_responses
QUALIFY row_number() OVER (PARTITION BY request_video_id, etag ORDER BY response_id) = 1"""

# --- runs of all channels, upkeep and views at given instants -----------------------

RUN_ALL_CHANNELS_SQL = f"""WITH {_ITEMS}, {_STATS},
own AS (
  SELECT i.*, b.video_id IS NOT NULL AS found, b.view_count, b.like_count, b.comment_count
  FROM items_flat i LEFT JOIN best b ON i.video_id = b.video_id
  WHERE i.kind = 'media#video' AND i.video_id IS NOT NULL AND i.channel_id = i.request_channel_id),
sound AS (
  SELECT * REPLACE (coalesce(view_count, '0') AS view_count, coalesce(like_count, '0') AS like_count,
                    coalesce(comment_count, '0') AS comment_count)
  FROM own WHERE channel_id NOT IN (SELECT channel_id FROM own WHERE NOT found)),
typed AS (
  SELECT channel_id, video_id, title, description, {_ts('publish_time')} AS publish_time,
         {_int('view_count')} AS view_count, {_int('like_count')} AS like_count,
         {_int('comment_count')} AS comment_count
  FROM sound)
SELECT channel_id, {_PROCESSED_COLUMNS.replace('engagement_rate', f'{_RATE} AS engagement_rate')} FROM typed
QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY {_SURVIVOR}) = 1"""

REMAINING_VIDEOS_SQL = f"""
WITH newest AS (
  SELECT request_video_id, len(items) = 0 AS gone FROM stat_responses
  QUALIFY row_number() OVER (PARTITION BY request_video_id
                             ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT {_PROCESSED_COLUMNS} FROM video_snapshot
WHERE video_id NOT IN (SELECT request_video_id FROM newest WHERE gone)"""

_SURVIVORS_BY_DAY = f"""WITH {_TYPED.replace('SELECT channel_id', 'SELECT CAST(landed_at AS DATE) AS landed_on')},
days AS (SELECT DISTINCT landed_on AS day FROM typed),
survivors AS (
  SELECT day, typed.* FROM days JOIN typed ON landed_on <= day
  QUALIFY row_number() OVER (PARTITION BY day, video_id ORDER BY {_SURVIVOR}) = 1)"""

TOP_VIDEOS_BY_DAY_SQL = _SURVIVORS_BY_DAY + f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY like_count DESC NULLS LAST, video_id NULLS LAST)
                 AS INTEGER) AS rank,
       {_PROCESSED_COLUMNS.replace('engagement_rate', f'{_RATE} AS engagement_rate')}
FROM survivors QUALIFY rank <= 10"""

_DAY_MICROS = 86_400_000_000

#: Views at the instants of a table `asked` (its rows are told apart by all columns; `moment` and
#: `earliest` in microseconds), on a straight line between the nearest lookups.
_VIEWS_AT = f"""{_TYPED_STATS},
lookups AS (
  SELECT video_id, epoch_us(fetched_at) AS t, CAST(view_count AS HUGEINT) AS views FROM ts
  WHERE regexp_full_match(raw_views, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC) = 1),
nearest AS (
  SELECT asked, any_value(asked.moment) AS moment, max(t) FILTER (t <= asked.moment) AS t0, min(t) FILTER (t >= asked.moment) AS t1,
         arg_max(views, t) FILTER (t <= asked.moment) AS v0, arg_min(views, t) FILTER (t >= asked.moment) AS v1
  FROM asked JOIN lookups ON lookups.video_id = asked.video_id AND t >= asked.earliest
  GROUP BY asked),
known AS (
  SELECT asked, t0, CAST(CASE WHEN t1 > t0 THEN (2 * (v0 * (t1 - moment) + v1 * (moment - t0)) + t1 - t0) // (2 * (t1 - t0))
                              WHEN t1 = t0 THEN v0 END AS BIGINT) AS views
  FROM nearest)"""

LAUNCH_VIEWS_SQL = _PROCESSED + f""",
asked AS (
  SELECT video_id, publish_time, n, epoch_us(publish_time) AS earliest, earliest + n * {_DAY_MICROS} AS moment
  FROM processed, (VALUES (1), (7), (30)) AS t(n) WHERE video_id IS NOT NULL AND publish_time IS NOT NULL),
{_VIEWS_AT}
SELECT asked.video_id AS video_id, asked.publish_time AS publish_time,
       max(views) FILTER (asked.n = 1) AS views_1d, max(views) FILTER (asked.n = 7) AS views_7d,
       max(views) FILTER (asked.n = 30) AS views_30d
FROM known GROUP BY ALL HAVING count(t0) FILTER (asked.n = 30) > 0"""

TITLE_EDIT_VIEWS_SQL = f"""
WITH runs AS (
  SELECT video_id, {_RUN_DATE} AS changed_on, title AS new_title FROM video_records
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND changed_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, changed_on ORDER BY landed_at DESC, title DESC) = 1),
edits AS (
  SELECT * FROM (SELECT *, lag(new_title) OVER (PARTITION BY video_id ORDER BY changed_on) AS old_title FROM runs)
  WHERE old_title <> new_title),
asked AS (
  SELECT video_id, changed_on, n, 0 AS earliest, epoch_us(changed_on) + n * {_DAY_MICROS} AS moment
  FROM edits, (VALUES (-7), (0), (7)) AS t(n)),
{_VIEWS_AT},
sides AS (
  SELECT asked.video_id AS video_id, asked.changed_on AS changed_on, max(views) FILTER (asked.n = -7) AS before,
         max(views) FILTER (asked.n = 0) AS during, max(views) FILTER (asked.n = 7) AS after
  FROM known GROUP BY ALL)
SELECT video_id, changed_on, old_title, new_title, during - before AS gained_before, after - during AS gained_after
FROM edits LEFT JOIN sides USING (video_id, changed_on)"""

TOTALS_BY_DAY_SQL = _SURVIVORS_BY_DAY + """
SELECT day, count(*) AS record_count, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes, CAST(sum(comment_count) AS BIGINT) AS total_comments
FROM survivors GROUP BY day"""

#: Every day's serving table beside the one of the day before.
SERVING_CHANGES_SQL = _SURVIVORS_BY_DAY + f""",
numbered AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM days),
served AS (
  SELECT n, video_id, {{'title': title, 'description': description, 'publish_time': publish_time, 'view_count': view_count,
                       'like_count': like_count, 'comment_count': comment_count, 'engagement_rate': {_RATE}}} AS kept
  FROM survivors JOIN numbered USING (day)
  WHERE length(video_id) <= 255 AND title IS NOT NULL AND publish_time IS NOT NULL),
pairs AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.video_id, b.video_id) AS video_id, a.kept AS new, b.kept AS old
  FROM served a FULL JOIN served b ON a.n = b.n + 1 AND a.video_id = b.video_id)
SELECT day, video_id, CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
       new.title AS title, new.description AS description, new.publish_time AS publish_time, new.view_count AS view_count,
       new.like_count AS like_count, new.comment_count AS comment_count, new.engagement_rate AS engagement_rate
FROM pairs JOIN numbered USING (n) WHERE new IS DISTINCT FROM old"""

DISTINCT_UPLOADS_SQL = r"""
SELECT video_id, title, description, publish_time, view_count, like_count, comment_count, channel_id,
       regexp_replace(source_file, '-retry[0-9]+\.json$', '.json') AS source_file, min(landed_at) AS landed_at
FROM video_records GROUP BY ALL"""

#: Every stretch of time between two lookups, cut at the turns of months.
CATALOGUE_VIEWS_MONTHLY_SQL = _SURVIVORS + f""",
{_TYPED_STATS},
lookups AS (
  SELECT video_id, fetched_at, view_count FROM ts WHERE regexp_full_match(raw_views, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC) = 1),
stretches AS (
  SELECT video_id, fetched_at AS t0, lead(fetched_at) OVER w AS t1, lead(view_count) OVER w - view_count AS gained
  FROM lookups WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', t0), t1 - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS m
  FROM stretches WHERE t1 IS NOT NULL),
parts AS (
  SELECT video_id, CAST(m AS DATE) AS month,
         CAST(gained AS DOUBLE) * (epoch_us(least(t1, m + INTERVAL 1 MONTH)) - epoch_us(greatest(t0, m))) / (epoch_us(t1) - epoch_us(t0)) AS part
  FROM months)
SELECT channel_id, CAST(date_trunc('month', publish_time) AS DATE) AS publish_month, month, sum(part) AS views_gained
FROM survivors JOIN parts USING (video_id) WHERE publish_time IS NOT NULL GROUP BY ALL"""

FIRST_LOOKUPS_SQL = f"""WITH {_ITEMS},
listed AS (
  SELECT row_number() OVER () AS n, i.*, p.fetched_at AS listed_at
  FROM items_flat i JOIN search_pages p USING (response_id)
  WHERE kind = 'media#video' AND video_id IS NOT NULL AND channel_id = i.request_channel_id),
answered AS (
  SELECT l.*, s.fetched_at AS looked_up_at, s.response_id AS lookup, s.items[1].statistics AS counters
  FROM listed l LEFT JOIN stat_responses s
    ON s.items[1].id = video_id AND s.fetched_at BETWEEN listed_at AND listed_at + INTERVAL 168 HOUR
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY s.fetched_at, s.response_id) = 1)
SELECT channel_id, listed_at, looked_up_at, video_id, title, description, publish_time,
       CASE WHEN lookup IS NOT NULL THEN coalesce(counters.viewCount, '0') END AS view_count,
       CASE WHEN lookup IS NOT NULL THEN coalesce(counters.likeCount, '0') END AS like_count,
       CASE WHEN lookup IS NOT NULL THEN coalesce(counters.commentCount, '0') END AS comment_count
FROM answered"""
