"""Reference SQL (DuckDB dialect) for checking the Spark queries.

Each constant is a standalone query over views named like the warehouse tables
(log_lines, log_files, hosts, run_settings, saved_counts). They restate the
record rules independently of the Spark code, in plain SQL, so tests can
compare the two. DuckDB's regular expressions are RE2, which agrees with Java
on the patterns used here.
"""

from __future__ import annotations

# Shared common table expressions:
# corpus  - one row per line_id of files that are not hidden
# toks    - the line split on runs of spaces after trailing spaces are removed
# recs    - positional fields
# valid   - records with 3+ tokens and one of the four levels at token 3
# timed   - valid records with ms_of_day (lenient clock reading)
RECORDS_CTE = r"""
WITH hidden AS (
  SELECT file_id FROM log_files
  WHERE starts_with(regexp_extract(path, '[^/]*$'), '.')
     OR starts_with(regexp_extract(path, '[^/]*$'), '_')
),
corpus AS (
  SELECT line_id, file_id, line_no, max(host) AS host, line
  FROM log_lines
  WHERE file_id NOT IN (SELECT file_id FROM hidden)
  GROUP BY line_id, file_id, line_no, line
),
toks AS (
  SELECT *,
         CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t
  FROM corpus
),
recs AS (
  SELECT line_id, file_id, line_no, host, line,
         t[1] AS clock, t[2] AS thread, t[3] AS level,
         CASE WHEN len(t) > 0 THEN t[-1] END AS last_token,
         len(t)::INTEGER AS n_tokens
  FROM toks
),
valid AS (
  SELECT * FROM recs
  WHERE n_tokens >= 3 AND level IN ('DEBUG', 'ERROR', 'INFO', 'WARN')
),
timed AS (
  SELECT *,
         CAST(regexp_extract(clock, '^([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})', 1) AS BIGINT) * 3600000
       + CAST(regexp_extract(clock, '^([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})', 2) AS BIGINT) * 60000
       + CAST(regexp_extract(clock, '^([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})', 3) AS BIGINT) * 1000
       + CAST(regexp_extract(clock, '^([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})', 4) AS BIGINT) AS ms_of_day
  FROM valid
)
"""

# The default pattern, as a SQL string literal.
PATTERN_SQL = "'([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}'"


def label_sql(ms_expr: str) -> str:
    """HH:mm:ss of a millisecond expression, modulo 24 hours."""
    s = f"((({ms_expr}) % 86400000 + 86400000) % 86400000 // 1000)"
    return f"printf('%02d:%02d:%02d', {s} // 3600, ({s} // 60) % 60, {s} % 60)"


def utf16_sql(expr: str) -> str:
    """Length in UTF-16 code units: code points plus one per astral character."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))::BIGINT"


LEVEL_COUNTS_SQL = RECORDS_CTE + """
SELECT level, count(*)::BIGINT AS n_messages FROM valid GROUP BY level ORDER BY level
"""

COUNT_BY_BUCKET_LEVEL_SQL = RECORDS_CTE + """
SELECT ms_of_day // 30000 AS bucket, level, count(*)::BIGINT AS n_messages
FROM timed GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_INTERVAL_SQL = RECORDS_CTE + f"""
SELECT {label_sql('bucket * 30000')} AS interval_start, level, n_messages FROM (
  SELECT ms_of_day // 30000 AS bucket, level, count(*)::BIGINT AS n_messages
  FROM timed GROUP BY 1, 2
) ORDER BY bucket, level
"""

ERROR_INTERVAL_COUNTS_SQL = RECORDS_CTE + f"""
SELECT ms_of_day // 30000 AS bucket, count(*)::BIGINT AS n_errors
FROM timed WHERE level = 'ERROR' AND regexp_matches(last_token, {PATTERN_SQL})
GROUP BY 1
"""

RANKED_ERROR_INTERVALS_SQL = RECORDS_CTE + f"""
SELECT {label_sql('bucket * 30000')} AS interval_start, n_errors FROM (
  SELECT ms_of_day // 30000 AS bucket, count(*)::BIGINT AS n_errors
  FROM timed WHERE level = 'ERROR' AND regexp_matches(last_token, {PATTERN_SQL})
  GROUP BY 1
) ORDER BY n_errors DESC, bucket
"""

LONGEST_MATCHING_TOKEN_SQL = RECORDS_CTE + f"""
SELECT level, max({utf16_sql('last_token')}) AS max_length
FROM valid WHERE regexp_matches(last_token, {PATTERN_SQL})
GROUP BY level ORDER BY level
"""

READ_LOGS_SQL = RECORDS_CTE + """
SELECT line_id, file_id, line_no, host, line FROM corpus
"""

PARSE_LOGS_SQL = RECORDS_CTE + """
SELECT line_id, clock, thread, level, last_token, n_tokens FROM recs
"""

KNOWN_LEVEL_RECORDS_SQL = RECORDS_CTE + """
SELECT line_id, clock, level, last_token FROM valid
"""

MATCHING_ERROR_LINES_SQL = RECORDS_CTE + f"""
SELECT line_id, line, last_token FROM valid
WHERE level = 'ERROR' AND regexp_matches(last_token, {PATTERN_SQL})
"""

LINE_TIME_OF_DAY_SQL = RECORDS_CTE + """
SELECT line_id, level, ms_of_day FROM timed
"""

LINE_BUCKETS_SQL = RECORDS_CTE + f"""
SELECT line_id, ms_of_day // 30000 AS bucket, {label_sql('(ms_of_day // 30000) * 30000')} AS interval_start
FROM timed
"""

TOKEN_LENGTHS_SQL = RECORDS_CTE + f"""
SELECT line_id, level, {utf16_sql('last_token')} AS token_length FROM valid
"""


# ------------------------------------------------------------ interval reports

LEVEL_COUNTS_BY_DAY_INTERVAL_SQL = RECORDS_CTE + f"""
SELECT f.log_date, {label_sql('b * 30000')} AS interval_start, level, n_messages FROM (
  SELECT f.log_date, t.ms_of_day // 30000 AS b, t.level, count(*)::BIGINT AS n_messages
  FROM timed t JOIN log_files f ON f.file_id = t.file_id
  WHERE f.log_date IS NOT NULL
  GROUP BY 1, 2, 3
) f
"""

ERROR_SHARE_BY_INTERVAL_SQL = RECORDS_CTE + f"""
SELECT {label_sql('b * 30000')} AS interval_start, n_messages, n_errors,
       n_errors::DOUBLE / n_messages AS error_share
FROM (
  SELECT ms_of_day // 30000 AS b, count(*)::BIGINT AS n_messages,
         count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS n_errors
  FROM timed GROUP BY 1
)
"""

_ERROR_BUCKETS = f"""
, error_buckets AS (
  SELECT ms_of_day // 30000 AS bucket, count(*)::BIGINT AS n_errors
  FROM timed WHERE level = 'ERROR' AND regexp_matches(last_token, {PATTERN_SQL})
  GROUP BY 1
)
"""

TOP_ERROR_INTERVALS_SQL = RECORDS_CTE + _ERROR_BUCKETS + f"""
SELECT rank, {label_sql('bucket * 30000')} AS interval_start, n_errors FROM (
  SELECT bucket, n_errors, (row_number() OVER (ORDER BY n_errors DESC, bucket))::INTEGER AS rank
  FROM error_buckets
) WHERE rank <= 10 ORDER BY rank
"""

ERROR_INTERVAL_RANKS_SQL = RECORDS_CTE + _ERROR_BUCKETS + f"""
SELECT {label_sql('bucket * 30000')} AS interval_start, n_errors,
       (dense_rank() OVER (ORDER BY n_errors DESC))::INTEGER AS rank
FROM error_buckets
"""

BUSIEST_INTERVAL_PER_LEVEL_SQL = RECORDS_CTE + f"""
SELECT level, {label_sql('b * 30000')} AS interval_start, n_messages FROM (
  SELECT level, b, n_messages,
         row_number() OVER (PARTITION BY level ORDER BY n_messages DESC, b) AS rn
  FROM (SELECT level, ms_of_day // 30000 AS b, count(*)::BIGINT AS n_messages FROM timed GROUP BY 1, 2)
) WHERE rn = 1
"""

LEVEL_INTERVAL_ROLLUP_SQL = RECORDS_CTE + f"""
SELECT CASE WHEN b IS NULL THEN NULL ELSE {label_sql('b * 30000')} END AS interval_start,
       level, count(*)::BIGINT AS n_messages
FROM (SELECT level, ms_of_day // 30000 AS b FROM timed)
GROUP BY ROLLUP (level, b)
"""

CUMULATIVE_ERRORS_BY_INTERVAL_SQL = RECORDS_CTE + f"""
SELECT {label_sql('b * 30000')} AS interval_start, n_errors,
       (sum(n_errors) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_errors
FROM (SELECT ms_of_day // 30000 AS b, count(*)::BIGINT AS n_errors FROM timed WHERE level = 'ERROR' GROUP BY 1)
"""

LEVEL_COUNTS_BY_INTERVAL_FILLED_SQL = RECORDS_CTE + f"""
, counts AS (
  SELECT ms_of_day // 30000 AS b, level, count(*)::BIGINT AS n FROM timed GROUP BY 1, 2
),
grid AS (
  SELECT r.range AS b, v.level
  FROM range(0, 2880) r, (VALUES ('DEBUG'), ('ERROR'), ('INFO'), ('WARN')) v(level)
  UNION
  SELECT c.b, v.level
  FROM (SELECT DISTINCT b FROM counts) c, (VALUES ('DEBUG'), ('ERROR'), ('INFO'), ('WARN')) v(level)
)
SELECT {label_sql('g.b * 30000')} AS interval_start, g.level, coalesce(c.n, 0)::BIGINT AS n_messages
FROM grid g LEFT JOIN counts c ON c.b = g.b AND c.level = g.level
"""

LEVEL_COUNTS_PIVOT_BY_INTERVAL_SQL = RECORDS_CTE + f"""
SELECT {label_sql('b * 30000')} AS interval_start, debug, error, info, warn FROM (
  SELECT ms_of_day // 30000 AS b,
         count(*) FILTER (WHERE level = 'DEBUG')::BIGINT AS debug,
         count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS error,
         count(*) FILTER (WHERE level = 'INFO')::BIGINT AS info,
         count(*) FILTER (WHERE level = 'WARN')::BIGINT AS warn
  FROM timed GROUP BY 1
)
"""

SLIDING_ERROR_COUNTS_SQL = RECORDS_CTE + f"""
, errs AS (
  SELECT ms_of_day FROM timed WHERE level = 'ERROR' AND regexp_matches(last_token, {PATTERN_SQL})
)
SELECT {label_sql('w.range * 30000')} AS window_start, count(*)::BIGINT AS n_errors
FROM errs JOIN range(0, 2871) w
  ON errs.ms_of_day >= w.range * 30000 AND errs.ms_of_day < w.range * 30000 + 300000
GROUP BY w.range
"""

ERROR_BURSTS_SQL = RECORDS_CTE + _ERROR_BUCKETS + f"""
, busy AS (SELECT bucket, n_errors, bucket - row_number() OVER (ORDER BY bucket) AS island
           FROM error_buckets WHERE n_errors >= 3)
SELECT {label_sql('min(bucket) * 30000')} AS burst_start,
       {label_sql('(max(bucket) + 1) * 30000')} AS burst_end,
       count(*)::BIGINT AS n_intervals, sum(n_errors)::BIGINT AS n_errors
FROM busy GROUP BY island
"""

ERROR_COUNT_ANOMALIES_SQL = RECORDS_CTE + f"""
, dated AS (
  SELECT f.log_date, t.ms_of_day // 300000 AS b, t.level
  FROM timed t JOIN log_files f ON f.file_id = t.file_id WHERE f.log_date IS NOT NULL
),
days AS (SELECT DISTINCT log_date FROM dated),
grid AS (SELECT d.log_date, r.range AS b FROM days d, range(0, 288) r),
c AS (
  SELECT g.log_date, g.b, count(x.level)::BIGINT AS c
  FROM grid g LEFT JOIN dated x ON x.log_date = g.log_date AND x.b = g.b AND x.level = 'ERROR'
  GROUP BY 1, 2
),
s AS (
  SELECT b, count(*)::BIGINT AS d, sum(c)::BIGINT AS s1, sum(c * c)::BIGINT AS s2 FROM c GROUP BY b
)
SELECT c.log_date, {label_sql('c.b * 300000')} AS interval_start, c.c AS n_errors,
       s.s1::DOUBLE / s.d AS mean_errors,
       (c.c * s.d - s.s1)::DOUBLE / sqrt((s.d * s.s2 - s.s1 * s.s1)::DOUBLE) AS z
FROM c JOIN s ON s.b = c.b
WHERE s.d * s.s2 - s.s1 * s.s1 > 0
  AND c.c * s.d - s.s1 > 0
  AND (c.c * s.d - s.s1) * (c.c * s.d - s.s1) > 9 * (s.d * s.s2 - s.s1 * s.s1)
"""

# ------------------------------------------------------------ host and file reports

_HOSTED = """
, hosted AS (
  SELECT t.*, coalesce(t.host, f.host) AS eff_host
  FROM timed t LEFT JOIN log_files f ON f.file_id = t.file_id
)
"""

LEVEL_COUNTS_PER_HOST_SQL = RECORDS_CTE + _HOSTED + """
SELECT eff_host AS host, level, count(*)::BIGINT AS n_messages FROM hosted GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_SERVICE_SQL = RECORDS_CTE + _HOSTED + """
SELECT h.service, x.level, count(*)::BIGINT AS n_messages
FROM hosted x LEFT JOIN hosts h ON h.host = x.eff_host GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_INTERVAL_PER_HOST_SQL = RECORDS_CTE + _HOSTED + f"""
SELECT host, {label_sql('b * 30000')} AS interval_start, level, n_messages FROM (
  SELECT eff_host AS host, ms_of_day // 30000 AS b, level, count(*)::BIGINT AS n_messages
  FROM hosted GROUP BY 1, 2, 3
)
"""

ERROR_SHARE_BY_SERVICE_INTERVAL_SQL = RECORDS_CTE + _HOSTED + f"""
SELECT service, {label_sql('b * 30000')} AS interval_start, n_messages, n_errors,
       n_errors::DOUBLE / n_messages AS error_share
FROM (
  SELECT h.service, x.ms_of_day // 30000 AS b, count(*)::BIGINT AS n_messages,
         count(*) FILTER (WHERE x.level = 'ERROR')::BIGINT AS n_errors
  FROM hosted x LEFT JOIN hosts h ON h.host = x.eff_host GROUP BY 1, 2
)
"""

FILE_LEVEL_COUNTS_SQL = RECORDS_CTE + """
SELECT t.file_id, f.path, t.level, count(*)::BIGINT AS n_messages
FROM valid t LEFT JOIN log_files f ON f.file_id = t.file_id GROUP BY 1, 2, 3
"""

THREAD_LEVEL_COUNTS_SQL = RECORDS_CTE + """
SELECT CASE WHEN length(thread) >= 2 AND starts_with(thread, '[') AND ends_with(thread, ']')
            THEN substr(thread, 2, length(thread) - 2) ELSE thread END AS thread,
       level, count(*)::BIGINT AS n_messages
FROM valid GROUP BY 1, 2
"""

HOST_ZONE_INTERVAL_COUNTS_SQL = RECORDS_CTE + _HOSTED + f"""
, zoned AS (
  SELECT x.eff_host AS host, x.level, h.utc_offset_minutes::BIGINT AS o,
         x.ms_of_day - h.utc_offset_minutes::BIGINT * 60000 AS e
  FROM hosted x JOIN hosts h ON h.host = x.eff_host WHERE h.utc_offset_minutes IS NOT NULL
),
b AS (
  SELECT host, level, o, CASE WHEN e >= 0 THEN e // 30000 ELSE -((-e) // 30000) END AS bucket FROM zoned
)
SELECT host, bucket, {label_sql('bucket * 30000 + o * 60000')} AS interval_start, level,
       count(*)::BIGINT AS n_messages
FROM b GROUP BY host, bucket, o, level
"""

_LAGS = """
, arrivals AS (SELECT line_id, min(ingested_at) AS arrival FROM log_lines GROUP BY line_id),
lags AS (
  SELECT coalesce(t.host, f.host) AS host,
         ((epoch_us(a.arrival) - epoch_us(f.log_date::TIMESTAMP) - t.ms_of_day * 1000) / 1e6)::DOUBLE AS lag_seconds
  FROM timed t JOIN log_files f ON f.file_id = t.file_id JOIN arrivals a ON a.line_id = t.line_id
  WHERE f.log_date IS NOT NULL
)
"""

LATE_LINE_REPORT_SQL = RECORDS_CTE + _LAGS + """
SELECT host, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE lag_seconds > 3600)::BIGINT AS n_late,
       max(lag_seconds) AS max_lag_seconds
FROM lags GROUP BY host
"""

# ------------------------------------------------------------ match reports

MATCHING_LINES_BY_LEVEL_SQL = RECORDS_CTE + f"""
SELECT level, count(*)::BIGINT AS n_matching FROM valid
WHERE regexp_matches(last_token, {PATTERN_SQL}) GROUP BY level
"""

LINES_MATCHING_ANYWHERE_SQL = RECORDS_CTE + f"""
SELECT level, count(*)::BIGINT AS n_lines FROM valid
WHERE regexp_matches(line, {PATTERN_SQL}) GROUP BY level
"""

MATCH_STRING_COUNTS_SQL = RECORDS_CTE + f"""
SELECT regexp_extract(last_token, {PATTERN_SQL}, 0) AS match_text, count(*)::BIGINT AS n_lines
FROM valid WHERE regexp_matches(last_token, {PATTERN_SQL}) GROUP BY 1
"""

LONGEST_MATCH_PER_LEVEL_SQL = RECORDS_CTE + f"""
SELECT level, max({utf16_sql(f"regexp_extract(last_token, {PATTERN_SQL}, 0)")}) AS max_match_length
FROM valid WHERE regexp_matches(last_token, {PATTERN_SQL}) GROUP BY level
"""

LONGEST_MATCHING_TOKEN_LINES_SQL = RECORDS_CTE + f"""
, hits AS (
  SELECT level, line_id, {utf16_sql('last_token')} AS token_length
  FROM valid WHERE regexp_matches(last_token, {PATTERN_SQL})
)
SELECT h.level, h.line_id, h.token_length FROM hits h
JOIN (SELECT level, max(token_length) AS m FROM hits GROUP BY level) x
  ON x.level = h.level AND x.m = h.token_length
"""

# ------------------------------------------------------------ quality reports

REJECTED_LINES_SQL = RECORDS_CTE + """
SELECT line_id,
       CASE WHEN n_tokens = 0 THEN 'no_tokens' WHEN n_tokens < 3 THEN 'short' ELSE 'unknown_level' END AS reason,
       level AS level_token, line
FROM recs WHERE NOT (n_tokens >= 3 AND level IN ('DEBUG', 'ERROR', 'INFO', 'WARN'))
"""

UNRECOGNISED_LEVELS_SQL = RECORDS_CTE + """
SELECT level AS level_token, count(*)::BIGINT AS n_lines FROM recs
WHERE n_tokens >= 3 AND level NOT IN ('DEBUG', 'ERROR', 'INFO', 'WARN') GROUP BY 1
"""

LENIENT_CLOCK_LINES_SQL = RECORDS_CTE + """
SELECT line_id, clock, ms_of_day FROM timed
WHERE NOT regexp_full_match(clock, '[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
"""

ORPHAN_LINES_SQL = """
SELECT file_id, count(DISTINCT line_id)::BIGINT AS n_lines, min(line_no) AS min_line_no, max(line_no) AS max_line_no
FROM log_lines WHERE file_id NOT IN (SELECT file_id FROM log_files) GROUP BY file_id
"""

REPEATED_DELIVERIES_SQL = """
SELECT line_id, count(*)::BIGINT AS deliveries, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM log_lines GROUP BY line_id HAVING count(*) >= 2
"""

DEDUPE_LOG_LINES_SQL = """
SELECT line_id, any_value(file_id) AS file_id, any_value(line_no) AS line_no, max(host) AS host,
       any_value(line) AS line, min(ingested_at) AS first_ingested_at, count(*)::BIGINT AS deliveries
FROM log_lines GROUP BY line_id
"""

# Stack traces by islands: consecutive continuation lines share
# line_no - row_number(); an ERROR record's trace is the part of the island
# holding its next line that comes after it.
ERROR_STACK_TRACES_SQL = RECORDS_CTE + """
, lines AS (
  SELECT r.line_id, r.file_id, r.line_no, r.line,
         (starts_with(r.line, chr(9)) OR starts_with(r.line, 'Caused by: ')
          OR ends_with(split_part(r.line, ' ', 1), ':')) AS cont,
         (r.n_tokens >= 3 AND r.level = 'ERROR') AS err
  FROM recs r
),
conts AS (
  SELECT file_id, line_no, line,
         line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS island
  FROM lines WHERE cont
),
starts AS (
  SELECT e.line_id, e.file_id, e.line_no AS e_no, c.island
  FROM lines e JOIN conts c ON c.file_id = e.file_id AND c.line_no = e.line_no + 1
  WHERE e.err
),
traces AS (
  SELECT s.line_id, c.line_no, c.line
  FROM starts s JOIN conts c ON c.file_id = s.file_id AND c.island = s.island AND c.line_no > s.e_no
),
runs AS (
  SELECT line_id, count(*)::BIGINT AS n_continuation,
         count(*) FILTER (WHERE starts_with(line, chr(9) || 'at '))::BIGINT AS n_frames,
         arg_min(line, line_no) AS first_line,
         arg_max(line, line_no) FILTER (WHERE starts_with(line, 'Caused by: ')) AS caused_line
  FROM traces GROUP BY line_id
)
SELECT line_id, n_continuation, n_frames,
       CASE WHEN ends_with(split_part(first_line, ' ', 1), ':')
            THEN rtrim(split_part(first_line, ' ', 1), ':') END AS exception,
       CASE WHEN caused_line IS NULL THEN NULL
            WHEN ends_with(split_part(substr(caused_line, 12), ' ', 1), ':')
            THEN left(split_part(substr(caused_line, 12), ' ', 1), length(split_part(substr(caused_line, 12), ' ', 1)) - 1)
            ELSE split_part(substr(caused_line, 12), ' ', 1) END AS root_cause
FROM runs
"""

# ------------------------------------------------------------ saved counts

_COUNT_LINE = "'([0-9]+)[ \\t\\n\\x0B\\f\\r]+([0-9]+)'"

_SAVED = f"""
WITH parsed AS (
  SELECT *,
         regexp_matches(line, {_COUNT_LINE}) AS has_shape,
         TRY_CAST(regexp_extract(line, {_COUNT_LINE}, 1) AS BIGINT) AS bucket,
         TRY_CAST(regexp_extract(line, {_COUNT_LINE}, 2) AS BIGINT) AS n_errors
  FROM saved_counts
)
"""

READ_INTERVAL_COUNTS_SQL = _SAVED + """
SELECT entry_id, run_id, bucket, n_errors FROM parsed
WHERE has_shape AND bucket IS NOT NULL AND n_errors IS NOT NULL
"""

SAVED_COUNT_REJECTS_SQL = _SAVED + """
SELECT entry_id, run_id, line,
       CASE WHEN has_shape THEN 'overflow'
            WHEN regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*') THEN 'empty'
            ELSE 'no_count' END AS reason
FROM parsed
WHERE NOT (has_shape AND bucket IS NOT NULL AND n_errors IS NOT NULL)
"""

RANKED_ERROR_INTERVALS_RESUME_SQL = _SAVED + f"""
SELECT run_id, bucket,
       {label_sql('(bucket % 86400000) * ((coalesce(interval_seconds, 30)::BIGINT * 1000) % 86400000)')} AS interval_start,
       n_errors
FROM parsed
WHERE has_shape AND bucket IS NOT NULL AND n_errors IS NOT NULL
ORDER BY run_id, n_errors DESC, bucket, entry_id
"""

# ------------------------------------------------------------ streaming and incremental results

STREAMING_LEVEL_COUNTS_SQL = LEVEL_COUNTS_SQL
STREAMING_ERROR_INTERVALS_SQL = RANKED_ERROR_INTERVALS_SQL
INCREMENTAL_LEVEL_COUNTS_MERGE_SQL = LEVEL_COUNTS_BY_INTERVAL_SQL
INCREMENTAL_ERROR_INTERVAL_MERGE_SQL = RANKED_ERROR_INTERVALS_SQL

STREAMING_DEDUPE_LINES_SQL = """
SELECT line_id, arg_min(file_id, ingested_at) AS file_id, arg_min(line_no, ingested_at) AS line_no,
       arg_min_null(host, ingested_at) AS host, min(ingested_at) AS ingested_at, arg_min(line, ingested_at) AS line
FROM log_lines GROUP BY line_id
"""

STREAMING_LEVEL_COUNTS_BY_INTERVAL_SQL = RECORDS_CTE + f"""
, arrivals AS (SELECT line_id, min(ingested_at) AS arrival FROM log_lines GROUP BY line_id),
timely AS (
  SELECT f.log_date, t.ms_of_day // 30000 AS b, t.level
  FROM timed t JOIN log_files f ON f.file_id = t.file_id JOIN arrivals a ON a.line_id = t.line_id
  WHERE f.log_date IS NOT NULL
    AND epoch_us(a.arrival) - epoch_us(f.log_date::TIMESTAMP) - t.ms_of_day * 1000 <= 7200000000
)
SELECT log_date, {label_sql('b * 30000')} AS interval_start, level, count(*)::BIGINT AS n_messages
FROM timely GROUP BY log_date, b, level
"""

EXCEPTION_COUNTS_SQL = f"""
SELECT exception, root_cause, count(*)::BIGINT AS n_errors, sum(n_continuation)::BIGINT AS n_continuation
FROM ({ERROR_STACK_TRACES_SQL}) GROUP BY exception, root_cause
"""
