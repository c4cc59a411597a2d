"""What the jobs compute, restated as DuckDB SQL over the same tables.

Each constant is one SELECT over views named after the tables
(``feed_polls``, ``topic_messages``, ``flare_store``, ``alert_store``). They
are written independently of the Spark code, from the rules alone, and serve
to cross-check the jobs on sample data. Only deterministic results have one.
"""

from __future__ import annotations

# --- shared expressions -----------------------------------------------------

_TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})"
_NUMBER_SHAPE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _time(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TIME_SHAPE}') THEN TRY_CAST({x} AS TIMESTAMPTZ) END)"


def _letter(c: str) -> str:
    return f"regexp_extract({c}, '([A-Za-z]+)', 1)"


def _score(c: str) -> str:
    base = f"(CASE left({c}, 1) WHEN 'A' THEN 10.0 WHEN 'B' THEN 20.0 WHEN 'C' THEN 30.0 WHEN 'M' THEN 40.0 WHEN 'X' THEN 50.0 END)"
    rest = f"substr({c}, 2)"
    magnitude = f"(CASE WHEN regexp_full_match({rest}, '{_NUMBER_SHAPE}') THEN TRY_CAST(trim({rest}) AS DOUBLE) END)"
    return f"CAST({base} + {magnitude} AS FLOAT)"


def _summary(b: str) -> str:
    start = f"(instr({b}, '## Summary:') + 10)"
    end = f"(CASE WHEN instr({b}, '## Notes:') > 0 THEN instr({b}, '## Notes:') - 1 ELSE length({b}) - 1 END)"
    return f"substring({b}, {start} + 1, greatest({end} - {start}, 0))"


def _utc_day(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def _duration(b: str, e: str) -> str:
    return f"CAST(CAST(epoch({e}) AS BIGINT) - CAST(epoch({b}) AS BIGINT) AS INTEGER)"


_DECODED = """decoded AS (
  SELECT decode(key) AS key, decode(value) AS value, partition, "offset", timestamp
  FROM topic_messages
)"""

_FLARE_MSGS = (
    _DECODED
    + """,
flare_msgs AS (
  SELECT partition, "offset", timestamp, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM decoded WHERE key = 'data'
),
flare_parsed AS (
  SELECT partition, "offset", timestamp, value, j,
         json_extract_string(j, '$.flrID') AS flrID,
         json_extract_string(j, '$.beginTime') AS beginTime,
         json_extract_string(j, '$.peakTime') AS peakTime,
         json_extract_string(j, '$.endTime') AS endTime,
         json_extract_string(j, '$.classType') AS classType,
         json_extract_string(j, '$.sourceLocation') AS sourceLocation,
         CASE WHEN json_type(j, '$.activeRegionNum') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.activeRegionNum') AS INTEGER) END AS activeRegionNum,
         json_extract_string(j, '$.link') AS link
  FROM flare_msgs
)"""
)

_FLARE_ROWS = (
    _FLARE_MSGS
    + f""",
flare_rows AS (
  SELECT flrID AS flr_id,
         {_time('beginTime')} AS begin_time,
         {_time('endTime')} AS end_time,
         {_time('peakTime')} AS peak_time,
         {_letter('classType')} AS class_letter,
         classType AS class_type,
         {_score('classType')} AS class_type_encoded,
         sourceLocation AS source_location,
         link,
         activeRegionNum AS active_region_num,
         {_duration(_time('beginTime'), _time('endTime'))} AS duration,
         partition, "offset", value
  FROM flare_parsed WHERE flrID IS NOT NULL
),
flare_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flr_id ORDER BY "offset" DESC, partition DESC) AS rn
    FROM flare_rows) WHERE rn = 1
)"""
)

_FLARE_COLS = (
    "flr_id, begin_time, end_time, peak_time, class_letter, class_type, class_type_encoded, "
    "source_location, link, active_region_num, duration"
)
_NOTE_COLS = "message_id, message_url, message_issue_time, message_body"

_NOTE_MSGS = (
    _DECODED
    + f""",
note_msgs AS (
  SELECT partition, "offset", timestamp, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM decoded WHERE key = 'notifications'
),
note_rows AS (
  SELECT json_extract_string(j, '$.messageID') AS message_id,
         json_extract_string(j, '$.messageURL') AS message_url,
         {_time("json_extract_string(j, '$.messageIssueTime')")} AS message_issue_time,
         {_summary("json_extract_string(j, '$.messageBody')")} AS message_body,
         json_extract_string(j, '$.messageBody') AS body,
         partition, "offset"
  FROM note_msgs WHERE json_extract_string(j, '$.messageID') IS NOT NULL
),
note_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY "offset" DESC, partition DESC) AS rn
    FROM note_rows) WHERE rn = 1
)"""
)

_MERGED_FLARES = (
    _FLARE_ROWS
    + f""",
merged_flares AS (
  SELECT {_FLARE_COLS}, o, t FROM (
    SELECT *, row_number() OVER (PARTITION BY flr_id ORDER BY o DESC, t DESC, p DESC NULLS LAST) AS rn FROM (
      SELECT {_FLARE_COLS}, source_offset AS o, 0 AS t, NULL::INTEGER AS p FROM flare_store
      UNION ALL
      SELECT {_FLARE_COLS}, "offset" AS o, 1 AS t, partition AS p FROM flare_rows)
  ) WHERE rn = 1
)"""
)

_MERGED_NOTES = (
    _NOTE_MSGS
    + f""",
merged_notes AS (
  SELECT {_NOTE_COLS}, o, t FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY o DESC, t DESC, p DESC NULLS LAST) AS rn FROM (
      SELECT {_NOTE_COLS}, source_offset AS o, 0 AS t, NULL::INTEGER AS p FROM alert_store
      UNION ALL
      SELECT {_NOTE_COLS}, "offset" AS o, 1 AS t, partition AS p FROM note_rows)
  ) WHERE rn = 1
)"""
)

_ELEMENTS = """valid_polls AS (
  SELECT * FROM feed_polls
  WHERE CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
elements AS (
  SELECT poll_id, feed, fetched_at,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos,
         unnest(json_extract(body, '$[*]')) AS el
  FROM valid_polls
),
flare_el AS (
  SELECT poll_id, fetched_at, CAST(pos AS INTEGER) AS pos, el,
         CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.flrID') END AS id
  FROM elements WHERE feed = 'flare'
),
flare_first AS (
  SELECT id, min(poll_id) AS first_poll FROM flare_el WHERE id IS NOT NULL GROUP BY id
),
flare_admitted AS (
  SELECT e.* FROM flare_el e JOIN flare_first f ON e.id = f.id AND e.poll_id = f.first_poll
  WHERE e.id NOT IN (SELECT flr_id FROM flare_store WHERE flr_id IS NOT NULL)
),
note_el AS (
  SELECT poll_id, fetched_at, CAST(pos AS INTEGER) AS pos, el,
         CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.messageType') END AS mtype,
         CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.messageID') END AS id
  FROM elements WHERE feed = 'notification'
),
note_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY pos) AS rn FROM note_el WHERE mtype = 'FLR'
  ) WHERE rn = 1
),
note_first AS (
  SELECT id, min(poll_id) AS first_poll FROM note_pick WHERE id IS NOT NULL GROUP BY id
),
note_admitted AS (
  SELECT p.* FROM note_pick p JOIN note_first f ON p.id = f.id AND p.poll_id = f.first_poll
  WHERE p.id NOT IN (SELECT message_id FROM alert_store WHERE message_id IS NOT NULL)
)"""

# --- topic to tables ----------------------------------------------------------

DECODED_ENVELOPES_SQL = f"""WITH {_DECODED}
SELECT key, value, partition, "offset" FROM decoded"""

UNROUTED_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT partition, "offset", key FROM decoded
WHERE key IS NULL OR key NOT IN ('data', 'notifications')"""

FLARE_TABLE_FROM_TOPIC_SQL = f"""WITH {_FLARE_ROWS}
SELECT {_FLARE_COLS} FROM flare_current"""

NOTIFICATION_TABLE_FROM_TOPIC_SQL = f"""WITH {_NOTE_MSGS}
SELECT {_NOTE_COLS} FROM note_current"""

FLARE_REJECTS_SQL = f"""WITH {_FLARE_MSGS}
SELECT partition, "offset", CASE WHEN j IS NULL THEN 'bad_json' ELSE 'no_id' END AS reason, value
FROM flare_parsed WHERE flrID IS NULL"""

NOTIFICATION_REJECTS_SQL = f"""WITH {_DECODED},
m AS (
  SELECT partition, "offset", value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM decoded WHERE key = 'notifications'
)
SELECT partition, "offset", CASE WHEN j IS NULL THEN 'bad_json' ELSE 'no_id' END AS reason, value
FROM m WHERE json_extract_string(j, '$.messageID') IS NULL"""

FLARE_CURRENT_VIEW_SQL = f"""SELECT {_FLARE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY flr_id ORDER BY source_offset DESC) AS rn FROM flare_store
) WHERE rn = 1"""

NOTIFICATION_CURRENT_VIEW_SQL = f"""SELECT {_NOTE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY source_offset DESC) AS rn FROM alert_store
) WHERE rn = 1"""

FLARE_STORE_COMPACTED_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flr_id ORDER BY source_offset DESC) AS rn FROM flare_store
) WHERE rn = 1"""

ALERT_STORE_COMPACTED_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY source_offset DESC) AS rn FROM alert_store
) WHERE rn = 1"""

KNOWN_FLARE_IDS_SQL = "SELECT DISTINCT flr_id FROM flare_store"

KNOWN_MESSAGE_IDS_SQL = "SELECT DISTINCT message_id FROM alert_store"

FLARE_STORE_MERGED_SQL = f"""WITH {_MERGED_FLARES}
SELECT * EXCLUDE (o, t) FROM merged_flares"""

NOTIFICATION_STORE_MERGED_SQL = f"""WITH {_MERGED_NOTES}
SELECT * EXCLUDE (o, t) FROM merged_notes"""

BOTH_TABLES_SOURCES_SQL = f"""WITH {_FLARE_ROWS}, {_NOTE_MSGS.replace(_DECODED + ",", "", 1)}
SELECT 'solar_data' AS target, flr_id AS id, partition, "offset" FROM flare_current
UNION ALL
SELECT 'notifications' AS target, message_id AS id, partition, "offset" FROM note_current"""

# --- feed ingest ----------------------------------------------------------------

FLARE_FEED_SCAN_SQL = "SELECT poll_id, fetched_at, status, body FROM feed_polls WHERE feed = 'flare'"

NOTIFICATION_FEED_SCAN_SQL = "SELECT poll_id, fetched_at, status, body FROM feed_polls WHERE feed = 'notification'"

FLARE_FEED_INGEST_SQL = f"""WITH {_ELEMENTS}
SELECT poll_id, pos, id AS flr_id FROM flare_admitted"""

NOTIFICATION_FEED_INGEST_SQL = f"""WITH {_ELEMENTS}
SELECT poll_id, pos, id AS message_id FROM note_admitted"""

FEED_HISTORY_FIRST_SEEN_SQL = f"""WITH {_ELEMENTS},
per_poll AS (SELECT id, poll_id, count(*) AS copies, max(pos) AS max_pos FROM flare_el WHERE id IS NOT NULL GROUP BY id, poll_id)
SELECT id AS flr_id, min(poll_id) AS first_poll_id,
       CAST(arg_min(max_pos, poll_id) AS INTEGER) AS pos,
       CAST(count(*) AS BIGINT) AS polls_seen, CAST(sum(copies) AS BIGINT) AS copies
FROM per_poll GROUP BY id"""

_ADMITTED_FLARE_ROWS = f"""admitted_winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM flare_admitted
  ) WHERE rn = 1
),
new_flares AS (
  SELECT json_extract_string(el, '$.flrID') AS flr_id,
         {_time("json_extract_string(el, '$.beginTime')")} AS begin_time,
         {_time("json_extract_string(el, '$.endTime')")} AS end_time,
         {_time("json_extract_string(el, '$.peakTime')")} AS peak_time,
         {_letter("json_extract_string(el, '$.classType')")} AS class_letter,
         json_extract_string(el, '$.classType') AS class_type,
         {_score("json_extract_string(el, '$.classType')")} AS class_type_encoded,
         json_extract_string(el, '$.sourceLocation') AS source_location,
         json_extract_string(el, '$.link') AS link,
         CASE WHEN json_type(el, '$.activeRegionNum') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(el, '$.activeRegionNum') AS INTEGER) END AS active_region_num,
         {_duration(_time("json_extract_string(el, '$.beginTime')"), _time("json_extract_string(el, '$.endTime')"))} AS duration,
         poll_id, fetched_at
  FROM admitted_winner
)"""

FEED_TO_FLARE_TABLE_SQL = f"""WITH {_ELEMENTS}, {_ADMITTED_FLARE_ROWS}
SELECT {_FLARE_COLS} FROM new_flares
UNION ALL
{FLARE_CURRENT_VIEW_SQL}"""

FEED_TO_NOTIFICATION_TABLE_SQL = f"""WITH {_ELEMENTS}
SELECT json_extract_string(el, '$.messageID') AS message_id,
       json_extract_string(el, '$.messageURL') AS message_url,
       {_time("json_extract_string(el, '$.messageIssueTime')")} AS message_issue_time,
       {_summary("json_extract_string(el, '$.messageBody')")} AS message_body
FROM note_admitted
UNION ALL
{NOTIFICATION_CURRENT_VIEW_SQL}"""

INGEST_LATENCY_SQL = f"""WITH {_ELEMENTS}, {_ADMITTED_FLARE_ROWS}
SELECT flr_id, poll_id, fetched_at, begin_time,
       CAST(floor((epoch_us(fetched_at) - epoch_us(begin_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM new_flares"""

POLL_OUTCOMES_SQL = f"""WITH {_ELEMENTS},
flare_counts AS (SELECT poll_id, count(*) AS n FROM flare_admitted GROUP BY poll_id)
SELECT p.poll_id, p.feed,
       CASE WHEN p.feed = 'flare' AND v.poll_id IS NOT NULL THEN 'sent'
            WHEN p.feed = 'notification' AND k.poll_id IS NOT NULL AND a.poll_id IS NOT NULL THEN 'sent'
            WHEN p.feed = 'notification' AND k.poll_id IS NOT NULL THEN 'already_noted'
            ELSE 'failed' END AS outcome,
       CAST(CASE WHEN p.feed = 'flare' AND v.poll_id IS NOT NULL THEN coalesce(c.n, 0)
            WHEN p.feed = 'notification' AND a.poll_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS admitted
FROM feed_polls p
LEFT JOIN valid_polls v ON p.poll_id = v.poll_id
LEFT JOIN flare_counts c ON p.poll_id = c.poll_id
LEFT JOIN note_pick k ON p.poll_id = k.poll_id
LEFT JOIN note_admitted a ON p.poll_id = a.poll_id"""

INGEST_RERUN_NOOP_SQL = "SELECT CAST(NULL AS BIGINT) AS poll_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS flr_id WHERE false"

POLL_OVERLAP_SQL = f"""WITH {_ELEMENTS}
SELECT v.poll_id,
       CAST(json_array_length(v.body) AS INTEGER) AS elements,
       CAST(count(e.pos) FILTER (WHERE e.id IS NULL) AS INTEGER) AS null_ids,
       CAST(count(e.pos) FILTER (WHERE e.id IS NOT NULL AND f.first_poll < e.poll_id) AS INTEGER) AS seen_before,
       CAST(count(DISTINCT e.id) FILTER (WHERE f.first_poll = e.poll_id) AS INTEGER) AS new_ids
FROM valid_polls v
LEFT JOIN flare_el e ON e.poll_id = v.poll_id
LEFT JOIN flare_first f ON f.id = e.id
WHERE v.feed = 'flare'
GROUP BY v.poll_id, v.body"""

FEED_TOPIC_RECONCILIATION_SQL = f"""WITH {_ELEMENTS}, {_FLARE_MSGS},
feed_ids AS (SELECT DISTINCT id FROM flare_el WHERE id IS NOT NULL),
topic_ids AS (SELECT DISTINCT flrID AS id FROM flare_parsed WHERE flrID IS NOT NULL)
SELECT id AS flr_id, 'feed_only' AS side FROM feed_ids WHERE id NOT IN (SELECT id FROM topic_ids)
UNION ALL
SELECT id AS flr_id, 'topic_only' AS side FROM topic_ids WHERE id NOT IN (SELECT id FROM feed_ids)"""

FEED_POLL_HEALTH_SQL = f"""WITH v AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok FROM feed_polls
),
n AS (SELECT *, CASE WHEN ok THEN json_array_length(body) END AS n_el FROM v)
SELECT feed, {_utc_day('fetched_at')} AS day,
       count(*) AS polls,
       count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE n_el = 0) AS empty,
       CAST(coalesce(sum(n_el), 0) AS BIGINT) AS elements,
       CAST(max(length(body)) AS INTEGER) AS max_body_chars
FROM n GROUP BY ALL"""

NOTIFICATION_TYPE_COUNTS_SQL = f"""WITH {_ELEMENTS}
SELECT mtype AS message_type, count(*) AS elements, count(DISTINCT id) AS ids FROM note_el GROUP BY mtype"""

# --- reports --------------------------------------------------------------------

FLARES_PER_CLASS_MONTH_SQL = f"""WITH {_MERGED_FLARES}
SELECT CAST(date_trunc('month', {_utc_day('begin_time')}) AS DATE) AS month, class_letter,
       count(*) AS flares, avg(duration) AS avg_duration, CAST(max(class_type_encoded) AS DOUBLE) AS max_score
FROM merged_flares WHERE begin_time IS NOT NULL GROUP BY ALL"""

STRONGEST_FLARES_TOP10_SQL = f"""WITH {_MERGED_FLARES}
SELECT CAST(row_number() OVER (ORDER BY class_type_encoded DESC, flr_id) AS INTEGER) AS rank,
       flr_id, class_type, class_type_encoded, begin_time, active_region_num
FROM merged_flares WHERE class_type_encoded IS NOT NULL
ORDER BY class_type_encoded DESC, flr_id LIMIT 10"""

ACTIVE_REGION_ACTIVITY_SQL = f"""WITH {_MERGED_FLARES}
SELECT active_region_num, count(*) AS flares,
       count(*) FILTER (WHERE class_letter IN ('M', 'X')) AS strong_flares,
       CAST(max(class_type_encoded) AS DOUBLE) AS max_score,
       min(begin_time) AS first_begin, max(begin_time) AS last_begin
FROM merged_flares WHERE active_region_num IS NOT NULL GROUP BY active_region_num"""

DAILY_FLARE_SUMMARY_SQL = f"""WITH {_MERGED_FLARES}
SELECT {_utc_day('begin_time')} AS day, count(*) AS flares,
       CAST(sum(duration) AS BIGINT) AS total_duration, CAST(max(class_type_encoded) AS DOUBLE) AS max_score
FROM merged_flares WHERE begin_time IS NOT NULL GROUP BY ALL"""

DURATION_STATS_BY_CLASS_SQL = f"""WITH {_MERGED_FLARES}
SELECT class_letter, count(*) AS flares, min(duration) AS min_duration, max(duration) AS max_duration,
       avg(duration) AS avg_duration
FROM merged_flares WHERE duration IS NOT NULL GROUP BY class_letter"""

RISE_TIME_BY_CLASS_SQL = f"""WITH {_MERGED_FLARES}
SELECT class_letter, count(*) AS flares,
       avg((epoch_us(peak_time) - epoch_us(begin_time)) / 60000000.0) AS avg_rise_minutes
FROM merged_flares WHERE begin_time IS NOT NULL AND peak_time IS NOT NULL GROUP BY class_letter"""

ROTATION_ROLLING_COUNTS_SQL = f"""WITH {_MERGED_FLARES},
daily AS (SELECT {_utc_day('begin_time')} AS day, count(*) AS n FROM merged_flares WHERE begin_time IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT d.day, coalesce(n, 0) AS flares FROM days d LEFT JOIN daily USING (day))
SELECT day, CAST(flares AS BIGINT) AS flares,
       CAST(sum(flares) OVER (ORDER BY day RANGE BETWEEN INTERVAL 26 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS flares_27d
FROM filled"""

NOTIFICATIONS_PER_DAY_SQL = f"""WITH {_MERGED_NOTES}
SELECT {_utc_day('message_issue_time')} AS day, count(*) AS messages, avg(length(message_body)) AS avg_summary_chars
FROM merged_notes WHERE message_issue_time IS NOT NULL GROUP BY ALL"""

OPEN_FLARES_SQL = f"""WITH {_FLARE_ROWS}
SELECT flr_id, begin_time, class_type FROM flare_current WHERE end_time IS NULL"""

INVALID_CLASS_FLARES_SQL = f"""WITH {_FLARE_ROWS}
SELECT flr_id, class_type, class_letter FROM flare_current WHERE class_type_encoded IS NULL"""

NEGATIVE_DURATION_FLARES_SQL = f"""WITH {_FLARE_ROWS}
SELECT flr_id, begin_time, end_time, duration FROM flare_current WHERE duration < 0"""

SUMMARY_MARKER_CASES_SQL = f"""WITH {_NOTE_MSGS}
SELECT CASE WHEN body IS NULL THEN 'null_body'
            WHEN instr(body, '## Summary:') > 0 AND instr(body, '## Notes:') > 0
                 AND instr(body, '## Summary:') < instr(body, '## Notes:') THEN 'both'
            WHEN instr(body, '## Summary:') > 0 AND instr(body, '## Notes:') > 0 THEN 'inverted'
            WHEN instr(body, '## Summary:') > 0 THEN 'summary_only'
            WHEN instr(body, '## Notes:') > 0 THEN 'notes_only'
            ELSE 'neither' END AS marker_case,
       count(*) AS messages, count(*) FILTER (WHERE message_body = '') AS empty_summaries
FROM note_rows GROUP BY 1"""

FLARE_DERIVATION_AUDIT_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM flare_store),
checks AS (
  SELECT flr_id, source_offset,
         {_duration('begin_time', 'end_time')} IS NOT DISTINCT FROM duration AS d_ok,
         {_letter('class_type')} IS NOT DISTINCT FROM class_letter AS l_ok,
         {_score('class_type')} IS NOT DISTINCT FROM class_type_encoded AS s_ok
  FROM rows
)
SELECT flr_id, source_offset, 'duration' AS column_name FROM checks WHERE NOT d_ok
UNION ALL SELECT flr_id, source_offset, 'class_letter' FROM checks WHERE NOT l_ok
UNION ALL SELECT flr_id, source_offset, 'class_type_encoded' FROM checks WHERE NOT s_ok"""

FLARE_CLASS_COUNTS_SQL = f"""WITH {_FLARE_ROWS}
SELECT class_letter, count(*) AS messages, count(DISTINCT flr_id) AS flares,
       CAST(max(class_type_encoded) AS DOUBLE) AS max_score
FROM flare_rows GROUP BY class_letter"""

TOPIC_VOLUME_BY_HOUR_SQL = f"""WITH {_DECODED}
SELECT CAST(date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS TIMESTAMPTZ) AS window_start,
       key, count(*) AS messages
FROM decoded GROUP BY ALL"""

FLARE_FIRST_SEEN_SQL = f"""WITH {_FLARE_MSGS}
SELECT flrID AS flr_id, partition AS first_partition, "offset" AS first_offset, timestamp AS first_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY flrID ORDER BY "offset", partition) AS rn
  FROM flare_parsed WHERE flrID IS NOT NULL
) WHERE rn = 1"""

TOPIC_PARTITION_RANGES_SQL = """SELECT partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages GROUP BY partition"""

SCHEDULED_FEED_INGEST_SQL = f"""WITH {_ELEMENTS}
SELECT 'flare' AS feed, poll_id, pos, id FROM flare_admitted
UNION ALL
SELECT 'notification' AS feed, poll_id, pos, id FROM note_admitted"""

# --- single steps ------------------------------------------------------------------

ROUTE_FLARES_SQL = f"""WITH {_DECODED}
SELECT key, value, partition, "offset" FROM decoded WHERE key = 'data'"""

ROUTE_NOTIFICATIONS_SQL = f"""WITH {_DECODED}
SELECT key, value, partition, "offset" FROM decoded WHERE key = 'notifications'"""

NOTIFICATION_JSON_PARSE_SQL = f"""WITH {_DECODED},
m AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM decoded WHERE key = 'notifications'
)
SELECT partition, "offset",
       json_extract_string(j, '$.messageType') AS messageType,
       json_extract_string(j, '$.messageID') AS messageID,
       json_extract_string(j, '$.messageURL') AS messageURL,
       json_extract_string(j, '$.messageIssueTime') AS messageIssueTime,
       json_extract_string(j, '$.messageBody') AS messageBody
FROM m"""

FLARE_PROJECT_SQL = f"""WITH {_FLARE_ROWS}
SELECT partition, "offset", flr_id, begin_time, end_time, peak_time, class_type, source_location,
       active_region_num, link
FROM flare_rows"""

NOTIFICATION_PROJECT_SQL = f"""WITH {_NOTE_MSGS}
SELECT partition, "offset", message_id, message_url, message_issue_time, body AS message_body FROM note_rows"""

NON_NULL_KEY_FILTER_SQL = f"""WITH {_FLARE_MSGS}
SELECT partition, "offset", flrID AS flr_id FROM flare_parsed WHERE flrID IS NOT NULL"""

CONFORMED_FLARE_ROWS_SQL = f"""WITH {_FLARE_ROWS}
SELECT {_FLARE_COLS}, partition, "offset" FROM flare_rows"""

FEED_TIMES_SQL = f"""WITH {_FLARE_MSGS}
SELECT partition, "offset", beginTime AS begin_text, {_time('beginTime')} AS begin_time,
       peakTime AS peak_text, {_time('peakTime')} AS peak_time,
       endTime AS end_text, {_time('endTime')} AS end_time
FROM flare_parsed"""

FLARE_DURATIONS_SQL = f"""WITH {_FLARE_ROWS}
SELECT partition, "offset", flr_id, duration FROM flare_rows"""

FLARE_CLASSES_SQL = f"""WITH {_FLARE_ROWS}
SELECT partition, "offset", flr_id, class_type, class_letter, class_type_encoded FROM flare_rows"""

SUMMARIES_SQL = f"""WITH {_NOTE_MSGS}
SELECT partition, "offset", message_id, message_body FROM note_rows"""

POLL_STATUS_FILTER_SQL = "SELECT poll_id, feed, fetched_at, status, body FROM feed_polls WHERE status = 200"

NOTIFICATION_TYPE_FILTER_SQL = f"""WITH {_ELEMENTS}
SELECT poll_id, pos, mtype AS message_type, id AS message_id FROM note_el WHERE mtype = 'FLR'"""

ADMITTED_COUNT_SQL = f"""WITH {_ELEMENTS}
SELECT v.poll_id, CAST(count(a.pos) AS BIGINT) AS admitted
FROM valid_polls v LEFT JOIN flare_admitted a ON a.poll_id = v.poll_id
WHERE v.feed = 'flare' GROUP BY v.poll_id"""

STORED_KEY_SCAN_SQL = """SELECT DISTINCT 'solar_data' AS "table", flr_id AS id FROM flare_store
UNION ALL
SELECT DISTINCT 'notifications' AS "table", message_id AS id FROM alert_store"""

CREATED_TABLES_SQL = """SELECT 'solar_data' AS "table", count(*) AS rows FROM flare_store
UNION ALL SELECT 'notifications', count(*) FROM alert_store"""

SERVING_VIEWS_SQL = """SELECT 'solar_data' AS view, count(DISTINCT flr_id) AS rows FROM flare_store
UNION ALL SELECT 'notifications', count(DISTINCT message_id) FROM alert_store"""

CLASS_REVISION_DRIFT_SQL = f"""WITH {_FLARE_ROWS},
per AS (
  SELECT flr_id,
         arg_min_null(class_type, ("offset", partition)) AS first_class_type,
         arg_max_null(class_type, ("offset", partition)) AS current_class_type,
         arg_min_null(class_letter, ("offset", partition)) AS first_class_letter,
         arg_max_null(class_letter, ("offset", partition)) AS current_class_letter,
         count(*) AS messages
  FROM flare_rows GROUP BY flr_id
)
SELECT * FROM per WHERE first_class_letter IS DISTINCT FROM current_class_letter"""

REJECTED_MESSAGE_SHARE_BY_DAY_SQL = f"""WITH {_DECODED},
m AS (
  SELECT {_utc_day('timestamp')} AS day, key IN ('data', 'notifications') AS routed,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j, key
  FROM decoded
),
f AS (
  SELECT day, coalesce(routed, false) AS routed,
         CASE key WHEN 'data' THEN json_extract_string(j, '$.flrID')
                  WHEN 'notifications' THEN json_extract_string(j, '$.messageID') END AS id
  FROM m
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE NOT routed) AS unrouted,
       count(*) FILTER (WHERE routed AND id IS NULL) AS rejected,
       (count(*) FILTER (WHERE NOT routed) + count(*) FILTER (WHERE routed AND id IS NULL)) / count(*) AS bad_share
FROM f GROUP BY day"""

# --- order, versions and corrections --------------------------------------------

NOTIFICATION_LATEST_FLARE_SQL = f"""WITH {_MERGED_FLARES}, {_MERGED_NOTES.replace(_DECODED + ",", "", 1)},
begun AS (
  SELECT begin_time, min(flr_id) AS flr_id, arg_min(struct_pack(c := class_type), flr_id).c AS class_type
  FROM merged_flares WHERE begin_time IS NOT NULL GROUP BY begin_time
)
SELECT message_id, message_issue_time, flr_id, begin_time, class_type,
       CAST(floor((epoch_us(message_issue_time) - epoch_us(begin_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT * FROM merged_notes WHERE message_issue_time IS NOT NULL) n
ASOF LEFT JOIN begun b ON n.message_issue_time >= b.begin_time"""

FEED_OUTAGES_SQL = f"""WITH {_ELEMENTS},
told AS (
  SELECT p.*, v.poll_id IS NOT NULL AS ok,
         count(v.poll_id) OVER (PARTITION BY p.feed ORDER BY p.poll_id) AS run
  FROM feed_polls p LEFT JOIN valid_polls v ON p.poll_id = v.poll_id
)
SELECT feed, min(poll_id) FILTER (WHERE NOT ok) AS first_poll_id, max(poll_id) FILTER (WHERE NOT ok) AS last_poll_id,
       count(*) FILTER (WHERE NOT ok) AS failed_polls, max(fetched_at) FILTER (WHERE ok) AS last_ok_at,
       (SELECT arg_min(fetched_at, poll_id) FROM told n WHERE n.feed = t.feed AND n.ok AND n.run = t.run + 1) AS next_ok_at
FROM told t GROUP BY feed, run HAVING count(*) FILTER (WHERE NOT ok) > 0"""

_COMPARED = [c for c in _FLARE_COLS.split(", ") if c != "flr_id"]

FLARE_REVISION_TIMELINE_SQL = f"""WITH kept AS (SELECT DISTINCT ON (flr_id, source_offset) * FROM flare_store)
SELECT {_FLARE_COLS}, source_offset, written_at, CAST(row_number() OVER w AS INTEGER) AS version,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) END AS changed
FROM kept WINDOW w AS (PARTITION BY flr_id ORDER BY source_offset)"""

FLARING_PERIODS_SQL = f"""WITH {_MERGED_FLARES},
timed AS (SELECT * FROM merged_flares WHERE end_time >= begin_time),
opened AS (
  SELECT *, coalesce(begin_time > max(end_time) OVER (ORDER BY begin_time, end_time, flr_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM timed
),
dealt AS (SELECT *, count(*) FILTER (WHERE opens) OVER (ORDER BY begin_time, end_time, flr_id ROWS UNBOUNDED PRECEDING) AS period FROM opened),
busy AS (
  SELECT a.period, a.flr_id, count(*) AS n FROM dealt a JOIN dealt b ON a.period = b.period AND b.begin_time <= a.begin_time AND b.end_time >= a.begin_time
  GROUP BY ALL
),
spans AS (
  SELECT period, min(begin_time) AS period_start, max(end_time) AS period_end, count(*) AS flares,
         first(flr_id ORDER BY class_type_encoded DESC NULLS LAST, flr_id) AS strongest_flr_id
  FROM dealt GROUP BY period
)
SELECT period_start, period_end, flares, (SELECT max(n) FROM busy b WHERE b.period = s.period) AS max_at_once, strongest_flr_id,
       CAST(floor((epoch_us(period_start) - epoch_us(lag(period_end) OVER (ORDER BY period))) / 1000000.0) AS BIGINT) AS quiet_seconds
FROM spans s"""

# Every element with an id as a table row, not only the admitted ones.
_REPORTED = _ADMITTED_FLARE_ROWS.replace("FROM flare_admitted", "FROM flare_el WHERE id IS NOT NULL").replace("PARTITION BY id", "PARTITION BY id, poll_id")

FLARE_HISTORY_SQL = f"""WITH {_ELEMENTS}, {_REPORTED},
compared AS (
  SELECT *, coalesce(({", ".join(_COMPARED)}) IS NOT DISTINCT FROM lag(({", ".join(_COMPARED)})) OVER w, false) AND row_number() OVER w > 1 AS same
  FROM new_flares WINDOW w AS (PARTITION BY flr_id ORDER BY poll_id)
),
dealt AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY flr_id ORDER BY poll_id) AS run FROM compared),
spans AS (
  SELECT flr_id, run, {", ".join(f"first({c} ORDER BY poll_id) AS {c}" for c in _COMPARED)}, min(poll_id) AS first_poll_id,
         count(*) AS polls, arg_min(fetched_at, poll_id) AS valid_from
  FROM dealt GROUP BY flr_id, run
)
SELECT {_FLARE_COLS}, first_poll_id, polls, valid_from, lead(valid_from) OVER (PARTITION BY flr_id ORDER BY run) AS valid_to FROM spans"""

FLARE_TABLE_CORRECTION_SQL = f"""WITH {_ELEMENTS}, {_REPORTED},
stored AS (SELECT * FROM flare_store QUALIFY row_number() OVER (PARTITION BY flr_id ORDER BY source_offset DESC) = 1),
both_sides AS (
  SELECT {_FLARE_COLS}, written_at AS seen, 1 AS stored FROM stored
  UNION ALL
  SELECT {_FLARE_COLS}, fetched_at, 0 FROM new_flares QUALIFY row_number() OVER (PARTITION BY flr_id ORDER BY poll_id DESC) = 1
)
SELECT {_FLARE_COLS} FROM both_sides QUALIFY row_number() OVER (PARTITION BY flr_id ORDER BY seen DESC, stored DESC) = 1"""

MISSED_NOTIFICATIONS_SQL = f"""WITH {_ELEMENTS}, {_MERGED_NOTES},
missed AS (
  SELECT id, arg_min(el, (poll_id, pos)) AS el, min(poll_id) AS first_poll_id, count(DISTINCT poll_id) AS polls_seen
  FROM note_el WHERE mtype = 'FLR' AND id IS NOT NULL
    AND id NOT IN (SELECT id FROM note_admitted) AND id NOT IN (SELECT message_id FROM merged_notes)
  GROUP BY id
)
SELECT id AS message_id, json_extract_string(el, '$.messageURL') AS message_url,
       {_time("json_extract_string(el, '$.messageIssueTime')")} AS message_issue_time,
       {_summary("json_extract_string(el, '$.messageBody')")} AS message_body, first_poll_id, polls_seen
FROM missed"""

FEED_SCHEMA_DRIFT_SQL = f"""WITH {_ELEMENTS},
sent AS (
  SELECT feed, poll_id, el, unnest(list_distinct(json_keys(el))) AS field FROM elements WHERE json_type(el) = 'OBJECT'
),
typed AS (SELECT *, json_type(el, '$."' || field || '"') AS t FROM sent)
SELECT feed, field,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(t) ELSE 'number' END AS json_type,
       count(*) AS elements, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id,
       CASE feed WHEN 'flare' THEN field IN ('flrID', 'instruments', 'beginTime', 'peakTime', 'endTime', 'classType', 'sourceLocation', 'activeRegionNum', 'linkedEvents', 'link')
                 ELSE field IN ('messageType', 'messageID', 'messageURL', 'messageIssueTime', 'messageBody') END AS declared
FROM typed GROUP BY ALL"""

_BOTH_MERGED = _MERGED_FLARES + ", " + _MERGED_NOTES.replace(_DECODED + ",", "", 1)

LIVE_TABLE_COMPACTION_SQL = f"""WITH {_BOTH_MERGED}
SELECT 'solar_data' AS target, flr_id AS id, o AS source_offset, begin_time AS event_time, class_type AS detail, 1 AS stored_rows FROM merged_flares
UNION ALL
SELECT 'notifications', message_id, o, message_issue_time, message_body, 1 FROM merged_notes"""

# Admission against the merged tables instead of the stored ones.
_ELEMENTS_AFTER_MERGE = _ELEMENTS.replace("FROM flare_store", "FROM merged_flares").replace("FROM alert_store", "FROM merged_notes")

OUTAGE_CATCH_UP_SQL = f"""WITH {_BOTH_MERGED}, {_ELEMENTS_AFTER_MERGE}, {_ADMITTED_FLARE_ROWS}
SELECT 'solar_data' AS target, flr_id AS id, if(t = 1, 'topic', 'store') AS origin, begin_time AS event_time, class_type AS detail FROM merged_flares
UNION ALL
SELECT 'solar_data', flr_id, 'feed', begin_time, class_type FROM new_flares
UNION ALL
SELECT 'notifications', message_id, if(t = 1, 'topic', 'store'), message_issue_time, message_body FROM merged_notes
UNION ALL
SELECT 'notifications', id, 'feed', {_time("json_extract_string(el, '$.messageIssueTime')")}, {_summary("json_extract_string(el, '$.messageBody')")} FROM note_admitted"""
