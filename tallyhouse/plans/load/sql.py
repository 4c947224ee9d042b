"""DuckDB SQL equivalents of the load jobs, run against views named after the source tables."""


def _parse_timestamp(field: str) -> str:
    text_expr = f"(line ->> '$.{field}')"
    matches_format = f"strftime(try_cast({text_expr} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {text_expr}"
    return f"CASE WHEN {matches_format} THEN try_cast({text_expr} AS TIMESTAMP) END"


def _truncate(text_expr: str, width: int = 40) -> str:
    return f"rtrim(left({text_expr}, {width}), ' ')"


# Matches one valid hex-encoded UTF-8 sequence, falling back to a single byte.
_HEX_CHARACTER = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)[89AB]."
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)[89AB].[89AB].|.."
)

_LINES_CTE = f"""
decoded AS MATERIALIZED (
    SELECT *, coalesce(try(decode(raw_line)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(raw_line), '{_HEX_CHARACTER}'), lambda c: if(length(c) = 2 AND c >= '80', '5E', c)
    ), '')))) AS text
    FROM landed_ticket_lines
),
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS line FROM decoded
),
lines AS (
    SELECT line_id, event_date, raw_line, line,
           CASE WHEN json_type(line, '$.id') LIKE '%BIGINT' THEN try_cast(line ->> '$.id' AS BIGINT) END AS id,
           {_parse_timestamp("created_at")} AS created_at, {_parse_timestamp("updated_at")} AS updated_at, line ->> '$.status' AS status,
           CASE WHEN line IS NULL THEN 'bad_json' WHEN id IS NULL THEN 'bad_id'
                WHEN created_at IS NULL AND (line ->> '$.created_at') IS NOT NULL THEN 'bad_timestamp'
                WHEN updated_at IS NULL AND (line ->> '$.updated_at') IS NOT NULL THEN 'bad_timestamp' END AS reason
    FROM parsed
),
loadable AS (FROM lines WHERE reason IS NULL)"""

_DAYS_CTE = f"""{_LINES_CTE},
outcomes AS (SELECT event_date, count(reason) = 0 AS committed, max(id) AS highest FROM lines GROUP BY event_date),
days AS (
    SELECT *, greatest(0, (
        SELECT max(highest) FROM outcomes earlier WHERE committed AND earlier.event_date < today.event_date
    )) AS mark
    FROM outcomes today
),
checked AS (FROM lines JOIN days USING (event_date))"""

_WHOLE_SECONDS = "date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at"

STAGING_COPY = f"""
WITH {_LINES_CTE}
SELECT line_id, event_date, id, created_at, updated_at, {_truncate("status")} AS status,
       {_truncate("line ->> '$.subject'")} AS subject, {_truncate("line ->> '$.body'", 256)} AS body,
       {_truncate("line ->> '$.details.device.os'")} AS device_os, {_truncate("line ->> '$.details.tags[0]'")} AS first_tag
FROM loadable
"""

REJECTED_LINES = f"""
WITH {_LINES_CTE}
SELECT line_id, event_date, reason, octet_length(raw_line) AS line_bytes FROM lines WHERE reason IS NOT NULL
"""

MERGED_BACKLOG = f"""
WITH {_DAYS_CTE}
SELECT line_id, event_date, id, created_at, updated_at, {_truncate("status")} AS status,
       {_truncate("line ->> '$.subject'")} AS subject
FROM checked
WHERE committed AND id > mark
"""

DAY_LOG = f"""
WITH {_DAYS_CTE}
SELECT event_date, count(*) AS line_count, count(reason) AS bad_lines, committed, mark AS mark_before,
       count(*) FILTER (committed AND id > mark) AS appended, count(*) FILTER (committed AND id <= mark) AS skipped,
       greatest(mark, max(id) FILTER (committed)) AS mark_after
FROM checked
GROUP BY event_date, committed, mark
"""

SKIPPED_ROWS = f"""
WITH {_DAYS_CTE}
SELECT line_id, event_date, id, mark,
       if(EXISTS (
           FROM checked earlier
           WHERE earlier.id = today.id AND earlier.event_date < today.event_date AND committed AND id > mark
       ), 'already_loaded', 'late') AS reason
FROM checked today
WHERE committed AND id <= mark
"""

LOST_ROWS = f"""
WITH {_DAYS_CTE}
SELECT id, line_id, event_date, created_at, updated_at, status, if(committed, 'late', 'rolled_back') AS cause
FROM checked
WHERE reason IS NULL AND id NOT IN (SELECT id FROM checked WHERE committed AND id > mark)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""

LATEST_LANDED_TICKETS = f"""
WITH {_LINES_CTE}
FROM loadable QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""

UPSERTED_TICKETS = f"""
WITH pairs AS (
    SELECT id, old.updated_at AS old_time, date_trunc('second', new.updated_at) AS new_time,
           old.status AS old_status, new.status AS new_status,
           CASE WHEN old.id IS NULL THEN 'inserted'
                WHEN new_time > coalesce(old_time, '-infinity') THEN 'updated' ELSE 'kept' END AS outcome
    FROM ({LATEST_LANDED_TICKETS}) old FULL JOIN support_tickets new USING (id)
)
SELECT id, if(outcome = 'kept', old_time, new_time) AS updated_at,
       if(outcome = 'kept', old_status, new_status) AS status, outcome
FROM pairs
"""

SOURCE_RECONCILIATION = f"""
WITH {_LINES_CTE},
landed AS (SELECT id, count(*) AS copies, max(updated_at) AS landed_updated_at FROM loadable GROUP BY id),
live AS (SELECT id, date_trunc('second', updated_at) AS source_updated_at FROM support_tickets)
SELECT id,
       CASE WHEN landed.id IS NULL THEN if(id > (SELECT coalesce(max(id), 0) FROM loadable), 'pending', 'missing')
            WHEN live.id IS NULL THEN 'deleted'
            WHEN source_updated_at IS DISTINCT FROM landed_updated_at THEN 'stale' END AS finding,
       coalesce(copies, 0) AS copies, source_updated_at, landed_updated_at
FROM live FULL JOIN landed USING (id)
WHERE finding IS NOT NULL
"""

FIELD_DRIFT = f"""
WITH {_LINES_CTE}
SELECT field, count(*) AS line_count, count(*) FILTER (json_type(line -> field) = 'NULL') AS null_count,
       min(event_date) AS first_date, max(event_date) AS last_date,
       CASE WHEN max(event_date) < (SELECT max(event_date) FROM loadable) THEN 'dropped'
            WHEN min(event_date) > (SELECT min(event_date) FROM loadable) THEN 'added' ELSE 'stable' END AS drift
FROM (SELECT event_date, line, unnest(list_distinct(json_keys(line))) AS field FROM loadable)
GROUP BY field
"""

INCREMENTAL_EXTRACT = f"""
WITH {_LINES_CTE}
SELECT id, DATE '2025-01-01' AS event_date, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at, * EXCLUDE (id, created_at, updated_at)
FROM support_tickets
WHERE id > (SELECT coalesce(max(id), 0) FROM loadable)
"""

THREE_RUNS = f"""
WITH sources AS (
    SELECT 'support_tickets' AS table_name, id, created_at, updated_at FROM support_tickets
    UNION ALL
    SELECT 'members', member_id, created_at, updated_at FROM members
),
marks AS (
    SELECT table_name, greatest(0, max(id) FILTER (created_at < '2024-12-01')) AS after_first,
           greatest(0, max(id) FILTER (created_at < '2024-12-16')) AS after_second
    FROM sources
    GROUP BY table_name
),
loaded AS (
    SELECT *, CASE WHEN id > 0 AND created_at < '2024-12-01' THEN DATE '2024-12-01'
                   WHEN id > after_first AND created_at < '2024-12-16' THEN DATE '2024-12-16'
                   WHEN id > after_second THEN DATE '2025-01-01' END AS event_date
    FROM sources JOIN marks USING (table_name)
)
SELECT table_name, id, event_date, {_WHOLE_SECONDS} FROM loaded WHERE event_date IS NOT NULL
"""

RESTARTED_RUN = f"""
WITH loaded AS (
    SELECT *, CASE WHEN id > 0 AND created_at < '2024-12-16' THEN 1
                   WHEN id > greatest(0, max(id) FILTER (created_at < '2024-12-16') OVER ()) THEN 2 END AS run_no
    FROM support_tickets
)
SELECT id, run_no, {_WHOLE_SECONDS}, member_id, refund_amount FROM loaded WHERE run_no IS NOT NULL
"""

REPAIRED_TABLE = f"""
WITH {_DAYS_CTE},
daily AS (SELECT *, 'daily' AS origin FROM checked WHERE committed AND id > mark),
added AS (
    SELECT *, if(committed, 'late', 'rolled_back') FROM checked
    WHERE reason IS NULL AND id NOT IN (SELECT id FROM daily)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
)
SELECT line_id, event_date, id, created_at, updated_at, {_truncate("status")} AS status,
       {_truncate("line ->> '$.subject'")} AS subject, origin
FROM (FROM daily UNION ALL FROM added)
"""

VERSION_HISTORY = f"""
WITH {_LINES_CTE},
states AS (
    SELECT id, line_id, updated_at, status, event_date AS valid_from,
           if(json_type(line, '$.priority') LIKE '%BIGINT', try_cast(line ->> '$.priority' AS INT), NULL) AS priority
    FROM loadable
    QUALIFY row_number() OVER (PARTITION BY id, event_date ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
),
openings AS (
    FROM states WINDOW by_date AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY row_number() OVER by_date = 1 OR updated_at IS DISTINCT FROM lag(updated_at) OVER by_date
        OR status IS DISTINCT FROM lag(status) OVER by_date OR priority IS DISTINCT FROM lag(priority) OVER by_date
)
SELECT id, row_number() OVER by_date AS version_no, line_id, updated_at, status, priority, valid_from,
       lead(valid_from) OVER by_date AS valid_to
FROM openings WINDOW by_date AS (PARTITION BY id ORDER BY valid_from)
"""
