"""DuckDB SQL stating what the contact-log jobs return, used as test oracles.

Each constant runs over views named after the stored tables. The client id is
the row position of the log, which DuckDB keeps in scan order for a single
file.
"""

from __future__ import annotations

_SLOTS = range(1, 16)
_LOG_COLUMNS = ["x1", "x2", "x3", "m"] + [f"ts{j}" for j in _SLOTS] + [f"to{j}" for j in _SLOTS]
_LOG_TYPES = {"x1": "double", "x2": "double", "x3": "int", "m": "int"}


def _minute(c: str) -> str:
    a = f"trim(substring({c}, 1, 2))"
    b = f"trim(substring({c}, 4, 2))"
    return (
        f"CASE WHEN regexp_full_match({a}, '[+-]?[0-9]+') AND regexp_full_match({b}, '[+-]?[0-9]+') "
        f"THEN CAST({a} AS INTEGER) * 60 + CAST({b} AS INTEGER) END"
    )


def _hour(c: str) -> str:
    a = f"trim(substring({c}, 1, 2))"
    b = f"trim(substring({c}, 4, 2))"
    return (
        f"CASE WHEN regexp_full_match({a}, '[+-]?[0-9]+') AND regexp_full_match({b}, '[+-]?[0-9]+') "
        f"THEN CAST({a} AS INTEGER) END"
    )


_SLOT_LIST = ", ".join(f"{{'slot': {j}, 'sent': ts{j}, 'opened': to{j}}}" for j in _SLOTS)

# Log rows with ids, one row per slot with parsed clocks, complete messages with
# derived fields, kept messages (non-negative open hour) and the client label.
MESSAGES_CTE = f"""
WITH log AS (
  SELECT row_number() OVER () AS client_id, * FROM contact_log
), slots AS (
  SELECT client_id, x1, x2, x3, m, unnest([{_SLOT_LIST}]) AS s FROM log
), parsed AS (
  SELECT client_id, x1, x2, x3, m AS n_messages, s.slot AS slot, s.sent AS sent, s.opened AS opened,
         {_minute('s.sent')} AS sent_min,
         {_minute('s.opened')} AS open_min,
         {_hour('s.opened')} AS open_hour
  FROM slots
), fields AS (
  SELECT *,
         CASE WHEN open_min - sent_min < 0 THEN open_min - sent_min + 1440 ELSE open_min - sent_min END AS delay_min,
         CASE WHEN open_hour >= 7 AND open_hour < 13 THEN 1 WHEN open_hour >= 13 AND open_hour < 24 THEN 2 ELSE 0 END
           AS open_block
  FROM parsed
  WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND sent IS NOT NULL AND opened IS NOT NULL
    AND sent_min IS NOT NULL AND open_min IS NOT NULL
), kept AS (
  SELECT * FROM fields WHERE open_hour >= 0
), labels AS (
  SELECT client_id, count(*) AS n_rows, count(*) FILTER (WHERE delay_min < 60) AS n_fast,
         CASE WHEN count(*) >= 4 AND 2 * count(*) FILTER (WHERE delay_min < 60) >= count(*)
               AND count(DISTINCT open_block) FILTER (WHERE delay_min < 60) >= 2 THEN 1 ELSE 0 END AS is_fast
  FROM kept GROUP BY client_id
), features AS (
  SELECT CAST(client_id AS BIGINT) AS client_id, x1, x2, x3, CAST(open_min AS INTEGER) AS open_min,
         CAST(open_hour AS INTEGER) AS open_hour, CAST(delay_min AS INTEGER) AS delay_min,
         CAST(open_block AS INTEGER) AS open_block, CAST(is_fast AS INTEGER) AS is_fast, n_messages,
         CAST(slot AS INTEGER) AS slot, sent_min
  FROM kept JOIN labels USING (client_id)
)
"""

READ_CONTACT_LOG_SQL = "SELECT * FROM contact_log"

ASSIGN_CLIENT_IDS_SQL = "SELECT CAST(row_number() OVER () AS BIGINT) AS client_id, * FROM contact_log"

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_LOG_TYPES.get(c, 'string')}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS total_rows FROM contact_log"
    for c in _LOG_COLUMNS
)

NULL_COLUMNS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM contact_log"
        for c in _LOG_COLUMNS
    )
    + "\n) WHERE nulls > 0"
)

CLOCK_MINUTES_SQL = f"""
WITH texts AS (
  SELECT DISTINCT unnest([{", ".join(f"ts{j}" for j in _SLOTS)}, {", ".join(f"to{j}" for j in _SLOTS)}]) AS clock
  FROM contact_log
)
SELECT clock, {_hour('clock')} AS hour, {_minute('clock')} AS minute FROM texts WHERE clock IS NOT NULL
"""

MESSAGE_CLOCK_FIELDS_SQL = (
    MESSAGES_CTE
    + """
SELECT CAST(client_id AS BIGINT) AS client_id, CAST(slot AS INTEGER) AS slot, CAST(sent_min AS INTEGER) AS sent_min,
       CAST(open_min AS INTEGER) AS open_min, CAST(open_hour AS INTEGER) AS open_hour,
       CAST(delay_min AS INTEGER) AS delay_min, CAST(open_block AS INTEGER) AS open_block
FROM fields
"""
)

DROP_INVALID_OPENS_SQL = (
    MESSAGES_CTE
    + """
, outcomes AS (SELECT * FROM (VALUES (true), (false)) AS t(kept))
SELECT o.kept, count(f.client_id) AS rows, count(DISTINCT f.client_id) AS clients
FROM outcomes o LEFT JOIN fields f ON (f.open_hour >= 0) = o.kept
GROUP BY o.kept
"""
)

CLOCK_RANGE_VIOLATIONS_SQL = f"""
WITH pairs AS (
  SELECT unnest([{_SLOT_LIST}]) AS s FROM contact_log
), minutes AS (
  SELECT {_minute('s.sent')} AS sm, {_minute('s.opened')} AS om
  FROM pairs WHERE s.sent IS NOT NULL AND s.opened IS NOT NULL
)
SELECT 'sent' AS clock, count(*) FILTER (WHERE sm < 0) AS below, count(*) FILTER (WHERE sm >= 1440) AS above,
       count(*) FILTER (WHERE sm IS NULL) AS unreadable FROM minutes
UNION ALL
SELECT 'opened', count(*) FILTER (WHERE om < 0), count(*) FILTER (WHERE om >= 1440),
       count(*) FILTER (WHERE om IS NULL) FROM minutes
"""

SAME_DAY_DELAYS_SQL = (
    MESSAGES_CTE
    + """
SELECT client_id, slot, open_block, open_min - sent_min AS same_day_delay
FROM features WHERE open_min - sent_min >= 0
"""
)

FEATURE_TABLE_SQL = (
    MESSAGES_CTE
    + """
SELECT client_id, x1, x2, x3, open_min, open_hour, delay_min, open_block, is_fast, n_messages, slot FROM features
"""
)

SEGMENT_FAST_SUMMARY_SQL = (
    MESSAGES_CTE
    + """
SELECT x3, is_fast, count(DISTINCT client_id) AS clients, count(*) AS messages,
       CAST(sum(delay_min) AS BIGINT) AS total_delay
FROM features GROUP BY x3, is_fast
"""
)

FAST_RESPONDERS_SQL = (
    MESSAGES_CTE
    + """
SELECT CAST(client_id AS BIGINT) AS client_id, n_rows, n_fast FROM labels WHERE is_fast = 1
"""
)

EXPLODE_MESSAGES_SQL = (
    MESSAGES_CTE
    + """
SELECT CAST(client_id AS BIGINT) AS client_id, CAST(slot AS INTEGER) AS slot, x1, x2, x3, n_messages, sent, opened
FROM parsed
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND sent IS NOT NULL AND opened IS NOT NULL
"""
)

CLIENT_FEATURE_TABLE_SQL = """
SELECT CAST(row_number() OVER () AS BIGINT) AS client_id, x1 AS client_x1, x2 AS client_x2, x3 AS client_x3
FROM contact_log
"""

CLIENT_ACTIVITY_TABLE_SQL = (
    "SELECT CAST(row_number() OVER () AS BIGINT) AS client_id, m AS email_m, "
    + ", ".join(f"ts{j} AS email_ts{j}" for j in _SLOTS)
    + ", "
    + ", ".join(f"to{j} AS email_to{j}" for j in _SLOTS)
    + " FROM contact_log"
)

SELECT_SEND_COLUMNS_SQL = (
    "SELECT CAST(row_number() OVER () AS BIGINT) AS client_id, "
    + ", ".join(f"ts{j}" for j in _SLOTS)
    + " FROM contact_log"
)

MELT_CLOCK_COLUMNS_SQL = (
    "WITH log AS (SELECT CAST(row_number() OVER () AS BIGINT) AS client_id, * FROM contact_log)\n"
    "SELECT client_id, variable, value FROM log UNPIVOT INCLUDE NULLS (value FOR variable IN ("
    + ", ".join([f"ts{j}" for j in _SLOTS] + [f"to{j}" for j in _SLOTS])
    + "))"
)

PAIR_SEND_OPEN_SLOTS_SQL = (
    MESSAGES_CTE
    + """
SELECT CAST(client_id AS BIGINT) AS client_id, CAST(slot AS INTEGER) AS slot, sent, opened FROM parsed
"""
)

QUARANTINE_BAD_MESSAGES_SQL = (
    MESSAGES_CTE
    + """
SELECT CAST(client_id AS BIGINT) AS client_id, CAST(slot AS INTEGER) AS slot, sent, opened,
       CASE WHEN x1 IS NULL OR x2 IS NULL OR x3 IS NULL THEN 'missing_feature'
            WHEN sent IS NULL OR opened IS NULL THEN 'half_pair'
            WHEN sent_min IS NULL OR open_min IS NULL THEN 'bad_clock'
            ELSE 'negative_hour' END AS reason
FROM parsed
WHERE (sent IS NOT NULL OR opened IS NOT NULL)
  AND NOT (x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND sent IS NOT NULL AND opened IS NOT NULL
           AND sent_min IS NOT NULL AND open_min IS NOT NULL AND open_hour >= 0)
"""
)

PREVIEW_MESSAGES_SQL = (
    MESSAGES_CTE
    + """
SELECT client_id, x1, x2, x3, open_min, open_hour, delay_min, open_block, is_fast, n_messages, slot
FROM features ORDER BY client_id, slot LIMIT 50
"""
)
