"""DuckDB reference queries for the session plans."""

from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import LATEST_LOG_TIME, PAIR_KEY, seconds_between

_NUMBERED_SESSIONS = f"""numbered AS (
    SELECT *, fan_id || '_' || model_name || '_conv_'
              || row_number() OVER (ORDER BY {PAIR_KEY}, session_start) AS conversation_id
    FROM sessions)"""

CONVERSATION_FEATURES = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    _NUMBERED_SESSIONS,
    f"""run_ups AS (
    SELECT {PAIR_KEY}, session_start, count(*) FILTER (datetime < first_purchase_time) AS earlier_rows
    FROM sessions_rows JOIN sessions USING ({PAIR_KEY}, session_start)
    WHERE num_purchases > 0 GROUP BY ALL)""",
    f"""SELECT conversation_id, {PAIR_KEY}, total_revenue, num_purchases, message_count,
       session_start AS conversation_start, session_end AS conversation_end,
       {seconds_between("session_start", "session_end")} / 3600 AS duration_hours,
       CASE WHEN message_count > 0 THEN num_purchases / message_count
            WHEN num_purchases > 0 THEN 'Infinity'::DOUBLE ELSE 0 END AS purchase_rate,
       floor({seconds_between("session_end", LATEST_LOG_TIME)} / 86400)::BIGINT AS days_since_last_message,
       session_end >= {LATEST_LOG_TIME} - INTERVAL 48 HOUR AS is_active, first_purchase_time,
       {seconds_between("session_start", "first_purchase_time")} / 3600 AS time_to_first_purchase_hours,
       earlier_rows AS messages_before_first_purchase
FROM numbered LEFT JOIN run_ups USING ({PAIR_KEY}, session_start)""",
)

SESSIONIZED_MESSAGES = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    _NUMBERED_SESSIONS,
    f"""SELECT msg_id, {PAIR_KEY}, datetime, gap AS gap_seconds,
       coalesce(gap > 14400, true) AS new_conversation_start, conversation_id
FROM sessions_rows JOIN numbered USING ({PAIR_KEY}, session_start)""",
)

PURCHASING_SESSION_MESSAGES = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    f"""SELECT msg_id, {PAIR_KEY}, datetime, fan_message, chatter_message, session_start,
       first_purchase_time, datetime < first_purchase_time AS before_purchase
FROM sessions_rows JOIN sessions USING ({PAIR_KEY}, session_start) WHERE num_purchases > 0""",
)

CROSS_MODEL_CONTAMINATION = sql.build_query(
    sql.clean_cte(
        log="(SELECT *, fan_id || '_' || model_name AS fan_model_id FROM chat_log)"
    ),
    sql.sessions_cte(),
    sql.sessions_cte("pooled", key="fan_model_id"),
    """apart AS (
    SELECT fan_model_id, count(DISTINCT model_name) AS pair_count, count(*) AS row_count,
           count(DISTINCT (model_name, session_start)) AS pair_sessions
    FROM sessions_rows GROUP BY ALL)""",
    """together AS (
    SELECT fan_model_id, count(*) AS label_sessions, count(*) FILTER (models > 1) AS mixed_sessions
    FROM (SELECT fan_model_id, session_start, count(DISTINCT model_name) AS models
          FROM pooled_rows GROUP BY ALL)
    GROUP BY ALL)""",
    "SELECT * FROM apart JOIN together USING (fan_model_id) WHERE pair_count > 1",
)

SESSION_GAP_SENSITIVITY = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    """SELECT gap_hours, count(*) FILTER (gap IS NULL OR gap > gap_hours * 3600) AS session_count,
       count(*) / session_count AS avg_rows,
       coalesce(sum(gap) FILTER (gap <= gap_hours * 3600), 0) / 3600 / session_count AS avg_hours
FROM (SELECT gap, unnest([0.5, 1, 2, 4, 8, 24])::DOUBLE AS gap_hours FROM sessions_gaps)
GROUP BY gap_hours""",
)

LIFETIME_TOTALS = f"""totals AS (
    SELECT {PAIR_KEY}, count(*) AS session_count, sum(total_revenue) AS total_revenue,
           sum(num_purchases)::BIGINT AS num_purchases, sum(message_count)::BIGINT AS message_count,
           sum({seconds_between("session_start", "session_end")}) / 3600 AS total_hours,
           max(session_end) AS last_time
    FROM sessions GROUP BY ALL)"""

PAIR_TOTALS = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    LIFETIME_TOTALS,
    f"SELECT *, last_time >= {LATEST_LOG_TIME} - INTERVAL 48 HOUR AS is_active FROM totals",
)

_SESSION_VALUES = """{session_end: session_end, row_count: row_count, num_purchases: num_purchases,
    total_revenue: round(total_revenue, 2)}"""

SESSION_TABLE_CHANGES = sql.build_query(
    sql.LOG_VERSIONS,
    sql.clean_cte("old_clean", "old_log"),
    sql.clean_cte("new_clean", "new_log"),
    sql.sessions_cte("old_sessions", "old_clean"),
    sql.sessions_cte("new_sessions", "new_clean"),
    f"""SELECT {PAIR_KEY}, session_start,
       CASE WHEN was IS NULL THEN 'insert' WHEN became IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       unnest(coalesce(became, was))
FROM (SELECT {PAIR_KEY}, session_start, {_SESSION_VALUES} AS was FROM old_sessions)
FULL JOIN (SELECT {PAIR_KEY}, session_start, {_SESSION_VALUES} AS became FROM new_sessions)
USING ({PAIR_KEY}, session_start)
WHERE was IS DISTINCT FROM became""",
)

MESSAGE_GAPS = sql.build_query(
    sql.CLEAN, sql.sessions_cte(), "SELECT model_name, gap FROM sessions_rows"
)
