"""DuckDB reference queries for the stage plans."""

from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import IS_OFFER, PAIR_KEY, seconds_between

STAGE_CONVERSATIONS = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(),
    sql.stage_texts_cte(),
    "SELECT fan_id || '_' || model_name AS fan_model_id, * FROM stages",
)

STAGE_TEXT_PIECES = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(),
    sql.stage_texts_cte(),
    f"""placed AS (
    SELECT {PAIR_KEY}, stage, {sql.MESSAGE} AS message,
           coalesce(sum(length(message) + 1) OVER earlier, 0)::BIGINT AS place
    FROM staged
    WINDOW earlier AS (PARTITION BY {PAIR_KEY}, stage ORDER BY datetime, msg_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""",
    f"""SELECT fan_id || '_' || model_name AS fan_model_id, {PAIR_KEY}, stage, start_time, end_time,
       string_agg(message, ' ' ORDER BY place) AS text, min(place) AS text_offset
FROM placed JOIN stages USING ({PAIR_KEY}, stage)
GROUP BY {PAIR_KEY}, stage, start_time, end_time, place // 20000""",
)

SINGLE_MESSAGE_STAGES = sql.build_query(
    f"""timed AS (
    SELECT * REPLACE ({sql.parse_time("datetime")} AS datetime) FROM message_log
    WHERE {sql.strip("fan_id")} <> '!')""",
    sql.staged_cte(log="timed", known="timed"),
    sql.stage_texts_cte(message="coalesce(message, '')"),
    "SELECT * FROM stages",
)

_STAGE_VALUES = "{start_time: start_time, end_time: end_time, body: text}"

STAGE_TABLE_CHANGES = sql.build_query(
    sql.LOG_VERSIONS,
    sql.clean_cte("old_clean", "old_log"),
    sql.clean_cte("new_clean", "new_log"),
    sql.staged_cte("old_rows", "old_log", "old_clean"),
    sql.staged_cte("new_rows", "new_log", "new_clean"),
    sql.stage_texts_cte("old_stages", "old_rows"),
    sql.stage_texts_cte("new_stages", "new_rows"),
    f"""SELECT {PAIR_KEY}, stage,
       CASE WHEN was IS NULL THEN 'insert' WHEN became IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       coalesce(became.start_time, was.start_time) AS start_time,
       coalesce(became.end_time, was.end_time) AS end_time,
       length(coalesce(became.body, was.body)) AS text_chars,
       became IS NOT NULL AND became.body IS DISTINCT FROM was.body AS needs_embedding
FROM (SELECT {PAIR_KEY}, stage, {_STAGE_VALUES} AS was FROM old_stages)
FULL JOIN (SELECT {PAIR_KEY}, stage, {_STAGE_VALUES} AS became FROM new_stages) USING ({PAIR_KEY}, stage)
WHERE was IS DISTINCT FROM became""",
)

PAIR_MILESTONES = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(),
    f"""milestones AS (
    SELECT {PAIR_KEY}, first_time, last_time, first_sale AS first_sale_time,
           last_sale AS last_sale_time, min(datetime) FILTER (purchased) AS first_purchase_time,
           max(datetime) FILTER (purchased) AS last_purchase_time
    FROM staged GROUP BY ALL)""",
    f"""SELECT *,
       {seconds_between("first_purchase_time", "last_purchase_time")} / 86400 AS purchase_span_days
FROM milestones""",
)

PURCHASE_STAGE_METRICS = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(sale="purchased"),
    f"""SELECT {PAIR_KEY}, stage, min(datetime) AS first_time, max(datetime) AS last_time,
       count(*) AS row_count, count(fan_message) AS message_count,
       count(*) FILTER ({IS_OFFER}) AS offer_count, count(*) FILTER (purchased) AS num_purchases,
       sum({sql.AMOUNT}) AS total_revenue
FROM staged GROUP BY ALL""",
)

PURCHASE_FUNNEL = sql.build_query(
    sql.CLEAN,
    f"""pairs AS (
    SELECT {PAIR_KEY}, bool_or({IS_OFFER}) AS offered, min(datetime) AS first_time,
           count(DISTINCT datetime) FILTER (purchased) AS purchase_times,
           min(datetime) FILTER (purchased) AS first_purchase,
           max(datetime) FILTER (purchased) AS last_purchase,
           max(datetime) FILTER (fan_message IS NOT NULL) AS last_written
    FROM clean GROUP BY ALL)""",
    f"""SELECT model_name, count(*) AS pair_count, count(*) FILTER (offered) AS offered_pairs,
       count(*) FILTER (purchase_times > 0) AS buying_pairs,
       count(*) FILTER (purchase_times > 1) AS repeat_pairs,
       count(*) FILTER (last_written > last_purchase) AS retained_pairs,
       median({seconds_between("first_time", "first_purchase")} / 3600) AS median_hours_to_purchase
FROM pairs GROUP BY ALL""",
)
