"""DuckDB reference queries for the final state of the streaming jobs after all input is processed."""

from convolytics.plans import profiles_sql
from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import AMOUNT, IS_OFFER, LATEST_LOG_TIME, PAIR_KEY

DISTINCT_CLEAN_LOG = sql.build_query(sql.CLEAN_DEDUPLICATED, "SELECT * FROM clean")

SESSIONS = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    sql.sessions_cte(),
    "SELECT * EXCLUDE (first_purchase_time) FROM sessions",
)

PAIR_STATE = f"""
SELECT {PAIR_KEY}, min(datetime) AS first_time, max(datetime) AS last_time,
       min(datetime) FILTER ({IS_OFFER}) AS first_sale_time,
       max(datetime) FILTER ({IS_OFFER}) AS last_sale_time, sum({AMOUNT}) AS total_revenue,
       CASE WHEN first_sale_time IS NULL THEN 1 WHEN last_time > last_sale_time THEN 3
            WHEN first_sale_time <> last_sale_time THEN 2 ELSE 1 END AS current_stage
FROM (SELECT DISTINCT * FROM chat_log)
WHERE {sql.strip("fan_id")} <> '!' AND model_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY {PAIR_KEY}"""

HOURLY_REVENUE = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    f"""SELECT model_name, date_trunc('hour', datetime) AS hour_start, count(*) AS row_count,
       count(*) FILTER (price > 0) AS offer_count, count(*) FILTER (purchased) AS num_purchases,
       sum({AMOUNT}) AS total_revenue
FROM clean GROUP BY ALL""",
)

INACTIVITY_ALERTS = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    f"""SELECT {PAIR_KEY}, datetime AS last_seen, datetime + INTERVAL 48 HOUR AS alert_time,
       sum(count(*) FILTER (purchased)) OVER timeline::BIGINT AS purchases_so_far,
       lead(datetime) OVER timeline AS returned_at
FROM clean GROUP BY {PAIR_KEY}, datetime WINDOW timeline AS (PARTITION BY {PAIR_KEY} ORDER BY datetime)
QUALIFY purchases_so_far > 0 AND coalesce(returned_at, {LATEST_LOG_TIME}) > alert_time""",
)

PROFILES_FROM_ALL_REPLIES = sql.build_query(
    profiles_sql.parsed_cte("(SELECT DISTINCT * FROM llm_replies)"),
    profiles_sql.merged_cte("replies_used"),
    "SELECT * FROM merged",
)

CLUSTER_FIT = sql.build_query(
    sql.LABELS,
    """SELECT cluster_id, stage, count(*) AS stage_count, avg(distance) AS avg_distance,
       max(distance) AS max_distance
FROM labelled GROUP BY ALL""",
)
