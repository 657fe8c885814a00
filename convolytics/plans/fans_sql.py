"""DuckDB reference queries for the fan plans, including exact baselines for approximate results."""

from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import (
    AMOUNT,
    LATEST_LOG_TIME,
    PAIR_KEY,
    seconds_between,
)

_SESSION_WINDOW = f"PARTITION BY {PAIR_KEY}, session_start ORDER BY datetime, msg_id"

PRE_PURCHASE_CONTEXT = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    sql.sessions_cte(),
    f"""placed AS (
    SELECT *, {sql.MESSAGE} AS message, row_number() OVER ({_SESSION_WINDOW}) AS n
    FROM sessions_rows)""",
    f"""SELECT purchase.msg_id AS purchase_msg_id, (purchase.n - earlier.n)::INT AS steps_back,
       {PAIR_KEY}, earlier.msg_id,
       {seconds_between("earlier.datetime", "purchase.datetime")} AS seconds_before, earlier.message
FROM placed purchase JOIN placed earlier USING ({PAIR_KEY}, session_start)
WHERE purchase.purchased AND purchase.n - earlier.n BETWEEN 1 AND 3""",
)

PURCHASE_TRIGGER_WORDS = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    sql.sessions_cte(),
    f"""offers AS (
    SELECT coalesce(purchased, false) AS bought,
           concat_ws(' ', lag({sql.MESSAGE}) OVER ({_SESSION_WINDOW}), {sql.MESSAGE}) AS body
    FROM sessions_rows QUALIFY price > 0)""",
    f"""SELECT word, count(*) AS offer_count, count(*) FILTER (bought) AS bought_count,
       bought_count / offer_count AS conversion_rate,
       conversion_rate / (SELECT nullif(avg(bought::INT), 0) FROM offers) AS lift
FROM (SELECT bought, unnest(list_distinct({sql.words("body")})) AS word FROM offers)
WHERE {sql.IS_CONTENT_WORD} GROUP BY word HAVING offer_count >= 10""",
)

CHURN_WARNING_SIGNALS = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    sql.sessions_cte(),
    f"""written AS (
    SELECT {PAIR_KEY}, session_start, length(fan_message) AS chars,
           CASE WHEN lag(chatter_message) OVER ({_SESSION_WINDOW}) IS NOT NULL THEN gap END AS wait
    FROM sessions_rows QUALIFY fan_message IS NOT NULL)""",
    f"""SELECT {PAIR_KEY}, avg(chars) FILTER (recent) AS recent_chars,
       avg(chars) FILTER (NOT recent) AS earlier_chars,
       avg(wait) FILTER (recent) AS recent_answer_seconds,
       avg(wait) FILTER (NOT recent) AS earlier_answer_seconds,
       recent_chars < earlier_chars AS is_shorter,
       coalesce(recent_answer_seconds > earlier_answer_seconds, false) AS is_slower
FROM (SELECT *, session_start = max(session_start) OVER (PARTITION BY {PAIR_KEY}) AS recent
      FROM written)
GROUP BY {PAIR_KEY} HAVING count(DISTINCT session_start) > 1""",
)

_PROMPTS = f"""prompts AS (
    SELECT prompt.fan_id, prompt.model_name, prompt.datetime,
           coalesce(answer.datetime <= prompt.datetime + INTERVAL 4 HOUR, false)::INT AS answered
    FROM (SELECT * FROM clean WHERE chatter_message IS NOT NULL) prompt
    ASOF LEFT JOIN (SELECT {PAIR_KEY}, datetime FROM clean WHERE fan_message IS NOT NULL) answer
      ON prompt.fan_id = answer.fan_id AND prompt.model_name = answer.model_name
     AND prompt.datetime < answer.datetime)"""

BEST_CONTACT_HOUR = sql.build_query(
    sql.CLEAN,
    _PROMPTS,
    f"""SELECT {PAIR_KEY}, hour(datetime)::INT AS best_hour, count(*) AS prompt_count,
       sum(answered) / count(*) AS response_rate,
       sum(sum(answered)) OVER pair / sum(count(*)) OVER pair AS overall_response_rate
FROM prompts GROUP BY {PAIR_KEY}, best_hour WINDOW pair AS (PARTITION BY {PAIR_KEY})
QUALIFY row_number() OVER (pair ORDER BY response_rate DESC, prompt_count DESC, best_hour) = 1""",
)

CONTACT_HOUR_BACKTEST = sql.build_query(
    sql.CLEAN,
    _PROMPTS,
    f"periods AS (SELECT *, datetime > {LATEST_LOG_TIME} - INTERVAL 30 DAY AS is_later FROM prompts)",
    f"""picked AS (
    SELECT {PAIR_KEY}, hour(datetime) AS best_hour FROM periods WHERE NOT is_later
    GROUP BY {PAIR_KEY}, best_hour
    QUALIFY row_number() OVER (
        PARTITION BY {PAIR_KEY}
        ORDER BY sum(answered) / count(*) DESC, count(*) DESC, best_hour) = 1)""",
    f"""SELECT model_name, count(*) FILTER (on_time) AS best_hour_prompts,
       count(*) FILTER (NOT on_time) AS other_prompts,
       avg(answered) FILTER (on_time) AS best_hour_rate,
       avg(answered) FILTER (NOT on_time) AS other_rate,
       best_hour_rate / nullif(other_rate, 0) - 1 AS lift
FROM (SELECT *, hour(datetime) = best_hour AS on_time
      FROM periods JOIN picked USING ({PAIR_KEY}) WHERE is_later)
GROUP BY model_name""",
)

TOP_FANS_PER_MODEL = sql.build_query(
    sql.CLEAN,
    f"""paying AS (
    SELECT {PAIR_KEY}, round(sum({AMOUNT}), 2) AS total_revenue, max(datetime) AS last_time
    FROM clean GROUP BY ALL HAVING total_revenue > 0)""",
    f"""SELECT model_name,
       row_number() OVER (account ORDER BY total_revenue DESC, fan_id)::INT AS fan_rank, fan_id,
       total_revenue, total_revenue / sum(total_revenue) OVER account AS revenue_share,
       floor({seconds_between("last_time", LATEST_LOG_TIME)} / 86400)::BIGINT AS days_since_last_message
FROM paying WINDOW account AS (PARTITION BY model_name) QUALIFY fan_rank <= 10""",
)

_ACCOUNT_OVERLAP = f"""edges AS (
    SELECT {PAIR_KEY}, coalesce(bool_or(purchased), false) AS bought, sum({AMOUNT}) AS revenue,
           count(*) OVER (PARTITION BY model_name) AS audience
    FROM clean GROUP BY {PAIR_KEY}),
links AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_fans,
           count(*) FILTER (a.bought AND b.bought) AS shared_buyers,
           shared_fans / (max(a.audience) + max(b.audience) - shared_fans) AS jaccard
    FROM edges a JOIN edges b USING (fan_id) GROUP BY model_a, model_b)"""

MODEL_AUDIENCE_OVERLAP = sql.build_query(
    sql.CLEAN, _ACCOUNT_OVERLAP, "SELECT * FROM links WHERE model_a < model_b"
)

CROSS_SELL_CANDIDATES = sql.build_query(
    sql.CLEAN,
    _ACCOUNT_OVERLAP,
    """scores AS (
    SELECT fan_id, model_b AS model_name, sum(shared_fans)::BIGINT AS score
    FROM edges JOIN links ON model_a = edges.model_name
    WHERE fan_id IN (SELECT fan_id FROM edges WHERE bought) GROUP BY fan_id, model_b)""",
    "worth AS (SELECT model_name, avg(revenue) AS revenue_per_fan FROM edges GROUP BY ALL)",
    f"""SELECT fan_id,
       row_number() OVER (PARTITION BY fan_id ORDER BY score DESC, model_name)::INT
           AS suggestion_rank,
       model_name, score, revenue_per_fan
FROM (SELECT * FROM scores ANTI JOIN edges USING ({PAIR_KEY})) JOIN worth USING (model_name)
QUALIFY suggestion_rank <= 3""",
)

EXACT_AUDIENCE_COUNTS = sql.build_query(
    sql.CLEAN,
    f"visits AS (SELECT {PAIR_KEY}, datetime::DATE AS log_day, count(*) AS n FROM clean GROUP BY ALL)",
    """SELECT model_name, log_day, sum(n)::BIGINT AS row_count, count(*) AS fans_day,
       (SELECT count(DISTINCT fan_id) FROM visits earlier
        WHERE earlier.model_name = visits.model_name
          AND visits.log_day - earlier.log_day BETWEEN 0 AND 6) AS fans_7d
FROM visits GROUP BY model_name, log_day""",
)

SORTED_GAPS = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    """SELECT model_name, list(gap ORDER BY gap) AS gaps
FROM sessions_gaps WHERE gap IS NOT NULL GROUP BY ALL""",
)

EXACT_FAN_WORD_COUNTS = sql.build_query(
    sql.CLEAN,
    f"""SELECT model_name, word, count(*) AS word_count
FROM (SELECT model_name, unnest({sql.words("fan_message")}) AS word FROM clean)
WHERE {sql.IS_CONTENT_WORD} GROUP BY ALL""",
)

DEPRIORITIZED_PAIRS = sql.build_query(
    sql.CLEAN_DEDUPLICATED,
    "flagged AS (SELECT *, fan_message IS NULL AND purchased IS NOT TRUE AS nudge FROM clean)",
    f"""judged AS (
    SELECT *, row_number() OVER timeline AS n,
           count(*) FILTER (nudge) OVER (timeline ROWS 2 PRECEDING) = 3
           AND count(*) FILTER (purchased) OVER timeline = 0
           AND coalesce(lead(datetime) OVER timeline, {LATEST_LOG_TIME}) > datetime + INTERVAL 4 HOUR AS drops
    FROM flagged WINDOW timeline AS (PARTITION BY {PAIR_KEY} ORDER BY datetime, msg_id))""",
    f"""dropped AS (
    SELECT {PAIR_KEY}, min(n) AS cut, min(datetime) AS dropped_at
    FROM judged WHERE drops GROUP BY ALL)""",
    f"""SELECT {PAIR_KEY}, dropped_at, count(chatter_message) FILTER (n > cut) AS saved_messages,
       count(*) FILTER (n > cut AND purchased) AS lost_purchases,
       coalesce(sum({AMOUNT}) FILTER (n > cut), 0) AS lost_revenue,
       bool_or(n > cut AND NOT nudge) AS came_back
FROM dropped JOIN judged USING ({PAIR_KEY}) GROUP BY ALL""",
)

RETENTION_COHORTS = sql.build_query(
    sql.CLEAN,
    f"""intake AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, cohort_week) AS cohort_pairs
    FROM (SELECT {PAIR_KEY}, date_trunc('week', min(datetime))::DATE AS cohort_week
          FROM clean GROUP BY ALL))""",
    f"""weeks AS (
    SELECT model_name, cohort_week, ((datetime::DATE - cohort_week) // 7)::INT AS week_no,
           cohort_pairs, count(DISTINCT fan_id) FILTER (fan_message IS NOT NULL) AS active_pairs,
           count(DISTINCT fan_id) FILTER (purchased) AS buying_pairs, sum({AMOUNT}) AS earned
    FROM clean JOIN intake USING ({PAIR_KEY}) GROUP BY ALL)""",
    """SELECT * EXCLUDE (earned), active_pairs / cohort_pairs AS retention_rate,
       earned AS total_revenue,
       sum(earned) OVER (PARTITION BY model_name, cohort_week ORDER BY week_no) / cohort_pairs
           AS cumulative_revenue_per_pair
FROM weeks""",
)
