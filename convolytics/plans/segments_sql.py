"""DuckDB reference queries for the segment plans."""

from convolytics.plans import profiles_sql
from convolytics.plans import shared_sql as sql
from convolytics.plans.sessions_sql import LIFETIME_TOTALS
from convolytics.plans.shared_sql import (
    AMOUNT,
    IS_OFFER,
    LATEST_LOG_TIME,
    PAIR_KEY,
    seconds_between,
)

_WORD_COUNTS = f"""{sql.staged_cte(known="labelled")},
word_counts AS (
    SELECT cluster_id, word, count(*) AS word_count
    FROM (SELECT cluster_id, unnest({sql.words(sql.MESSAGE)}) AS word
          FROM staged JOIN labelled USING ({PAIR_KEY}, stage))
    GROUP BY ALL)"""

_CLUSTER_REVENUE = f"""cluster_revenue AS (
    SELECT cluster_id, count(*) AS pair_count, sum({AMOUNT}) AS total_revenue,
           avg({AMOUNT}) AS avg_revenue
    FROM members LEFT JOIN pair_revenue USING ({PAIR_KEY}) GROUP BY ALL)"""

CLUSTER_PLAYBOOK_REPORT = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    sql.sessions_cte(),
    LIFETIME_TOTALS,
    f"""SELECT cluster_id, count(*) AS stage_count, count(DISTINCT ({PAIR_KEY})) AS pair_count,
       avg(coalesce(total_revenue, 0)) AS avg_revenue,
       avg(coalesce(num_purchases, 0)) AS avg_purchases,
       avg(coalesce(message_count, 0)) AS avg_messages, avg(coalesce(total_hours, 0)) AS avg_hours
FROM labelled LEFT JOIN totals USING ({PAIR_KEY}) GROUP BY ALL""",
)

CLUSTER_VALUE_REPORT = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    sql.PAIR_REVENUE,
    _CLUSTER_REVENUE,
    f"""SELECT *,
       100 * total_revenue / nullif(
           (SELECT sum(revenue) FROM labelled JOIN pair_revenue USING ({PAIR_KEY})), 0)
           AS pct_of_stage_revenue,
       100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS pct_of_cluster_revenue,
       rank() OVER (ORDER BY avg_revenue DESC)::INT AS value_rank
FROM cluster_revenue""",
)

CLUSTER_STAGE_MIX_REPORT = sql.build_query(
    sql.LABELS,
    f"""sales AS (
    SELECT DISTINCT {PAIR_KEY}, true AS sold
    FROM chat_log WHERE datetime IS NOT NULL AND {IS_OFFER})""",
    f"""SELECT cluster_id, stage, count(*) AS stage_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share,
       count(*) FILTER (stage = 1 AND sold IS NULL) AS unconverted_count
FROM labelled LEFT JOIN sales USING ({PAIR_KEY}) GROUP BY cluster_id, stage""",
)

CLUSTER_TOP_WORDS = sql.build_query(
    sql.LABELS,
    _WORD_COUNTS,
    f"""SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY word_count DESC, word)::INT AS word_rank,
       word, word_count
FROM word_counts WHERE {sql.IS_CONTENT_WORD} QUALIFY word_rank <= 10""",
)

CLUSTER_DISTINCTIVE_WORDS = sql.build_query(
    sql.LABELS,
    _WORD_COUNTS,
    """scored AS (
    SELECT *, sum(word_count) OVER (PARTITION BY word)::BIGINT AS total_count,
           word_count / (total_count + 20) AS score
    FROM word_counts)""",
    """SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, word)::INT AS word_rank,
       word, word_count, total_count, score
FROM scored QUALIFY word_rank <= 10""",
)

CLUSTER_TRANSITIONS = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    sql.PAIR_REVENUE,
    f"""moves AS (
    SELECT {PAIR_KEY}, stage AS from_stage, lead(stage) OVER life AS to_stage,
           cluster_id AS from_cluster, lead(cluster_id) OVER life AS to_cluster
    FROM labelled WINDOW life AS (PARTITION BY {PAIR_KEY} ORDER BY stage))""",
    f"""SELECT from_stage, to_stage, from_cluster, to_cluster, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage, to_stage, from_cluster) AS share,
       avg({AMOUNT}) AS avg_revenue
FROM moves LEFT JOIN pair_revenue USING ({PAIR_KEY}) WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage, from_cluster, to_cluster""",
)

CLUSTER_ENGAGEMENT_HOURS = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    sql.sessions_cte(),
    f"""SELECT cluster_id, isodow(session_start)::INT AS start_weekday,
       hour(session_start)::INT AS start_hour, count(*) AS session_count,
       count(*) FILTER (num_purchases > 0) AS buying_sessions,
       buying_sessions / session_count AS conversion_rate, sum(total_revenue) AS total_revenue
FROM sessions JOIN members USING ({PAIR_KEY}) GROUP BY cluster_id, start_weekday, start_hour""",
)

CLUSTER_PRICE_POINTS = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    f"""purchases AS (
    SELECT cluster_id, CASE WHEN price > 0 THEN price END AS paid,
           count(*) OVER (PARTITION BY cluster_id, price) AS times
    FROM clean JOIN members USING ({PAIR_KEY}) WHERE purchased)""",
    """SELECT cluster_id, count(paid) AS priced_purchases,
       count(*) - count(paid) AS other_purchases,
       avg(paid) AS avg_price, quantile_cont(paid, 0.25) AS p25_price,
       quantile_cont(paid, 0.5) AS median_price, quantile_cont(paid, 0.75) AS p75_price,
       first(paid ORDER BY times DESC, paid) FILTER (paid IS NOT NULL) AS modal_price
FROM purchases GROUP BY ALL""",
)

OFFER_CONVERSION_BY_PRICE = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    f"""SELECT cluster_id, price, count(*) AS offer_count,
       count(*) FILTER (purchased) AS bought_count, bought_count / offer_count AS conversion_rate,
       avg({AMOUNT}) AS revenue_per_offer
FROM clean JOIN members USING ({PAIR_KEY}) WHERE price > 0 GROUP BY cluster_id, price""",
)

REVENUE_WHAT_IF = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    sql.PAIR_REVENUE,
    _CLUSTER_REVENUE,
    f"span AS (SELECT {seconds_between('min(datetime)', 'max(datetime)')} / 86400 AS length FROM clean)",
    """SELECT cluster_id, total_revenue, total_revenue * 0.2 AS uplift_revenue,
       total_revenue * 365 / nullif(length, 0) AS annual_revenue,
       annual_revenue * 0.1 AS retained_annual_revenue
FROM cluster_revenue, span""",
)

_OUTCOMES = f"""recent AS (
    SELECT {PAIR_KEY}, sum({AMOUNT}) AS revenue, count(*) FILTER (purchased) AS purchases,
           sum(price) FILTER (purchased) AS price_sum, count(price) FILTER (purchased) AS prices,
           {seconds_between("min(datetime)", "min(datetime) FILTER (purchased)")} / 3600 AS wait,
           max(datetime) AS last_time
    FROM clean WHERE datetime >= {LATEST_LOG_TIME} - INTERVAL 28 DAY GROUP BY ALL),
outcomes AS (
    SELECT *, CASE WHEN sha256(concat_ws('|', cluster_id, {PAIR_KEY}))[1] BETWEEN '0' AND '7' THEN 'A'
                   ELSE 'B' END AS arm,
           coalesce(purchases > 0, false)::INT AS converted,
           coalesce(last_time < {LATEST_LOG_TIME} - INTERVAL 48 HOUR, true)::INT AS churned
    FROM members LEFT JOIN recent USING ({PAIR_KEY}))"""

EXPERIMENT_READOUT = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    _OUTCOMES,
    f"""SELECT cluster_id, arm, count(*) AS pair_count, avg({AMOUNT}) AS avg_revenue,
       avg(coalesce(purchases, 0)) AS avg_purchases, avg(converted) AS conversion_rate,
       avg(churned) AS churn_rate, sum(price_sum) / sum(prices) AS avg_price_per_purchase,
       avg(wait) AS avg_hours_to_purchase
FROM outcomes GROUP BY ALL""",
)

EXPERIMENT_EFFECTS = sql.build_query(
    sql.LABELS,
    sql.CLEAN,
    _OUTCOMES,
    f"""observations AS (
    SELECT cluster_id, arm, unnest(['revenue', 'purchases', 'converted', 'churned']) AS metric,
           unnest([{AMOUNT}, coalesce(purchases, 0), converted, churned]) AS x
    FROM outcomes)""",
    """arms AS (
    SELECT cluster_id, metric, arm, avg(x) AS level, var_samp(x) / count(*) AS noise
    FROM observations GROUP BY ALL)""",
    """SELECT cluster_id, metric, a.level AS control_mean, b.level AS test_mean,
       (b.level - a.level) / nullif(a.level, 0) AS lift,
       (b.level - a.level) / nullif(sqrt(a.noise + b.noise), 0) AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM (SELECT * FROM arms WHERE arm = 'A') a
FULL JOIN (SELECT * FROM arms WHERE arm = 'B') b USING (cluster_id, metric)""",
)

CHATTER_STYLE_OUTCOMES = sql.build_query(
    sql.LABELS,
    sql.staged_cte(log="(SELECT DISTINCT * FROM chat_log)", known="labelled"),
    sql.clean_cte(log="staged"),
    f"""followed AS (
    SELECT *, count(fan_message) OVER soon > 0 AS answered,
           purchased IS TRUE OR count(*) FILTER (purchased) OVER soon > 0 AS sold
    FROM clean WINDOW soon AS (PARTITION BY {PAIR_KEY} ORDER BY epoch_us(datetime)
                               RANGE BETWEEN 1 FOLLOWING AND 14400000000 FOLLOWING))""",
    f"""SELECT cluster_id, stage,
       CASE WHEN {sql.IS_OFFER} THEN 'offer' WHEN contains(chatter_message, '?') THEN 'question'
            WHEN contains(chatter_message, '!') THEN 'exclamation' ELSE 'plain' END AS style,
       count(*) AS approach_count, avg(answered::INT) AS response_rate,
       avg(sold::INT) AS conversion_rate
FROM followed JOIN labelled USING ({PAIR_KEY}, stage) WHERE chatter_message IS NOT NULL GROUP BY ALL""",
)

CLUSTER_PROFILE_TRAITS = sql.build_query(
    sql.LABELS,
    profiles_sql.CURRENT_ENTRIES,
    f"profiled AS (SELECT * FROM members SEMI JOIN kept USING ({PAIR_KEY}))",
    f"""held AS (
    SELECT DISTINCT cluster_id, {PAIR_KEY}, field_name, lower({sql.strip("sentence")}) AS statement
    FROM (SELECT *, unnest(regexp_split_to_array(note, '[.;]')) AS sentence
          FROM kept UNPIVOT (note FOR field_name IN ({sql.PROFILE_COLUMNS})))
    JOIN profiled USING ({PAIR_KEY}) WHERE statement NOT IN ('', 'not mentioned'))""",
    f"""overall AS (
    SELECT field_name, statement,
           count(DISTINCT ({PAIR_KEY})) / (SELECT count(DISTINCT ({PAIR_KEY})) FROM profiled) AS usual
    FROM held GROUP BY field_name, statement)""",
    "sizes AS (SELECT cluster_id, count(*) AS size FROM profiled GROUP BY ALL)",
    """SELECT cluster_id, field_name,
       row_number() OVER (PARTITION BY cluster_id, field_name
                          ORDER BY pair_count DESC, statement)::INT AS trait_rank,
       statement, pair_count, pair_count / size AS share, pair_count / size / usual AS lift
FROM (SELECT cluster_id, field_name, statement, count(*) AS pair_count FROM held GROUP BY ALL)
JOIN sizes USING (cluster_id) JOIN overall USING (field_name, statement)
QUALIFY trait_rank <= 10""",
)

SURVIVAL_CURVES = sql.build_query(
    sql.CLEAN,
    sql.LABELS,
    f"""pairs AS (
    SELECT {PAIR_KEY}, cluster_id, min(datetime) AS first_time,
           min(datetime) FILTER (purchased) AS purchase, max(datetime) + INTERVAL 48 HOUR AS lapse
    FROM clean JOIN labelled USING ({PAIR_KEY}) WHERE stage = 1 GROUP BY ALL),
spells AS (
    SELECT event, cluster_id, moment IS NOT NULL AS happened,
           (epoch_us(coalesce(moment, {sql.LATEST_LOG_TIME})) - epoch_us(first_time)) // 3600000000 AS hours
    FROM (SELECT *, 'purchase' AS event, purchase AS moment FROM pairs
          UNION ALL
          SELECT *, 'lapse', CASE WHEN lapse < {sql.LATEST_LOG_TIME} THEN lapse END FROM pairs)),
grid AS (
    SELECT event, cluster_id, times.hours, count(*) AS at_risk,
           count(*) FILTER (spells.hours = times.hours AND happened) AS event_count,
           count(*) FILTER (spells.hours = times.hours AND NOT happened) AS censored_count
    FROM (SELECT DISTINCT event, hours FROM spells) AS times JOIN spells USING (event)
    WHERE spells.hours >= times.hours GROUP BY ALL),
pooled AS (
    SELECT *, sum(at_risk) OVER hourly AS n, sum(event_count) OVER hourly AS d, at_risk / n AS part
    FROM grid WINDOW hourly AS (PARTITION BY event, hours))""",
    """SELECT event, cluster_id, hours, at_risk, event_count, censored_count,
       product(1 - event_count / at_risk) OVER (curve ORDER BY hours) AS survival,
       sum(event_count - d * part) OVER curve
       / nullif(sqrt(sum(d * part * (1 - part) * (n - d) / nullif(n - 1, 0)) OVER curve), 0)
       AS logrank_z
FROM pooled WINDOW curve AS (PARTITION BY event, cluster_id)
QUALIFY event_count + censored_count > 0""",
)

POWER_PLAN = sql.build_query(
    sql.CLEAN,
    sql.LABELS,
    f"""proposals(metric, days, change) AS (
    VALUES ('revenue', 28, 0.15), ('churn', 28, 0.2), ('conversion', 14, 0.25),
           ('hours_to_purchase', 21, 0.4), ('price', 21, 0.1)),
used AS (
    SELECT *, datetime >= {sql.LATEST_LOG_TIME} - INTERVAL 48 HOUR AS is_recent
    FROM clean, proposals WHERE datetime >= {sql.LATEST_LOG_TIME} - to_days(days)),
measured AS (
    SELECT cluster_id, metric, change, CASE metric
           WHEN 'revenue' THEN coalesce(sum(revenue), 0)
           WHEN 'churn' THEN (count(*) FILTER (is_recent) = 0)::INT
           WHEN 'conversion' THEN (count(*) FILTER (purchased) > 0)::INT
           WHEN 'price' THEN avg(price) FILTER (purchased)
           ELSE {sql.seconds_between("min(datetime)", "min(datetime) FILTER (purchased)")} / 3600
           END AS value
    FROM members CROSS JOIN proposals LEFT JOIN used USING ({PAIR_KEY}, metric, change)
    GROUP BY cluster_id, {PAIR_KEY}, metric, change)""",
    """SELECT cluster_id, metric, count(value) AS pair_count, avg(value) AS baseline,
       stddev_samp(value) AS std_dev,
       15.7 * (std_dev / nullif(baseline * change, 0)) ** 2 AS pairs_per_arm,
       coalesce(pair_count >= 2 * pairs_per_arm, false) AS is_powered
FROM measured GROUP BY cluster_id, metric, change""",
)

CLUSTER_MESSAGES = sql.build_query(
    sql.LABELS,
    sql.staged_cte(known="labelled"),
    f"""SELECT cluster_id, {PAIR_KEY}, stage, unnest([fan_message, chatter_message]) AS text
FROM staged JOIN labelled USING ({PAIR_KEY}, stage)""",
)
