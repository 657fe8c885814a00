"""DuckDB reference queries for the log plans."""

from convolytics.plans import shared_sql as sql
from convolytics.schemas import CHAT_LOG

_VALIDATED_LINES = f"""objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') THEN line END AS doc
    FROM chat_export_lines),
judged AS MATERIALIZED (
    SELECT *, {sql.parse_time("(doc ->> 'datetime')")} AS datetime,
        CASE WHEN doc IS NULL THEN 'malformed'
             WHEN NOT list_has_all(json_keys(doc), {CHAT_LOG.names}) THEN 'missing_column'
             WHEN datetime IS NULL THEN 'bad_time'
             WHEN json_type(doc, '$.msg_id') IN ('BIGINT', 'UBIGINT')
              AND try_cast(doc ->> 'msg_id' AS BIGINT) IS NOT NULL
              AND list_has_all(['VARCHAR', 'NULL'], json_type(
                      doc, ['$.fan_id', '$.model_name', '$.fan_message', '$.chatter_message']))
              AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                               json_type(doc, ['$.price', '$.revenue']))
              AND (doc -> 'purchased')::VARCHAR IN ('true', 'false', '1', '0', 'null')
             THEN 'accepted' ELSE 'bad_value' END AS verdict
    FROM objects)"""

CHAT_EXPORT_INGEST = sql.build_query(
    _VALIDATED_LINES,
    """SELECT line_id, (doc ->> 'msg_id')::BIGINT AS msg_id, doc ->> 'fan_id' AS fan_id,
       doc ->> 'model_name' AS model_name, datetime, doc ->> 'fan_message' AS fan_message,
       doc ->> 'chatter_message' AS chatter_message, (doc ->> 'price')::DOUBLE AS price,
       (doc ->> 'purchased')::BOOLEAN AS purchased, (doc ->> 'revenue')::DOUBLE AS revenue
FROM judged WHERE verdict = 'accepted'""",
)

CHAT_EXPORT_AUDIT = sql.build_query(
    _VALIDATED_LINES,
    """SELECT file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'missing_column') AS missing_column,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged GROUP BY ALL""",
)

CHAT_LOG_CSV_ROUNDTRIP = f"SELECT {sql.COLUMNS_NAN_AS_NULL} FROM chat_log"

CHAT_LOG_UPSERT = sql.build_query(
    sql.LOG_VERSIONS,
    """SELECT *, CASE WHEN msg_id NOT IN (SELECT msg_id FROM newest) THEN 'kept'
               WHEN msg_id IN (SELECT msg_id FROM old_log) THEN 'replaced'
               ELSE 'inserted' END AS origin
FROM new_log""",
)

CLEAN_CHAT_LOG = sql.build_query(
    sql.CLEAN,
    f"SELECT *, fan_id || '_' || model_name AS fan_model_id, {sql.MESSAGE} AS message FROM clean",
)

CLEANING_AUDIT = sql.build_query(
    f"""judged AS (
    SELECT *, CASE WHEN fan_id IS NULL THEN 'null_fan'
                   WHEN {sql.strip("fan_id")} = '!' THEN 'junk_fan'
                   WHEN model_name IS NULL THEN 'null_model'
                   WHEN datetime IS NULL THEN 'null_time'
                   WHEN contains(fan_message, 'System:') THEN 'system'
                   WHEN fan_message IS NULL AND chatter_message IS NULL THEN 'textless'
                   ELSE 'kept' END AS outcome
    FROM chat_log)""",
    """outcomes AS (SELECT unnest(
    ['null_fan', 'junk_fan', 'null_model', 'null_time', 'system', 'textless', 'kept']) outcome)""",
    f"""SELECT outcome, count(msg_id) AS row_count, count(*) FILTER (purchased) AS num_purchases,
       sum({sql.AMOUNT}) AS total_revenue
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY ALL""",
)

LOG_OVERVIEW = sql.build_query(
    sql.CLEAN,
    sql.sessions_cte(),
    "fans AS (SELECT count(DISTINCT model_name) AS accounts FROM clean GROUP BY fan_id)",
    """SELECT (SELECT count(*) FROM chat_log) AS raw_rows, count(*) AS clean_rows,
       count(DISTINCT fan_id) AS fan_count, count(DISTINCT model_name) AS model_count,
       count(DISTINCT (fan_id, model_name)) AS pair_count,
       (SELECT count(*) FROM sessions) AS session_count,
       (SELECT avg((accounts > 1)::INT) FROM fans) AS multi_model_share,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM clean""",
)
