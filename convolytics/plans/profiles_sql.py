"""DuckDB reference queries for the profile plans."""

from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import PROFILE_COLUMNS, PAIR_KEY, strip
from convolytics.schemas import PROFILE_FIELDS


def _render_per_field(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", field) for field in PROFILE_FIELDS)


_IS_INVALID_FIELD = f"(@ IS NULL OR length({strip('@')}) BETWEEN 1 AND 9)"
_IS_VALID_PROFILE = f"NOT ({_render_per_field(_IS_INVALID_FIELD, ' OR ')})"
_FIELD_TYPES = _render_per_field("coalesce(json_type(doc, '$.@'), 'NULL')")
_FIELD_VALUES = _render_per_field(
    """CASE WHEN status <> 'ok' THEN NULL WHEN json_exists(doc, '$.@') THEN doc ->> '@'
            ELSE 'Not mentioned' END AS @"""
)
_SENTENCES = f"""list_sort(list_distinct(list_filter(
    list_transform(flatten(list(regexp_split_to_array(nullif(@, 'Not mentioned'), '[.;]'))),
                   lambda sentence: {strip("sentence")}),
    lambda sentence: sentence <> '')))"""
_MERGED_FIELDS = _render_per_field(
    f"coalesce(nullif(array_to_string({_SENTENCES}, '. '), '') || '.', 'Not mentioned') AS @"
)


def parsed_cte(replies_table: str) -> str:
    """Build the ``parsed`` CTE: rows with a non-null reply, plus parse mode, status and fields."""
    return f"""forms AS (
    SELECT *, regexp_replace({strip("reply")}, '^```json|```$', '', 'g') AS unfenced,
           translate(unfenced, '“”', '""') AS requoted,
           CASE WHEN json_valid(reply) THEN 'strict' WHEN json_valid(unfenced) THEN 'unfenced'
                WHEN json_valid(requoted) THEN 'requoted' END AS parse_mode
    FROM {replies_table} WHERE reply IS NOT NULL),
docs AS MATERIALIZED (
    SELECT *, CASE parse_mode WHEN 'strict' THEN reply WHEN 'unfenced' THEN unfenced
                              WHEN 'requoted' THEN requoted END AS doc
    FROM forms),
parsed AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not_json'
                   WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                   WHEN list_has_all(['VARCHAR', 'NULL'], [{_FIELD_TYPES}]) THEN 'ok'
                   ELSE 'bad_field' END AS status,
           {_FIELD_VALUES}
    FROM docs)"""


def merged_cte(count_alias: str) -> str:
    """Build the ``merged`` CTE: one profile per pair from ``parsed`` rows with status ``ok``."""
    return f"""merged AS (
    SELECT *, {_IS_VALID_PROFILE} AS is_valid
    FROM (SELECT {PAIR_KEY}, {_MERGED_FIELDS}, count(*) AS {count_alias}
          FROM parsed WHERE status = 'ok' GROUP BY {PAIR_KEY}))"""


_TRANSCRIPTS = f"""transcripts AS (
    SELECT {PAIR_KEY}, count(*) AS turn_count,
           string_agg(concat('Model: ', chatter_message, chr(10), 'Fan: ', fan_message),
                      chr(10) || '---' || chr(10) ORDER BY msg_id) AS body
    FROM chat_log WHERE fan_id IS NOT NULL AND model_name IS NOT NULL GROUP BY ALL)"""
_DEFAULT_BUDGET = "budgets AS (SELECT 3619 AS budget)"
_TEMPLATE_BUDGETS = """budgets AS (
    SELECT *, max_tokens - output_tokens
              - floor(length(system_text || user_prefix || user_suffix) / 3.3)::INT AS budget
    FROM prompt_templates WHERE budget > 0)"""
_CHUNKS = """cuts AS (
    SELECT *, unnest(range(ceil(length(body) / width)::INT))::INT AS chunk_idx
    FROM (SELECT *, CASE WHEN floor(length(body) / 3.3) <= budget THEN length(body)
                         ELSE 3 * budget END AS width
          FROM transcripts, budgets)),
chunks AS (SELECT * EXCLUDE (body), substr(body, chunk_idx * width + 1, width) AS chunk_text
           FROM cuts)"""
_INPUT_TOKENS = """(floor(length(system_text) / 3.3)
    + floor(length(user_prefix || chunk_text || user_suffix) / 3.3))::INT"""
_ANSWERS = f"""answers AS (
    SELECT {PAIR_KEY}, chunk_idx, coalesce(min(attempt) FILTER (reply IS NOT NULL), 3) AS attempts,
           arg_min(reply, attempt) FILTER (reply IS NOT NULL) AS reply,
           CASE WHEN count(reply) = 0
                THEN coalesce(max(error_code) FILTER (attempt = 3), 'no_reply') END AS error_code
    FROM chunks
    LEFT JOIN (SELECT * FROM llm_replies WHERE attempt BETWEEN 1 AND 3) USING ({PAIR_KEY}, chunk_idx)
    WHERE {strip("chunk_text")} <> '' GROUP BY ALL)"""
CURRENT_ENTRIES = f"""entries AS (
    SELECT *, count(DISTINCT entry_id) OVER (PARTITION BY {PAIR_KEY}) AS version_count
    FROM profile_cache QUALIFY row_number() OVER (PARTITION BY {PAIR_KEY} ORDER BY entry_id DESC) = 1),
kept AS (SELECT * FROM entries WHERE {_IS_VALID_PROFILE})"""

PAIR_TRANSCRIPTS = sql.build_query(
    _TRANSCRIPTS,
    f"""SELECT fan_id || '_' || model_name AS fan_model_id, {PAIR_KEY}, body AS full_conversation,
       turn_count, floor(length(body) / 3.3)::BIGINT AS est_tokens
FROM transcripts""",
)

TRANSCRIPT_CHUNKS = sql.build_query(
    _TRANSCRIPTS,
    _DEFAULT_BUDGET,
    _CHUNKS,
    f"""SELECT {PAIR_KEY}, chunk_idx, chunk_text, floor(length(chunk_text) / 3.3)::INT AS est_tokens
FROM chunks""",
)

EXTRACTION_REQUESTS = sql.build_query(
    _TRANSCRIPTS,
    _TEMPLATE_BUDGETS,
    _CHUNKS,
    f"""SELECT {PAIR_KEY}, chunk_idx,
       [{{role: 'system', content: system_text}},
        {{role: 'user', content: user_prefix || chunk_text || user_suffix}}] AS messages,
       {_INPUT_TOKENS} AS input_tokens
FROM chunks
WHERE template_name = 'default' AND {strip("chunk_text")} <> ''
  AND input_tokens + output_tokens <= max_tokens""",
)

TOKEN_COST_FORECAST = sql.build_query(
    _TRANSCRIPTS,
    _TEMPLATE_BUDGETS,
    _CHUNKS,
    f"""SELECT template_name, model_name, count(*) FILTER (chunk_idx = 0) AS pair_count,
       count(*) FILTER (chunk_idx = 1) AS split_pairs, count(*) AS request_count,
       sum({_INPUT_TOKENS})::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS max_output_tokens
FROM chunks GROUP BY ALL""",
)

PENDING_PAIR_BATCHES = sql.build_query(
    _TRANSCRIPTS,
    CURRENT_ENTRIES,
    f"""SELECT {PAIR_KEY}, turn_count,
       row_number() OVER (ORDER BY fan_id || '_' || model_name, fan_id) AS queue_position,
       (queue_position + 49) // 50 AS batch_no
FROM transcripts ANTI JOIN kept USING ({PAIR_KEY})""",
)

BATCH_INFERENCE = sql.build_query(
    _TRANSCRIPTS, _DEFAULT_BUDGET, _CHUNKS, _ANSWERS, "SELECT * FROM answers"
)

PARSED_REPLIES = sql.build_query(
    parsed_cte("(SELECT DISTINCT * FROM llm_replies)"),
    f"SELECT {PAIR_KEY}, chunk_idx, attempt, parse_mode, status, {PROFILE_COLUMNS} FROM parsed",
)

_FIRST_REPLIES = f"""firsts AS (
    SELECT {PAIR_KEY}, chunk_idx, arg_min(reply, attempt) AS reply
    FROM llm_replies WHERE reply IS NOT NULL GROUP BY ALL)"""

MERGED_PROFILES = sql.build_query(
    _FIRST_REPLIES,
    parsed_cte("firsts"),
    merged_cte("chunks_used"),
    "SELECT * FROM merged",
)

STATEMENT_COUNTS = sql.build_query(
    _FIRST_REPLIES,
    parsed_cte("firsts"),
    f"""sentences AS (
    SELECT {PAIR_KEY}, chunk_idx, field, unnest(regexp_split_to_array(said, '[.;]')) AS sentence
    FROM parsed UNPIVOT (said FOR field IN ({PROFILE_COLUMNS})) WHERE said <> 'Not mentioned')""",
    f"""SELECT {PAIR_KEY}, field, {strip("sentence")} AS statement, count(DISTINCT chunk_idx) AS replies
FROM sentences WHERE statement <> '' GROUP BY ALL""",
)

FAN_PROFILES = sql.build_query(
    _TRANSCRIPTS,
    _DEFAULT_BUDGET,
    _CHUNKS,
    _ANSWERS,
    parsed_cte("answers"),
    merged_cte("chunks_used"),
    CURRENT_ENTRIES,
    f"""SELECT fan_id || '_' || model_name AS fan_model_id, *
FROM (SELECT {PAIR_KEY}, {PROFILE_COLUMNS} FROM kept
      UNION ALL
      SELECT {PAIR_KEY}, {PROFILE_COLUMNS} FROM merged ANTI JOIN kept USING ({PAIR_KEY}) WHERE is_valid)""",
)

TOKEN_USAGE_REPORT = """
SELECT called_at::DATE AS call_day, model_name, count(*) AS call_count,
       count(*) FILTER (reply IS NULL) AS failed_calls,
       count(*) FILTER (attempt > 1) AS retry_calls,
       coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens,
       count(reply) FILTER (token_usage.prompt_tokens IS NULL
                            OR token_usage.completion_tokens IS NULL) AS unmetered_calls
FROM (SELECT DISTINCT * FROM llm_replies) GROUP BY ALL"""

STALE_PROFILES = sql.build_query(
    CURRENT_ENTRIES,
    f"""SELECT {PAIR_KEY}, entry_id, saved_at, count(*) AS new_rows, max(datetime) AS last_time,
       floor({sql.seconds_between("saved_at", "max(datetime)")} / 86400)::BIGINT AS days_behind
FROM kept JOIN chat_log USING ({PAIR_KEY}) WHERE datetime > saved_at
GROUP BY {PAIR_KEY}, entry_id, saved_at""",
)

CURRENT_PROFILE_ENTRIES = sql.build_query(
    CURRENT_ENTRIES,
    f"SELECT {PAIR_KEY}, entry_id, run_no, saved_at, {PROFILE_COLUMNS}, version_count FROM entries",
)

_INVALID_FIELDS = _render_per_field(f"CASE WHEN {_IS_INVALID_FIELD} THEN '@' END")

PROFILE_VALIDATION_RESULTS = sql.build_query(
    CURRENT_ENTRIES,
    f"""SELECT {PAIR_KEY}, entry_id, {_IS_VALID_PROFILE} AS kept, concat_ws(',', {_INVALID_FIELDS}) AS bad_fields
FROM entries""",
)

METERED_CALLS = sql.build_query(
    f"requests AS ({EXTRACTION_REQUESTS})",
    CURRENT_ENTRIES,
    f"""tries AS (
    SELECT *, unnest([1, 2, 3]) AS attempt FROM requests ANTI JOIN kept USING ({PAIR_KEY}))""",
    f"""SELECT {PAIR_KEY}, chunk_idx, attempt,
       CASE WHEN reply IS NULL THEN coalesce(error_code, 'no_reply') END AS error_code,
       input_tokens, token_usage.prompt_tokens, token_usage.completion_tokens
FROM tries LEFT JOIN (SELECT DISTINCT * FROM llm_replies) USING ({PAIR_KEY}, chunk_idx, attempt)
QUALIFY count(reply) OVER (PARTITION BY {PAIR_KEY}, chunk_idx ORDER BY attempt
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0""",
)

REFRESHED_PROFILES = sql.build_query(
    _TRANSCRIPTS,
    _DEFAULT_BUDGET,
    _CHUNKS,
    _ANSWERS,
    parsed_cte("answers"),
    merged_cte("chunks_used"),
    CURRENT_ENTRIES,
    f"latest AS (SELECT {PAIR_KEY}, max(datetime) AS last_time FROM chat_log GROUP BY ALL)",
    f"""SELECT {PAIR_KEY},
       CASE WHEN (last_time > saved_at) IS NOT TRUE THEN 'fresh' WHEN is_valid THEN 'renewed'
            WHEN NOT is_valid THEN 'invalid' ELSE 'no_reply' END AS outcome,
       {_render_per_field("if(outcome = 'renewed', merged.@, kept.@) AS @")}
FROM kept LEFT JOIN latest USING ({PAIR_KEY}) LEFT JOIN merged USING ({PAIR_KEY})""",
)

PENDING_PAIR_OUTCOMES = sql.build_query(
    _TRANSCRIPTS,
    _TEMPLATE_BUDGETS.replace("budget > 0", "template_name = 'default'"),
    _CHUNKS,
    _ANSWERS,
    parsed_cte("answers"),
    merged_cte("chunks_used"),
    CURRENT_ENTRIES,
    f"""SELECT {PAIR_KEY},
       CASE WHEN is_valid THEN 'new' WHEN NOT is_valid THEN 'invalid'
            ELSE 'no_reply' END AS outcome,
       {_render_per_field("CASE WHEN is_valid THEN @ END AS @")}, chunk_count, answered_chunks
FROM (SELECT {PAIR_KEY}, count(*) AS chunk_count, count(reply) AS answered_chunks
      FROM answers ANTI JOIN kept USING ({PAIR_KEY}) GROUP BY ALL)
LEFT JOIN merged USING ({PAIR_KEY})""",
)
