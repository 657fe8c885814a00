"""Shared CTEs and SQL expressions for the DuckDB reference queries, using plain window functions."""

from convolytics.schemas import PROFILE_FIELDS

PAIR_KEY = "fan_id, model_name"
PROFILE_COLUMNS = ", ".join(PROFILE_FIELDS)
IS_OFFER = "coalesce(price > 0 AND NOT isnan(price), false)"
AMOUNT = "CASE WHEN NOT isnan(revenue) THEN revenue ELSE 0 END"
COLUMNS_NAN_AS_NULL = """* REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price,
    CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue)"""
IS_CONTENT_WORD = "word NOT IN ('a', 'i', 'the', 'to', 'you')"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, final_select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + final_select


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def words(expr: str) -> str:
    """Return SQL that tokenizes a string into a list of lowercase words."""
    return rf"regexp_extract_all(lower({expr}), '[\pL\pN_]+')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the fractional seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def parse_time(expr: str) -> str:
    """Return SQL that parses a timestamp in the only supported format, yielding null otherwise."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def clean_cte(name: str = "clean", log: str = "chat_log") -> str:
    """Build a CTE that drops invalid and system rows from a log and converts NaN amounts to null."""
    return f"""{name} AS (
    SELECT {COLUMNS_NAN_AS_NULL} FROM {log}
    WHERE {strip("fan_id")} <> '!' AND model_name IS NOT NULL AND datetime IS NOT NULL
      AND coalesce(fan_message, chatter_message) IS NOT NULL
      AND NOT contains(coalesce(fan_message, ''), 'System:'))"""


def sessions_cte(
    name: str = "sessions", source: str = "clean", key: str = PAIR_KEY
) -> str:
    """Build CTEs ``<name>_rows`` (rows with gap and session start) and ``<name>`` (session aggregates)."""
    return f"""{name}_gaps AS (
    SELECT *, {seconds_between("lag(datetime) OVER timeline", "datetime")} AS gap
    FROM {source} WINDOW timeline AS (PARTITION BY {key} ORDER BY datetime, msg_id)),
{name}_rows AS (
    SELECT *, max(CASE WHEN gap IS NULL OR gap > 14400 THEN datetime END)
              OVER (PARTITION BY {key} ORDER BY datetime) AS session_start
    FROM {name}_gaps),
{name} AS (
    SELECT {key}, session_start, max(datetime) AS session_end, count(*) AS row_count,
           count(fan_message) AS message_count, count(*) FILTER (purchased) AS num_purchases,
           sum({AMOUNT}) AS total_revenue, min(datetime) FILTER (purchased) AS first_purchase_time
    FROM {name}_rows GROUP BY ALL)"""


def staged_cte(
    name: str = "staged",
    log: str = "chat_log",
    known: str = "clean",
    sale: str = IS_OFFER,
) -> str:
    """Build a CTE that adds milestones and stage to the timestamped rows of the pairs in ``known``."""
    return f"""{name} AS (
    SELECT *, CASE WHEN first_sale IS NULL OR datetime <= first_sale THEN 1
                   WHEN datetime <= last_sale THEN 2 ELSE 3 END AS stage
    FROM (SELECT *, min(datetime) OVER pair AS first_time, max(datetime) OVER pair AS last_time,
                 min(datetime) FILTER ({sale}) OVER pair AS first_sale,
                 max(datetime) FILTER ({sale}) OVER pair AS last_sale
          FROM {log} SEMI JOIN (SELECT {PAIR_KEY} FROM {known}) USING ({PAIR_KEY})
          WHERE datetime IS NOT NULL
          WINDOW pair AS (PARTITION BY {PAIR_KEY})))"""


MESSAGE = strip("coalesce(fan_message, '') || ' ' || coalesce(chatter_message, '')")


def stage_texts_cte(
    name: str = "stages", source: str = "staged", message: str = MESSAGE
) -> str:
    """Build a CTE with one row per stage, holding its start time, end time and concatenated text."""
    return f"""{name} AS (
    SELECT {PAIR_KEY}, stage,
           CASE stage WHEN 1 THEN first_time WHEN 2 THEN first_sale + INTERVAL 1 MICROSECOND
                      ELSE last_sale + INTERVAL 1 MICROSECOND END AS start_time,
           CASE stage WHEN 1 THEN coalesce(first_sale, last_time) WHEN 2 THEN last_sale
                      ELSE last_time END AS end_time,
           string_agg({message}, ' ' ORDER BY datetime, msg_id) AS text
    FROM {source} GROUP BY ALL)"""


CLEAN = clean_cte()
CLEAN_DEDUPLICATED = clean_cte(log="(SELECT DISTINCT * FROM chat_log)")
LATEST_LOG_TIME = "(SELECT max(datetime) FROM clean)"
PAIR_REVENUE = f"pair_revenue AS (SELECT {PAIR_KEY}, sum({AMOUNT}) AS revenue FROM clean GROUP BY ALL)"

LOG_VERSIONS = """old_log AS (SELECT DISTINCT * FROM chat_log),
newest AS (
    SELECT * EXCLUDE (update_id, batch_no) FROM chat_updates
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY update_id DESC) = 1),
new_log AS (
    SELECT * FROM old_log ANTI JOIN newest USING (msg_id) UNION ALL BY NAME SELECT * FROM newest)"""

VALID_VECTORS = f"""usable AS MATERIALIZED (
    SELECT {PAIR_KEY}, stage, embedding::DOUBLE[] AS vector FROM stage_vectors
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""

LABELS = f"""{VALID_VECTORS},
anchor_ranks AS (
    SELECT usable.*, cluster_id, list_distance(vector, embedding::DOUBLE[]) AS distance,
           row_number() OVER (PARTITION BY {PAIR_KEY}, stage ORDER BY distance, cluster_id) AS place
    FROM usable, cluster_anchors),
labelled AS (SELECT * FROM anchor_ranks WHERE place = 1),
members AS (SELECT DISTINCT cluster_id, {PAIR_KEY} FROM labelled)"""
