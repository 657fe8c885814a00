"""Keys and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAIR_KEY = ["fan_id", "model_name"]
MESSAGE_ORDER = ["datetime", "msg_id"]
STAGE_KEY = [*PAIR_KEY, "stage"]
SESSION_KEY = [*PAIR_KEY, "session_start"]
CHUNK_KEY = [*PAIR_KEY, "chunk_idx"]
CALL_KEY = [*CHUNK_KEY, "attempt"]

# Fan profile fields, in export order.
PROFILE_FIELDS = [
    "demographics",
    "personal_details",
    "life_events",
    "personality_and_needs",
    "purchase_motivators",
    "communication_patterns",
]
PROFILE_SCORES = ["profile_feature1", "profile_feature2"]
STAGES = (1, 2, 3)
STAGE_VECTOR_WIDTH = 64

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PAIR_TYPES = dict.fromkeys(PAIR_KEY, TEXT)
_PROFILE_TYPES = dict.fromkeys(PROFILE_FIELDS, TEXT)
_MESSAGE_TYPES = dict(
    msg_id=LONG,
    **_PAIR_TYPES,
    datetime=TIME,
    fan_message=TEXT,
    chatter_message=TEXT,
    price=DOUBLE,
    purchased=BOOL,
    revenue=DOUBLE,
)
_STAGE_TYPES = dict(
    fan_model_id=TEXT,
    **_PAIR_TYPES,
    stage=INT,
    start_time=TIME,
    end_time=TIME,
    text=TEXT,
)

CHAT_LOG = schema_of(**_MESSAGE_TYPES)
CHAT_UPDATES = schema_of(update_id=LONG, batch_no=INT, **_MESSAGE_TYPES)
CHAT_EXPORT_LINES = schema_of(line_id=LONG, file_name=TEXT, line=TEXT)
MESSAGE_LOG = schema_of(
    msg_id=LONG,
    **_PAIR_TYPES,
    datetime=TEXT,
    message=TEXT,
    price=DOUBLE,
    purchased=INT,
    revenue=DOUBLE,
)
TOKEN_USAGE = schema_of(prompt_tokens=INT, completion_tokens=INT)
LLM_REPLIES = schema_of(
    **_PAIR_TYPES,
    chunk_idx=INT,
    attempt=INT,
    called_at=TIME,
    error_code=TEXT,
    reply=TEXT,
    token_usage=TOKEN_USAGE,
)
PROFILE_ENTRIES = schema_of(
    entry_id=LONG, **_PAIR_TYPES, run_no=INT, saved_at=TIME, **_PROFILE_TYPES
)
STAGE_VECTORS = schema_of(**_PAIR_TYPES, stage=INT, embedding=VECTOR)
PAIR_FEATURES = schema_of(**_PAIR_TYPES, **dict.fromkeys(PROFILE_SCORES, DOUBLE))
CLUSTER_ANCHORS = schema_of(cluster_id=LONG, embedding=VECTOR)
SEARCH_REQUESTS = schema_of(
    request_id=LONG, model_name=TEXT, buyers_only=BOOL, embedding=VECTOR
)
WORD_VECTORS = schema_of(word=TEXT, embedding=VECTOR)
PROMPT_TEMPLATES = schema_of(
    template_name=TEXT,
    system_text=TEXT,
    user_prefix=TEXT,
    user_suffix=TEXT,
    max_tokens=INT,
    output_tokens=INT,
)

INPUT_TABLES = {
    "chat_log": CHAT_LOG,
    "chat_updates": CHAT_UPDATES,
    "chat_export_lines": CHAT_EXPORT_LINES,
    "message_log": MESSAGE_LOG,
    "llm_replies": LLM_REPLIES,
    "profile_cache": PROFILE_ENTRIES,
    "stage_vectors": STAGE_VECTORS,
    "pair_features": PAIR_FEATURES,
    "cluster_anchors": CLUSTER_ANCHORS,
    "search_requests": SEARCH_REQUESTS,
    "word_vectors": WORD_VECTORS,
    "prompt_templates": PROMPT_TEMPLATES,
}

CONVERSATION_FEATURES = schema_of(
    conversation_id=TEXT,
    **_PAIR_TYPES,
    total_revenue=DOUBLE,
    num_purchases=LONG,
    message_count=LONG,
    conversation_start=TIME,
    conversation_end=TIME,
    duration_hours=DOUBLE,
    purchase_rate=DOUBLE,
    days_since_last_message=LONG,
    is_active=BOOL,
    first_purchase_time=TIME,
    time_to_first_purchase_hours=DOUBLE,
    messages_before_first_purchase=LONG,
)
SESSIONS = schema_of(
    **_PAIR_TYPES,
    session_start=TIME,
    session_end=TIME,
    row_count=LONG,
    message_count=LONG,
    num_purchases=LONG,
    total_revenue=DOUBLE,
    first_purchase_time=TIME,
)
STAGE_CONVERSATIONS = schema_of(**_STAGE_TYPES)
STAGE_PIECES = schema_of(**_STAGE_TYPES, text_offset=LONG)
STAGE_SLICES = schema_of(
    **_PAIR_TYPES,
    stage=INT,
    piece=INT,
    start_time=TIME,
    end_time=TIME,
    text=TEXT,
    text_chars=LONG,
)
STAGE_LABELS = schema_of(**_PAIR_TYPES, stage=INT, cluster_a=INT, cluster_b=INT)
CLUSTERED_STAGES = schema_of(**_STAGE_TYPES, cluster_a=INT, cluster_b=INT)
FAN_PROFILES = schema_of(fan_model_id=TEXT, **_PAIR_TYPES, **_PROFILE_TYPES)
INGESTED_LOG = schema_of(line_id=LONG, **_MESSAGE_TYPES)
QUARANTINED_LINES = schema_of(line_id=LONG, file_name=TEXT, line=TEXT, reason=TEXT)
MERGED_LOG = schema_of(**_MESSAGE_TYPES, update_id=LONG, origin=TEXT)
INACTIVITY_ALERTS = schema_of(
    **_PAIR_TYPES,
    last_seen=TIME,
    alert_time=TIME,
    purchases_so_far=LONG,
    returned_at=TIME,
)
