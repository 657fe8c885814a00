"""Suggest draft replies for chatters by retrieving past replies to similar messages from buyers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.vectors import is_nonzero_vector
from convolytics.learning.embeddings import Encoder
from convolytics.learning.neighbours import find_similar_items
from convolytics.operators.cleaning import clean_log, clean_timeline
from convolytics.operators.joins import lookup_join, estimate_row_weight
from convolytics.operators.ordering import with_lag_values
from convolytics.operators.sessions import SESSION_GAP
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import materialize


def suggest_replies(
    log: DataFrame,
    encoder: Encoder,
    examples_path: str,
    count: int = 5,
    max_reply_delay: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return the replies to the most similar examples for each pair whose last row is an inquiry.

    An *inquiry* is a row with a fan message and no chatter message. An *example* is an inquiry from
    a pair with a purchase, where the next row is a chatter reply within ``max_reply_delay``.
    Examples are written to ``examples_path`` with their embeddings. Suggestions come only from
    other fans of the same account.
    """
    inquiry = F.when(F.col("chatter_message").isNull(), F.col("fan_message")).alias(
        "text"
    )
    last_message = F.max(F.struct(*MESSAGE_ORDER, inquiry)).alias("last")
    bought = F.bool_or(messages.is_purchase()).alias("bought")
    pairs = materialize(clean_log(log).groupBy(*PAIR_KEY).agg(last_message, bought))

    def encode_messages(df: DataFrame, message_col: str, *extra_cols: str) -> DataFrame:
        texts = df.select(*PAIR_KEY, f"{message_col}.*", *extra_cols).filter(
            F.col("text").isNotNull()
        )
        return encoder.encode(texts, [*PAIR_KEY, "msg_id", *extra_cols]).filter(
            is_nonzero_vector("embedding")
        )

    reply = F.col("chatter_message").alias("suggested_reply")
    buyer_log = lookup_join(
        log, pairs.filter("bought").select(*PAIR_KEY), PAIR_KEY, "left_semi"
    )
    timeline = clean_timeline(buyer_log, inquiry, reply, keep_copies=False)
    timeline = with_lag_values(timeline, F.struct(*MESSAGE_ORDER, "text"))
    timeline = timeline.withColumn("asked", F.get("previous", 0))
    within_max_delay = F.col("datetime") <= F.col("asked.datetime") + max_reply_delay
    answered = timeline.filter(within_max_delay & F.col("suggested_reply").isNotNull())
    examples = write_parquet(
        encode_messages(answered, "asked", "suggested_reply"), examples_path
    )

    unanswered = materialize(encode_messages(pairs, "last"))
    search_inputs = [
        df.withColumnRenamed("msg_id", "item") for df in (unanswered, examples)
    ]
    neighbours = find_similar_items(*search_inputs, encoder.width, count)
    neighbours = neighbours.withColumnRenamed("neighbour_item", "example_msg_id")
    replies = examples.select(
        F.col("msg_id").alias("example_msg_id"), "suggested_reply"
    )
    return lookup_join(
        neighbours, replies, ["example_msg_id"], weight=estimate_row_weight(replies)
    ).select(
        *PAIR_KEY,
        F.col("neighbour_rank").alias("suggestion_rank"),
        *replies.columns,
        "similarity",
    )
