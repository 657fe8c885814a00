"""Lifecycle stages: split a pair's history at its first and last sale.

Stage 1, acquisition, runs through the first sale, or covers everything if there is none. Stage 2,
monetization, runs through the last sale. Stage 3, nurture or churn, is what follows. By default a
sale is any priced offer, purchased or not, and stages contain raw rows, including notices and rows
without text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import MICROSECOND
from convolytics.operators.blocks import block_key, with_blocks, deduplicate_messages
from convolytics.operators.ordering import (
    chunk_group_texts,
    concat_group_texts,
    concat_in_order,
    with_running_total,
)
from convolytics.schemas import (
    PAIR_KEY,
    STAGE_CONVERSATIONS,
    STAGE_KEY,
    STAGE_PIECES,
    MESSAGE_ORDER,
)

PIECE_CHARS = 20_000

_STAGE_KEY_AND_BOUNDS = [*STAGE_KEY, "start_time", "end_time"]


def has_split_message_columns(columns: list[str]) -> bool:
    """Return whether a log has fan and chatter message columns instead of the legacy ``message``."""
    return {"fan_message", "chatter_message"} <= set(columns)


def _is_qualifying_row(log: DataFrame) -> Column:
    return (
        messages.is_clean()
        if has_split_message_columns(log.columns)
        else ~messages.is_junk_fan()
    )


def label_stages(
    log: DataFrame,
    pairs: DataFrame | None = None,
    is_sale: Column | None = None,
    keep_copies: bool = True,
) -> DataFrame:
    """Add ``stage``, ``start_time`` and ``end_time`` to the timestamped rows of selected pairs.

    ``pairs`` has one row per pair, and its extra columns are carried over to the output. It
    defaults to all pairs with a clean row or, in the legacy schema, all with a valid fan id. A
    pair's stage boundaries are replicated to each of its blocks, so the join key is pair and block
    and a high-volume pair does not skew the join.
    """
    time = F.col("datetime")
    sale_time = F.when(messages.is_offer() if is_sale is None else is_sale, time)
    aggregates = {
        "_first": (F.min, time),
        "_last": (F.max, time),
        "_first_sale": (F.min, sale_time),
        "_last_sale": (F.max, sale_time),
        "_wanted": (F.max, _is_qualifying_row(log) if pairs is None else F.lit(True)),
    }
    rows = with_blocks(
        log.filter(messages.has_timeline_key()), PAIR_KEY, MESSAGE_ORDER, keep_copies
    )
    by_pair = Window.partitionBy(*PAIR_KEY)
    blocks = (
        rows.groupBy(block_key(rows, PAIR_KEY))
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        .withColumns(
            {
                name: agg_fn(name).over(by_pair)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter("_wanted")
    )
    if pairs is not None:
        blocks = blocks.join(pairs, PAIR_KEY)
    if not keep_copies:
        rows = deduplicate_messages(rows)

    first, last, first_sale, last_sale, _ = map(F.col, aggregates)

    def select_by_stage(acquisition, monetization, nurture) -> Column:
        later_stages = F.when(time > last_sale, nurture).when(
            time > first_sale, monetization
        )
        return later_stages.otherwise(acquisition)

    one_micro = F.lit(MICROSECOND)
    labelled = rows.join(blocks, block_key(rows, PAIR_KEY)).withColumns(
        {
            "stage": select_by_stage(1, 2, 3),
            "start_time": select_by_stage(
                first, first_sale + one_micro, last_sale + one_micro
            ),
            "end_time": select_by_stage(F.coalesce(first_sale, last), last_sale, last),
        }
    )
    return labelled.drop(*aggregates)


def _with_text(labelled: DataFrame) -> DataFrame:
    if has_split_message_columns(labelled.columns):
        return labelled.withColumn("text", messages.merged_message())
    return labelled.withColumn("text", F.coalesce("message", F.lit("")))


def stage_texts(labelled: DataFrame) -> DataFrame:
    """Return one row per stage with its messages concatenated in time order, space-separated."""
    texts = concat_group_texts(
        _with_text(labelled), _STAGE_KEY_AND_BOUNDS, MESSAGE_ORDER, " "
    )
    return texts.withColumn("fan_model_id", messages.pair_label()).select(
        STAGE_CONVERSATIONS.names
    )


def stage_text_pieces(labelled: DataFrame, chars: int = PIECE_CHARS) -> DataFrame:
    """Split stage texts into pieces of about ``chars`` characters, for stages too big for a string.

    Pieces end on message boundaries, so no word is split. Joining them with spaces in
    ``text_offset`` order reconstructs the full text.
    """
    with_offsets = with_running_total(
        _with_text(labelled), STAGE_KEY, MESSAGE_ORDER, F.length("text") + 1
    )
    pieces = with_offsets.groupBy(
        *_STAGE_KEY_AND_BOUNDS, F.floor(F.col("before") / chars)
    ).agg(
        concat_in_order("text", ["before"], " "), F.min("before").alias("text_offset")
    )
    return pieces.withColumn("fan_model_id", messages.pair_label()).select(
        STAGE_PIECES.names
    )


def stage_text_slices(labelled: DataFrame, chars: int = PIECE_CHARS) -> DataFrame:
    """Split stage texts every ``chars`` characters, so identical texts produce identical rows."""
    return chunk_group_texts(
        _with_text(labelled),
        _STAGE_KEY_AND_BOUNDS,
        MESSAGE_ORDER,
        " ",
        lambda _: F.lit(chars),
    )


def stage_messages(labelled: DataFrame) -> DataFrame:
    """Select each row's stage key and ``text``, the only columns an encoder needs."""
    return labelled.select(*STAGE_KEY, messages.concat_texts().alias("text"))


def with_clusters(
    log: DataFrame, labels: DataFrame, keep_copies: bool = True
) -> DataFrame:
    """Return the labelled pairs' rows with their stage and its ``cluster_id`` (null if none)."""
    stage_to_cluster = F.map_from_entries(
        F.collect_list(F.struct("stage", "cluster_id"))
    )
    pairs = labels.groupBy(*PAIR_KEY).agg(stage_to_cluster.alias("clusters"))
    rows = label_stages(log, pairs, keep_copies=keep_copies)
    return rows.withColumn("cluster_id", F.try_element_at("clusters", "stage")).drop(
        "clusters"
    )


def stage_metrics(labelled: DataFrame) -> DataFrame:
    """Aggregate activity and revenue metrics per stage."""
    return labelled.groupBy(*STAGE_KEY).agg(
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.count("*").alias("row_count"),
        F.count("fan_message").alias("message_count"),
        F.count_if(messages.is_offer()).alias("offer_count"),
        F.count_if(messages.is_purchase()).alias("num_purchases"),
        messages.total_revenue().alias("total_revenue"),
    )
