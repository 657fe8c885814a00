"""Plans for lifecycle stages and the conversion funnel from first contact to repeat purchase."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.functions import messages
from convolytics.jobs import conversation_features, refresh, stage_conversations
from convolytics.operators import pairs, stages
from convolytics.plans.inputs import load_clean
from convolytics.schemas import STAGE_CONVERSATIONS
from convolytics.sources.tables import load, read_csv, table_path
from convolytics.sources.workspace import new_scratch_path


def stage_conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job, then the stage job on its pairs, and return one text per stage."""
    log_path = table_path(data_dir, "chat_log")
    output_dir = new_scratch_path(spark, "stage-conversations")
    conversation_features.run(spark, log_path, f"{output_dir}/features.csv")
    stage_conversations.run(
        spark, log_path, f"{output_dir}/features.csv", f"{output_dir}/stages.csv"
    )
    return read_csv(spark, f"{output_dir}/stages.csv", STAGE_CONVERSATIONS)


def single_message_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage job on the legacy log schema, with one message column and string timestamps."""
    log_path = table_path(data_dir, "message_log")
    output_dir = new_scratch_path(spark, "single-message-stages")
    stage_conversations.run(
        spark, log_path, None, f"{output_dir}/stages.csv", f"{output_dir}/quarantine"
    )
    return read_csv(spark, f"{output_dir}/stages.csv", STAGE_CONVERSATIONS).drop(
        "fan_model_id"
    )


def stage_text_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stage's text into chunks of about 20,000 characters, regardless of stage length."""
    return stages.stage_text_pieces(
        stages.label_stages(load(spark, data_dir, "chat_log"))
    )


def stage_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage table, apply log updates and return the changes, flagging stages to embed."""
    chat_log = load(spark, data_dir, "chat_log")
    table = refresh.stage_table(spark, new_scratch_path(spark, "stages"))
    table.build(chat_log)
    return refresh.get_stages_to_embed(
        table.refresh(chat_log, load(spark, data_dir, "chat_updates"))
    )


def pair_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each pair's first and last message, sale and purchase."""
    return pairs.milestones(load(spark, data_dir, "chat_log"))


def purchase_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and revenue per stage, using purchases instead of offers as stage boundaries."""
    chat_log = load(spark, data_dir, "chat_log")
    return stages.stage_metrics(
        stages.label_stages(chat_log, is_sale=messages.is_purchase())
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's fans at every funnel step: offer, purchase, repeat purchase and retention."""
    return pairs.conversion_funnel(load_clean(spark, data_dir))
