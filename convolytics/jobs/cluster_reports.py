"""Stage mix, engagement hour and price point reports for clusters fitted to a log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.operators import pricing, segments
from convolytics.operators.cleaning import clean_log
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import top_n_per_group
from convolytics.operators.sessions import summarise_sessions
from convolytics.schemas import CHAT_LOG, INT, STAGE_KEY, STAGE_LABELS
from convolytics.sources.tables import read_table, write_parquet
from convolytics.sources.workspace import materialize

REPORT_FILES = (
    "cluster_stage_mix.parquet",
    "cluster_hours.parquet",
    "cluster_price_points.parquet",
)


def read_labels(
    spark: SparkSession, path: str, label_col: str = "cluster_a"
) -> DataFrame:
    """Read each stage's ``cluster_id`` from ``label_col`` of a table of stages or stage pieces."""
    schema = StructType([STAGE_LABELS[name] for name in STAGE_KEY]).add(label_col, INT)
    return materialize(
        read_table(spark, path, schema).toDF(*STAGE_KEY, "cluster_id").distinct()
    )


def run(
    spark: SparkSession,
    log_path: str,
    labels_path: str,
    output_dir: str,
    label_col: str = "cluster_a",
) -> DataFrame:
    """Write the three reports and return every stage with its cluster's summary metrics."""
    log = read_table(spark, log_path, CHAT_LOG)
    labels = read_labels(spark, labels_path, label_col)
    reports = [
        segments.stage_mix(labels, log),
        segments.engagement_hours(labels, summarise_sessions(clean_log(log))),
        pricing.price_points(labels, clean_log(log)),
    ]
    stage_mix, hours, prices = (
        write_parquet(df, f"{output_dir}/{name}")
        for name, df in zip(REPORT_FILES, reports)
    )

    order_by = [F.desc("buying_sessions"), "start_weekday", "start_hour"]
    best_hours = top_n_per_group(hours, ["cluster_id"], order_by, 1, "rank")
    joined_reports = stage_mix.join(best_hours, "cluster_id", "left").join(
        prices, "cluster_id", "left"
    )
    metrics = joined_reports.select(
        "stage",
        "cluster_id",
        F.col("share").alias("stage_share"),
        "unconverted_count",
        F.col("start_weekday").alias("best_weekday"),
        F.col("start_hour").alias("best_hour"),
        F.col("conversion_rate").alias("best_conversion_rate"),
        "p25_price",
        "median_price",
        "p75_price",
    )
    enriched_stages = lookup_join(labels, materialize(metrics), ["stage", "cluster_id"])
    return enriched_stages.select(*STAGE_KEY, *metrics.columns[1:])
