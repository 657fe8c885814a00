"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the output of the previous stage and returns a DataFrame with the same columns,
including any extra ones. Rows with a null ``doc_id`` cannot be evaluated and are dropped. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convolytics.llm.decontamination import find_contamination
from convolytics.llm.inputs import load
from convolytics.llm.jaccard import cluster_near_duplicates
from convolytics.llm.queries import draw_mixture, score_quality_by_source
from convolytics.llm.repeats import remove_repeats
from convolytics.operators.joins import broadcast_if_small
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import materialize, new_scratch_path


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids. Texts are shuffled only if the ids are too large to broadcast."""
    ids = broadcast_if_small(materialize(rejected_df.select("doc_id")))
    return docs.dropna(subset="doc_id").join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and blank documents using a classifier trained on the ``labels`` table."""
    return _drop_rejected(
        docs,
        score_quality_by_source(docs, load(spark, sf_dir, "labels")).filter(
            ~F.col("keep")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, then deduplicate by ``doc_id``.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Documents
    without words never match and are retained.
    """
    deduped_df = _drop_rejected(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduped_df
    row_num = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")).alias("copy")
    )
    return (
        deduped_df.select(F.struct("*").alias("row"), row_num)
        .filter("copy = 1")
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and update ``n_chars``.

    Documents whose text is removed entirely are dropped. Those that had no text are left unchanged.
    """
    passthrough_cols = F.struct(*docs.drop("text"))
    deduped_df = remove_repeats(docs, carry=passthrough_cols).filter(
        "n_bytes = 0 OR text != ''"
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("carry.n_chars")
    )
    row = F.col("carry").withField("text", F.col("text")).withField("n_chars", n_chars)
    return deduped_df.select(*[row[name].alias(name) for name in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from any item in the ``benchmark`` table.

    Null and blank texts are retained. Rows with the same id are kept or dropped together.
    """
    contamination_df = find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, contamination_df.filter(F.size("hit_words") > 0))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of sources, languages and topics.

    Null texts and texts without tokens are never sampled. Duplicate rows are kept or dropped together.
    """
    return _drop_rejected(docs, draw_mixture(docs).filter(~F.col("selected")))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory as Parquet."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
