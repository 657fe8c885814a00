"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from convolytics.sources.tables import read_parquet, table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        StructType.fromDDL(CORPUS_TABLES[table_name]),
    )
