"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    perplexity,
    quality,
    repeats,
    topics,
    urls,
)
from convolytics.llm.evidence import fit_classifier
from convolytics.llm.inputs import load

# Exponents applied to the current token shares: sources are rebalanced most, topics least. Topics
# learned from words rarely span languages, so they are rebalanced within each language.
TARGET_MIX = {"topic": mixing.Within("lang", 0.8), "lang": 0.7, "source": 0.5}
# Allowlist and blocklist of domains and path prefixes for crawled pages.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def _fold_id(count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % count


def score_quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality with ``source`` as the site, falling back to ``lang`` if it has no path."""
    source = F.col("source")
    path = F.coalesce(quality.extract_first_directory(source), F.col("lang"))
    return quality.score_quality(
        docs, fit_classifier(docs, labels), quality.extract_host(source), path
    )


def draw_mixture(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens in the proportions defined by ``TARGET_MIX``."""
    return mixing.mix_to_targets(
        topics.assign_topics(docs, "source", "lang"), TARGET_MIX
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.cluster_near_duplicates(load(spark, sf_dir, "documents"), 4, 0.85)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled for training."""
    return draw_mixture(load(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license notice and all the licenses it mentions."""
    matches_df = licenses.scan_licenses(load(spark, sf_dir, "documents"))
    license_names = F.array_join(F.array_sort(F.array_distinct("notices.license")), ",")
    best_match = F.get("notices", 0)
    return matches_df.withColumns(
        {
            "start_word": best_match["start"],
            "end_word": best_match["end"],
            "licenses": license_names,
        }
    ).drop("notices")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality and toxicity scores and whether to keep it for training."""
    return score_quality_by_source(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = load(spark, sf_dir, "documents")
    benchmark = load(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = load(spark, sf_dir, "documents")
    held_out = _fold_id(5) == 0
    predictions_df = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = load(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries)


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    return perplexity.score_documents(
        load(spark, sf_dir, "documents"), _fold_id(7) == 2
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_articles(load(spark, sf_dir, "pages"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize what is removed from each document when 100-byte substrings are deduplicated."""
    return repeats.remove_repeats(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page URL's allow/block verdict and matching rule, using the host as written."""
    rules = urls.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return urls.filter_urls(load(spark, sf_dir, "pages"), rules, bare_hosts=False)
