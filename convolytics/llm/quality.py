"""Quality scoring with hierarchical empirical Bayes over corpus, host, path and document.

A site's other pages provide the prior for each page. Each host's rate of good pages is shrunk
toward the corpus rate, and each path's toward its host's, using a pseudo-count estimated from the
between-group variance. The path's posterior is the prior that the document's own evidence updates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.llm import texts
from convolytics.llm.evidence import DocumentClassifier, score_documents
from convolytics.llm.scratch import Scratch
from convolytics.operators.joins import lookup_join
from convolytics.sources.workspace import materialize

# Skips an optional scheme and "www.", then captures the host and the first path directory.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)(?:/([^/?#]*)/)?"
_WEAKEST, _STRONGEST = 2.0, 1e6
# Clip the site prior away from 0 and 1 so that strong evidence in the text can override it.
_PROBABILITY_EPSILON = 0.01


def extract_host(url: Column) -> Column:
    """Extract the host from a URL. A plain source name is treated as the host."""
    return F.regexp_extract(F.lower(url), _URL_PATTERN, 1)


def extract_first_directory(url: Column) -> Column:
    """Extract the first directory of a URL's path, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _URL_PATTERN, 2), F.lit(""))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate a beta prior's effective sample size by the method of moments.

    ``groups_df`` must have the columns ``pages``, ``good`` and ``expected``.
    """
    binomial_var = F.expr("pages * expected * (1 - expected)")
    excess_var = F.sum(F.expr("pow(good - pages * expected, 2)") - binomial_var)
    correlation = groups_df.agg(
        F.try_divide(excess_var, F.sum(binomial_var * (F.col("pages") - 1)))
    ).first()[0]
    if correlation is None or correlation <= 0:
        return _STRONGEST
    return min(max(1 / correlation - 1, _WEAKEST), _STRONGEST)


def _shrink_to_prior(
    n_good: Column, n_pages: Column, prior: Column | float, strength: float
) -> Column:
    return (n_good + prior * strength) / (n_pages + strength)


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each document's quality from its text and its source site.

    Returns one row per input row: ``doc_id``; ``text_score``, the probability of being good given
    the text alone; ``host_prior`` and ``path_prior``, the leave-one-out posteriors of its site;
    ``quality_score``, which combines text and path; ``toxic_score``; and ``keep``, true if the
    quality score meets the threshold and the text is more likely clean than toxic.

    A null or blank text scores 0 and is not kept. Null hosts form one group, as do null paths
    within a host. Rows are not deduplicated, and empty input returns no rows. Each text is loaded
    in full by a single task, using memory proportional to its length.
    """
    site_cols = [F.coalesce(col.cast("string"), F.lit("")) for col in (host, path)]
    site_keys = F.xxhash64(site_cols[0]).alias("host"), F.xxhash64(*site_cols).alias(
        "path"
    )
    is_blank = (
        ~F.coalesce(F.col("text").cast("string").rlike(r"\S"), F.lit(False))
    ).alias("blank")
    classified_df = score_documents(
        texts.select_documents(docs, *site_keys, is_blank), classifier
    )
    text_score = F.when(F.col("blank"), 0.0).otherwise(_sigmoid(-F.col("junk_odds")))

    with Scratch(docs.sparkSession) as scratch:
        pages_df = scratch.store(classified_df.withColumn("own", text_score))
        agg_exprs = F.count("*").alias("pages"), F.sum("own").alias("good")
        paths_df = scratch.store(pages_df.groupBy("host", "path").agg(*agg_exprs))
        agg_exprs = F.sum("pages").alias("host_pages"), F.sum("good").alias("host_good")
        hosts_df = scratch.store(paths_df.groupBy("host").agg(*agg_exprs))
        total_pages, total_good = (
            value or 0 for value in paths_df.agg(*agg_exprs).first()
        )
        corpus_mean = (total_good + 1) / (total_pages + 2)

        host_stats_df = hosts_df.toDF("host", "pages", "good").withColumn(
            "expected", F.lit(corpus_mean)
        )
        host_strength = _estimate_prior_strength(host_stats_df)
        host_mean = _shrink_to_prior(
            F.col("host_good"), F.col("host_pages"), corpus_mean, host_strength
        )
        sites_df = scratch.store(
            lookup_join(paths_df, hosts_df, ["host"]).withColumn("expected", host_mean)
        )
        path_strength = _estimate_prior_strength(sites_df)

        leave_one_out = F.col("host_good") - F.col("own"), F.col("host_pages") - 1
        host_prior = _shrink_to_prior(*leave_one_out, corpus_mean, host_strength)
        leave_one_out = F.col("good") - F.col("own"), F.col("pages") - 1
        path_prior = _shrink_to_prior(*leave_one_out, host_prior, path_strength)
        prior = F.least(
            F.greatest(path_prior, F.lit(_PROBABILITY_EPSILON)),
            F.lit(1 - _PROBABILITY_EPSILON),
        )
        # Remove the label base rate from the classifier's log-odds; the site prior replaces it.
        log_likelihood_ratio = -F.col("junk_odds") - math.log(
            1 / classifier.junk_share - 1
        )
        posterior = _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
        scores_df = lookup_join(pages_df, sites_df, ["host", "path"]).select(
            "doc_id",
            F.col("own").alias("text_score"),
            host_prior.alias("host_prior"),
            path_prior.alias("path_prior"),
            F.when(F.col("blank"), 0.0).otherwise(posterior).alias("quality_score"),
            _sigmoid(F.col("toxic_odds")).alias("toxic_score"),
            (
                ~F.col("blank") & (posterior >= threshold) & (F.col("toxic_odds") < 0)
            ).alias("keep"),
        )
        return materialize(scores_df)
