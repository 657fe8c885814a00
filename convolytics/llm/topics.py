"""Unsupervised topic clustering with spherical k-means (Dhillon and Modha, 2001).

Each document is represented as a set of hashed words, weighted by inverse document frequency
(IDF). Texts are read once; every later pass scans only those sets, for all documents, and collects
one sum per topic and hash bucket. Sums are integers, so results do not depend on partitioning.

Fitting starts with several times as many clusters as topics and then merges the closest ones, so
that a topic is not missed because it had no initial centroid.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.llm.scratch import Scratch
from convolytics.sources.workspace import materialize

_SLOTS, _STRIPE = 1 << 15, 1 << 10
# Each cluster's sums are followed by one stripe that holds its token count.
_ROW_WIDTH = _SLOTS + _STRIPE
_STRIPES_SCHEMA = "stripe long, sums array<long>"
_SEEDS_PER_TOPIC = 4
# The L2 norm of a document vector, in the fixed-point units that are summed.
_FIXED_POINT_SCALE = 1 << 16
_SLICE_WORDS = 1 << 14
# A task emits all its partial sums however small its input, so it should read at least this much.
_TOKENS_PER_TASK = 5_000_000


class _Bags(NamedTuple):
    """Hashed bags of words for a batch of documents. Document i has ``counts[i]`` entries."""

    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Bags":
        data, lengths = arrays.from_binary_array(column.cast(pa.large_binary()))
        return cls(data.view(np.uint16), lengths // 2)

    def vectors(self, idf: np.ndarray) -> np.ndarray:
        """Return word weights, scaled so each document vector has norm ``_FIXED_POINT_SCALE``."""
        weights = idf[self.slots]
        norms = np.sqrt(
            arrays.reduce_lists(weights**2, arrays.lengths_to_offsets(self.counts))
        )
        return np.ceil(
            _FIXED_POINT_SCALE * weights / np.repeat(norms, self.counts)
        ).astype(np.int64)

    def nearest(self, centroid_weights: np.ndarray) -> np.ndarray:
        """Return the highest-scoring cluster for each document. Ties go to the lowest index."""
        offsets = arrays.lengths_to_offsets(self.counts)
        labels = np.zeros(len(self.counts), np.int64)
        for row in np.flatnonzero(self.counts):
            labels[row] = (
                centroid_weights.take(self.slots[offsets[row] : offsets[row + 1]], 0)
                .sum(0)
                .argmax()
            )
        return labels


class _Corpus(NamedTuple):
    """The bags of words of all documents with tokens, and the number of tasks to use per pass."""

    bags: DataFrame
    tasks: int


def _build_bags_of_words(batch: pa.RecordBatch) -> list:
    words = texts.split_words(batch["text"], texts.ALPHANUMERIC)
    keys = np.sort(
        arrays.parent_indices(words.counts) * _SLOTS
        + (words.hashes() % _SLOTS).view(np.int64)
    )
    rows, slots = np.divmod(keys[arrays.run_start_mask(keys)], _SLOTS)
    lengths = 2 * np.bincount(rows, minlength=len(batch))
    bags = arrays.to_binary_array(slots.astype(np.uint16).view(np.uint8), lengths)
    return [words.counts, bags.cast(pa.binary())]


def _to_stripes(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    sums = sums.reshape(-1, _STRIPE)
    nonzero_stripes = np.flatnonzero(sums.any(axis=1))
    stripe_sums = arrays.to_list_array(
        sums[nonzero_stripes].ravel(), np.full(len(nonzero_stripes), _STRIPE)
    )
    yield pa.record_batch({"stripe": nonzero_stripes, "sums": stripe_sums})


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        values = batch["sums"].flatten().to_numpy().reshape(-1, _STRIPE)
        for stripe, row in zip(batch["stripe"].to_pylist(), values):
            sums[stripe] = sums.get(stripe, 0) + row
    if sums:
        yield pa.record_batch({"stripe": list(sums), "sums": list(sums.values())})


def _compute_cluster_sums(
    corpus: _Corpus,
    num_clusters: int,
    assign: Callable[[_Bags], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the summed word weights and token count of every non-empty cluster in one pass.

    ``assign`` returns each document's cluster and each word's weight.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_clusters * _ROW_WIDTH, np.int64)
        for batch in batches:
            for rows in arrays.split_by_weight(
                texts.byte_lengths(batch["bag"]), 2 * _SLICE_WORDS
            ):
                bags = _Bags.of(batch["bag"][rows])
                labels, weights = assign(bags)
                np.add.at(
                    sums,
                    np.repeat(labels * _ROW_WIDTH, bags.counts) + bags.slots,
                    weights,
                )
                np.add.at(
                    sums,
                    labels * _ROW_WIDTH + _SLOTS,
                    batch["n_tokens"][rows].to_numpy(),
                )
        return _to_stripes(sums)

    stripes_df = corpus.bags.coalesce(corpus.tasks).mapInArrow(
        aggregate_partition, _STRIPES_SCHEMA
    )
    stripes_df = stripes_df.repartition("stripe").coalesce(corpus.tasks)
    totals, sums = stripes_df.mapInArrow(
        _sum_stripes, _STRIPES_SCHEMA
    ).toArrow(), np.zeros((num_clusters, _ROW_WIDTH))
    flat_indices = arrays.concat_ranges(
        totals["stripe"].to_numpy() * _STRIPE, np.full(len(totals), _STRIPE)
    )
    sums.flat[flat_indices] = arrays.from_list_array(totals["sums"])[0]
    sums = sums[sums[:, _SLOTS] > 0]
    return sums[:, :_SLOTS], sums[:, _SLOTS]


def _compute_centroid_weights(sums: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each word's contribution to the cosine with each centroid, up to a common factor."""
    centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return np.ascontiguousarray((centroids * idf).T, np.float32)


def _refine_clusters(
    corpus: _Corpus, sums: np.ndarray, idf: np.ndarray, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run up to ``passes`` k-means iterations, stopping early on convergence."""
    for _ in range(passes):
        centroid_weights, previous_sums = _compute_centroid_weights(sums, idf), sums
        sums, token_counts = _compute_cluster_sums(
            corpus,
            len(sums),
            lambda bags, weights=centroid_weights: (
                bags.nearest(weights),
                bags.vectors(idf),
            ),
        )
        if np.array_equal(sums, previous_sums):
            break
    return sums, token_counts


def _merge_clusters(sums: np.ndarray, topics: int) -> np.ndarray:
    """Greedily merge the pair that loses the least total cosine similarity until ``topics`` remain."""
    while len(sums) > topics:
        gram = sums @ sums.T
        squared_norms, (a, b) = gram.diagonal(), np.triu_indices(len(sums), 1)
        merged_norms = np.sqrt(squared_norms[a] + squared_norms[b] + 2 * gram[a, b])
        best = np.argmin(
            np.sqrt(squared_norms[a]) + np.sqrt(squared_norms[b]) - merged_norms
        )
        pair = [a[best], b[best]]
        sums = np.vstack([np.delete(sums, pair, axis=0), sums[pair].sum(axis=0)])
    return sums


def _fit_topics(
    corpus: _Corpus, topics: int, passes: int, least_size: float
) -> np.ndarray:
    """Fit the topics and return their centroid weights, ordered from largest topic to smallest."""
    doc_freqs, _ = _compute_cluster_sums(
        corpus, 1, lambda bags: (np.zeros_like(bags.counts), 1)
    )
    if not len(doc_freqs):
        return np.zeros((_SLOTS, 1), np.float32)
    idf = np.log((corpus.bags.count() + 1) / (doc_freqs[0] + 0.5))

    seeds_df = corpus.bags.orderBy(F.xxhash64("doc_id"), "bag").limit(
        _SEEDS_PER_TOPIC * topics
    )
    seeds = _Bags.of(seeds_df.toArrow()["bag"].combine_chunks())
    sums = np.zeros((len(seeds.counts), _SLOTS))
    sums[arrays.parent_indices(seeds.counts), seeds.slots] = seeds.vectors(idf)
    sums, _ = _refine_clusters(corpus, sums, idf, passes)
    sums, token_counts = _refine_clusters(
        corpus, _merge_clusters(sums, topics), idf, passes
    )
    order = np.argsort(-token_counts, kind="stable")
    return _compute_centroid_weights(
        sums[order[token_counts[order] * topics >= least_size * token_counts.sum()]],
        idf,
    )


def assign_topics(
    docs: DataFrame,
    *extra_cols: Column | str,
    topics: int = 8,
    passes: int = 3,
    least_size: float = 0.25,
) -> DataFrame:
    """Fit topics on all rows and return ``doc_id``, ``extra_cols``, ``n_tokens`` and ``topic``.

    Tokens are runs of letters and digits. At most ``topics`` topics are numbered from 0, largest
    first; ``passes`` limits the k-means iterations before and after clusters are merged. Texts with
    the same words get the same topic regardless of word order, and ties go to the lower number.

    A cluster with less than ``least_size`` times an equal share of the tokens is dropped, and its
    texts are assigned to the nearest topic. Otherwise, rebalancing by topic would overweight every
    small cluster of duplicates.

    A null text or one without tokens gets a null topic. Duplicate rows are preserved and each is
    counted, rows with a null ``doc_id`` are kept, and empty input returns no rows. Each text is
    processed whole by one task, using memory proportional to its length.
    """
    if topics < 1 or passes < 1 or not 0 <= least_size <= 1:
        raise ValueError(
            "A topic and a pass are needed, and the least size must lie in [0, 1]"
        )
    with Scratch(docs.sparkSession) as scratch:
        tokenized_df = texts.map_texts(
            texts.select_documents(docs, *extra_cols),
            _build_bags_of_words,
            "n_tokens long, _bag binary",
        )
        stored_df = scratch.store(tokenized_df)
        bags_df = stored_df.filter("n_tokens > 0").select(
            "doc_id", "n_tokens", F.col("_bag").alias("bag")
        )
        (total_tokens,) = bags_df.agg(F.zeroifnull(F.sum("n_tokens"))).first()
        centroid_weights = _fit_topics(
            _Corpus(bags_df, 1 + total_tokens // _TOKENS_PER_TASK),
            topics,
            passes,
            least_size,
        )

        @F.arrow_udf("int")
        def predict_topic(column: pa.Array) -> pa.Array:
            bags = _Bags.of(column)
            return pa.array(
                bags.nearest(centroid_weights), pa.int32(), bags.counts == 0
            )

        return materialize(
            stored_df.withColumn("topic", predict_topic("_bag")).drop("_bag")
        )
