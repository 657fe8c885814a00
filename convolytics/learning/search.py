"""Exact cosine similarity search over all stage vectors for a batch of requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.vectors import is_nonzero_vector
from convolytics.learning.embeddings import filter_valid_vectors
from convolytics.learning.matrices import to_matrix, normalise_rows
from convolytics.operators.ordering import top_n_per_group
from convolytics.schemas import PAIR_KEY, STAGE_KEY
from convolytics.sources.tables import collect_bounded

_MAX_REQUESTS = 20_000
_HITS_SCHEMA = (
    "fan_id string, model_name string, stage int, request_id long, similarity double"
)


def _top_k_rows(
    matrix: np.ndarray, query_vector: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of the top ``count`` rows, breaking ties by lowest index.

    The fast matrix product can round differently for identical rows, so it is only used to build a
    shortlist, which is then rescored.
    """
    approx_scores = matrix @ query_vector
    threshold = (
        np.partition(approx_scores, -count)[-count] - 1e-9
        if len(approx_scores) > count
        else -np.inf
    )
    shortlist = np.flatnonzero(approx_scores >= threshold)
    exact_scores = (matrix[shortlist] * query_vector).sum(axis=1)
    top_indices = np.argsort(-exact_scores, kind="stable")[:count]
    return shortlist[top_indices], exact_scores[top_indices]


def search_stages(
    requests: DataFrame, vectors: DataFrame, log: DataFrame, width: int, count: int = 5
) -> DataFrame:
    """Return each request's most similar stages, applying its optional account and buyer filters.

    Requests are collected and sent to the executors, and each batch of vectors emits only its local
    top ``count`` hits per request.
    """
    request_rows = collect_bounded(
        requests, _MAX_REQUESTS, "search requests in one batch"
    )
    filters = [
        (row.request_id, row.model_name, row.buyers_only) for row in request_rows
    ]
    query_vectors = normalise_rows(
        np.array([row.embedding for row in request_rows]).reshape(-1, width)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by([(name, "ascending") for name in STAGE_KEY])
            matrix = normalise_rows(to_matrix(batch["embedding"], width))
            bought = batch["bought"].to_numpy(zero_copy_only=False)
            for (request_id, model_name, buyers_only), query_vector in zip(
                filters, query_vectors
            ):
                mask = bought | (not buyers_only)
                if model_name is not None:
                    in_account = pc.equal(batch["model_name"], model_name)
                    mask &= in_account.to_numpy(zero_copy_only=False)
                indices, similarities = _top_k_rows(matrix[mask], query_vector, count)
                hits = batch.select(STAGE_KEY).take(np.flatnonzero(mask)[indices])
                hits = hits.append_column(
                    "request_id", pa.array(np.full(len(indices), request_id))
                )
                yield hits.append_column("similarity", pa.array(similarities))

    buyers = (
        log.filter(messages.is_purchase())
        .select(*PAIR_KEY, F.lit(True).alias("bought"))
        .distinct()
    )
    candidates = (
        filter_valid_vectors(vectors, width)
        .filter(is_nonzero_vector("embedding"))
        .join(buyers, PAIR_KEY, "left")
        .fillna({"bought": False})
    )
    order = [F.desc("similarity"), *STAGE_KEY]
    top_hits = top_n_per_group(
        candidates.mapInArrow(search_batches, _HITS_SCHEMA),
        ["request_id"],
        order,
        count,
        "hit_rank",
    )
    return top_hits.select("request_id", "hit_rank", *STAGE_KEY, "similarity")
