"""Approximate nearest neighbours by cosine similarity, with a pruned proximity graph per shard."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.llm import arrays
from convolytics.llm.graphs import BATCH_SIZE, GraphParams, beam_search, build_graph
from convolytics.operators.joins import lookup_join, repartition_by_keys
from convolytics.sources.workspace import materialize

# Target size of a shard's vectors and edges. Building its graph takes about 4x as much memory.
SHARD_BYTES = 128 << 20

# Split small tables into more shards than memory requires, so their graphs are built in parallel.
_SMALL_SHARD_ROWS, _SMALL_SHARDS = 10_000, 64
_INDEX_SCHEMA = (
    "width int, shard long, node int, vec_ids array<long>, embedding array<double>, "
    "edges array<int>, is_entry boolean"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, shard_recall double"
_RECALL_PROBES = 64
_TIE_TOLERANCE = 1e-12


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, and add its dimension as ``width``."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        typed_df.filter(is_finite & is_nonzero)
        .dropna()
        .withColumn("width", F.size("embedding"))
    )


def _assign_shards(vectors: DataFrame, rows_per_shard: Column) -> DataFrame:
    """Shard each width by id hash, up to about ``rows_per_shard`` each; equal vectors spread too."""
    min_shards = F.least(F.ceil(F.count("*") / _SMALL_SHARD_ROWS), F.lit(_SMALL_SHARDS))
    n_shards = F.greatest(F.ceil(F.count("*") / rows_per_shard), min_shards).alias(
        "shards"
    )
    joined_df = lookup_join(
        vectors, materialize(vectors.groupBy("width").agg(n_shards)), ["width"]
    )
    return joined_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    ).drop("shards")


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_list_array(column)[0].reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors scaled by a power of two (exact, and avoids overflow) and their L2 norms."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _build_shard_index(table: pa.Table, graph_params: GraphParams) -> pa.Table:
    vectors, row_nodes = np.unique(
        _to_matrix(table["embedding"]), axis=0, return_inverse=True
    )
    row_nodes, vec_ids = np.unique(
        [row_nodes.ravel(), table["vec_id"].to_numpy()], axis=1
    )
    edges, entry_points = build_graph(
        np.divide(*_rescale_vectors(vectors)), graph_params
    )
    nodes = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "width": table["width"][: len(nodes)],
            "shard": table["shard"][: len(nodes)],
            "node": nodes,
            "vec_ids": arrays.to_list_array(vec_ids, np.bincount(row_nodes)),
            "embedding": arrays.to_list_array(vectors.ravel(), np.full(*vectors.shape)),
            "edges": arrays.to_list_array(
                edges[edges >= 0].astype(np.int32), (edges >= 0).sum(axis=1)
            ),
            "is_entry": np.isin(nodes, entry_points),
        }
    )


def build_index(
    vectors: DataFrame,
    graph_params: GraphParams = GraphParams(),
    shard_rows: int | None = None,
) -> DataFrame:
    """Index all valid ``(vec_id, embedding)`` rows as a savable DataFrame with one row per node.

    Identical vectors in a shard are deduplicated into one node. Rows with a null id are dropped, as
    are vectors that are null, empty or zero or that have null or non-finite components. An id with
    two different vectors is indexed, and may be returned, under both. Empty input returns an empty
    index.

    Every query searches every shard, so shards grow to ``SHARD_BYTES``, or ``shard_rows`` if set.
    """
    row_bytes = 8 * (F.col("width") + 2 * graph_params.degree)
    sharded_df = _assign_shards(
        _filter_valid_vectors(vectors),
        F.lit(shard_rows) if shard_rows else SHARD_BYTES / row_bytes,
    )
    shards = repartition_by_keys(sharded_df, "width", "shard").groupBy("width", "shard")
    return materialize(
        shards.applyInArrow(
            lambda table: _build_shard_index(table, graph_params), _INDEX_SCHEMA
        )
    )


class _ShardSearcher:
    """Runs nearest neighbour searches against one shard's in-memory graph."""

    def __init__(self, nodes: pa.Table, k: int):
        nodes = nodes.sort_by("node")
        self._k = k
        self._vectors, self._norms = _rescale_vectors(_to_matrix(nodes["embedding"]))
        self._units = self._vectors / self._norms
        self._entries = np.flatnonzero(nodes["is_entry"].to_numpy())
        self._vec_ids, id_counts = arrays.from_list_array(nodes["vec_ids"])
        self._first_copy = arrays.lengths_to_offsets(id_counts)
        self._copies = np.minimum(id_counts, k + 1)
        targets, degrees = arrays.from_list_array(nodes["edges"])
        self._edges = np.full((len(nodes), max(degrees.max(), 1)), -1)
        self._edges[np.arange(self._edges.shape[1]) < degrees[:, None]] = targets

    def _beams(self, queries: np.ndarray, width: int) -> np.ndarray:
        unit_queries = np.divide(*_rescale_vectors(queries))
        return beam_search(
            self._units, self._edges, self._entries, unit_queries, width
        )[0]

    def calibrate(
        self, probes: np.ndarray, width: int, target_recall: float
    ) -> tuple[int, float]:
        """Widen the beam until it reaches the target recall, measured against brute force."""
        similarities = np.divide(*_rescale_vectors(probes)) @ self._units.T
        n_expected = min(self._k + 1, len(self._units))
        threshold = (
            np.partition(similarities, -n_expected, axis=1)[:, [-n_expected]]
            - _TIE_TOLERANCE
        )
        while True:
            beams = self._beams(probes, width)
            is_hit = (np.take_along_axis(similarities, beams, axis=1) >= threshold) & (
                beams >= 0
            )
            recall = np.minimum(is_hit.sum(axis=1), n_expected).mean() / n_expected
            if recall >= target_recall or width >= len(self._units):
                return width, recall
            width *= 2

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, width: int
    ) -> list[np.ndarray]:
        """Return query id, vector id and exact cosine for the top k rows in each query's beam."""
        beams = self._beams(queries, width)
        scaled, norms = _rescale_vectors(queries)
        cosines = [(self._vectors[nodes] * scaled).sum(axis=1) for nodes in beams.T]
        cosines = np.transpose(cosines) / (self._norms[beams, 0] * norms)
        query_idx, beam_idx = np.nonzero(beams >= 0)
        node_ids = beams[query_idx, beam_idx]
        vec_ids = self._vec_ids[
            arrays.concat_ranges(self._first_copy[node_ids], self._copies[node_ids])
        ]
        query_idx, scores = (
            np.repeat(c, self._copies[node_ids])
            for c in (query_idx, cosines[query_idx, beam_idx])
        )

        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        order = order[
            arrays.concat_ranges(0, np.diff(arrays.run_offsets(query_idx[order])))
            < self._k
        ]
        return [query_ids[query_idx[order]], vec_ids[order], scores[order]]


def _split_shard_stream(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, Iterator[pa.Table]]]:
    """Group a sorted stream into each shard's nodes, then its queries, across Arrow batches."""

    def iter_keyed_chunks() -> Iterator[tuple[list, pa.Table]]:
        for table in map(pa.table, batches):
            keys = [table[name].to_numpy() for name in ("width", "shard", "is_query")]
            offsets = arrays.run_offsets(*keys).tolist()
            for start, end in zip(offsets, offsets[1:]):
                yield [key[start] for key in keys], table[start:end]

    for (*_, is_query), group in groupby(iter_keyed_chunks(), itemgetter(0)):
        yield is_query, map(itemgetter(1), group)


def _search_block(
    searcher: _ShardSearcher, block: pa.Table, beam: int, target_recall: float
) -> pa.RecordBatch:
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["embedding"])
    width, measured_recall = searcher.calibrate(
        vectors[:_RECALL_PROBES], beam, target_recall
    )
    slices = arrays.split_by_weight(np.ones(len(ids), int), BATCH_SIZE)
    results = [
        searcher.nearest(ids[batch_slice], vectors[batch_slice], width)
        for batch_slice in slices
    ]
    columns = [np.concatenate(column) for column in zip(*results)]
    names = ["query_id", "vec_id", "score", "shard_recall"]
    return pa.record_batch([*columns, np.full(len(columns[0]), measured_recall)], names)


def _rebatch(chunks: Iterable[pa.Table], size: int) -> Iterator[pa.Table]:
    """Regroup the chunks into tables of ``size`` rows; the last table may be smaller."""
    buffer = None
    for chunk in chunks:
        buffer = chunk if buffer is None else pa.concat_tables([buffer, chunk])
        while len(buffer) > size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 64,
    target_recall: float = 0.97,
    block_rows: int = 20_000,
) -> DataFrame:
    """Find each valid query's ``k`` approximate nearest neighbours, excluding its own ``vec_id``.

    The index is shuffled once. Each task loads a shard's graph and streams the queries of the same
    width through it in blocks. The beam widens until it reaches ``target_recall`` on a sample of
    each block, measured against brute force. Returns ``query_id``, a 1-based ``rank``, ``vec_id``,
    the exact cosine similarity as ``score``, and the ``shard_recall`` measured for the shard and
    block that produced the row. Ties are broken by the smaller id. A query id with several vectors
    of the same width uses the lexicographically smallest.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_query, chunks in _split_shard_stream(batches):
            if not is_query:
                searcher = _ShardSearcher(pa.concat_tables(chunks), k)
                continue
            for block in _rebatch(chunks, block_rows):
                yield _search_block(searcher, block, max(beam, k + 1), target_recall)

    queries = (
        _filter_valid_vectors(queries)
        .groupBy("width", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    shard_queries_df = lookup_join(
        queries, materialize(index.select("width", "shard").distinct()), ["width"]
    )
    combined_df = index.unionByName(shard_queries_df, allowMissingColumns=True)
    candidates_df = (
        repartition_by_keys(
            combined_df.withColumn("is_query", F.isnull("node")), "width", "shard"
        )
        .sortWithinPartitions("width", "shard", "is_query", F.xxhash64("vec_id"))
        .mapInArrow(search_partition, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "shard_recall"
    )
    return ranked_df.filter(F.col("rank") <= k)
