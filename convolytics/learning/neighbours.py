"""Approximate k-nearest-neighbour search over the vectors of other fans in the same account.

A small account forms a single *cell* and is searched exactly. A large one is partitioned around
sampled pivots, as in an IVF index: each *candidate* is assigned to the cell of its nearest pivot,
and each *query* probes the cells of its nearest pivots. The probe count is calibrated per account
by searching all cells for a sample of queries and measuring how many are needed to reach the target
recall. Poorly clustered data therefore increases runtime rather than reducing recall. Cells of any
size are compared in tiles of bounded size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from convolytics.functions.vectors import is_nonzero_vector
from convolytics.learning.embeddings import filter_valid_vectors
from convolytics.learning.matrices import to_matrix, normalise_rows
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import top_n_per_group
from convolytics.schemas import PAIR_KEY, STAGE_KEY
from convolytics.sources.workspace import materialize

_ITEM_KEY = [*PAIR_KEY, "item"]
_CELL_KEY = ["model_name", "cell"]
_TILE_ROWS = 2_048
_PROBES = 256
_CELL_ASSIGNMENT_SCHEMA = "fan_id string, model_name string, item long, embedding array<float>, cell long, visit long"
_NEIGHBOUR_SCHEMA = (
    "fan_id string, model_name string, item long, visit long, "
    "neighbour_fan_id string, neighbour_item long, similarity double"
)


def find_similar_stages(
    vectors: DataFrame, width: int, count: int = 5, **options
) -> DataFrame:
    """Return up to ``count`` neighbours per stage, with their exact cosine similarity."""
    stages = filter_valid_vectors(vectors, width).withColumnRenamed("stage", "item")
    neighbours = find_similar_items(
        stages, stages, width, count, **options
    ).withColumns(
        {
            "stage": F.col("item").cast("int"),
            "neighbour_stage": F.col("neighbour_item").cast("int"),
        }
    )
    neighbour_cols = ["neighbour_rank", "neighbour_fan_id", "neighbour_stage"]
    return neighbours.select(*STAGE_KEY, *neighbour_cols, "similarity")


def find_similar_items(
    queries: DataFrame,
    candidates: DataFrame,
    width: int,
    count: int = 5,
    recall: float = 0.95,
    cell_size: int = 2_048,
) -> DataFrame:
    """Return up to ``count`` nearest candidates per query, from other fans of the same account.

    Both inputs need the pair key, an integer ``item`` that is unique within the pair, and an
    ``embedding``. Zero vectors are ignored. ``recall`` is the approximate fraction of true
    neighbours found in each account.
    """
    queries = _assign_single_cell(queries)
    candidates = _assign_single_cell(candidates)
    large_accounts = materialize(
        candidates.groupBy("model_name").count().filter(F.col("count") > cell_size)
    )
    if large_accounts.isEmpty():
        return _search_neighbours(queries, candidates, width, count)

    candidates = _cap_duplicate_vectors(candidates, count)
    num_cells = F.ceil(F.least(4 * F.col("count") / cell_size, F.sqrt("count")))
    pivots = _sample_per_account(
        lookup_join(candidates, large_accounts, ["model_name"], "left_semi"), num_cells
    )

    def assign_cells(df: DataFrame, probe_counts: DataFrame) -> DataFrame:
        to_route = lookup_join(
            df, probe_counts.toDF("model_name", "visits"), ["model_name"]
        )
        routed = _apply_per_tile(
            to_route,
            pivots,
            lambda a, b: _route_to_cells(a, b, width),
            _CELL_ASSIGNMENT_SCHEMA,
            whole=True,
        )
        return materialize(
            lookup_join(df, large_accounts, ["model_name"], "left_anti").unionByName(
                routed
            )
        )

    candidates = assign_cells(candidates, large_accounts.withColumn("count", F.lit(1)))
    sample_queries = _sample_per_account(
        lookup_join(queries, large_accounts, ["model_name"], "left_semi"),
        F.lit(_PROBES),
    )
    ground_truth = _search_neighbours(
        assign_cells(sample_queries, large_accounts), candidates, width, count
    )
    required_probes = ground_truth.groupBy("model_name").agg(
        F.ceil(F.percentile("visit", recall)).alias("visits")
    )
    required_probes = (
        large_accounts.drop("count")
        .join(required_probes, "model_name", "left")
        .fillna({"visits": 1})
    )
    neighbours = materialize(
        _search_neighbours(
            assign_cells(queries, materialize(required_probes)),
            candidates,
            width,
            count,
        )
    )

    # Fall back to searching all cells for queries whose probed cells had too few candidates.
    complete_keys = neighbours.filter(F.col("neighbour_rank") == count).select(
        *_ITEM_KEY
    )
    fallback = _search_neighbours(
        assign_cells(
            queries.join(complete_keys, _ITEM_KEY, "left_anti"), large_accounts
        ),
        candidates,
        width,
        count,
    )
    return neighbours.join(complete_keys, _ITEM_KEY, "left_semi").unionByName(fallback)


def _assign_single_cell(df: DataFrame) -> DataFrame:
    nonzero = df.filter(is_nonzero_vector("embedding"))
    cell_exprs = "0L AS cell", "1L AS visit"
    return nonzero.selectExpr(*PAIR_KEY, "CAST(item AS long)", "embedding", *cell_exprs)


def _sample_per_account(df: DataFrame, sample_size: Column) -> DataFrame:
    """Sample ``sample_size`` rows per account. The size may refer to the account's row ``count``."""
    hash_bucket = F.pmod(F.xxhash64(*_ITEM_KEY), "count")
    counts = materialize(df.groupBy("model_name").count())
    oversampled = lookup_join(df, counts, ["model_name"]).filter(
        hash_bucket < 2 * sample_size + 50
    )
    sampled = top_n_per_group(
        oversampled, ["model_name"], [hash_bucket, *_ITEM_KEY], sample_size, "n"
    )
    return materialize(sampled.select(*df.columns))


def _cap_duplicate_vectors(candidates: DataFrame, count: int) -> DataFrame:
    """Limit the number of candidates with the same direction, since pivots cannot separate them.

    Enough are kept to supply ``count`` neighbours even after excluding any one fan's vectors.
    """
    scale = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    direction = F.xxhash64(
        F.transform("embedding", lambda x: F.rint(x / F.col("scale") * 1e6))
    )
    with_direction = candidates.withColumn("scale", scale).withColumn(
        "direction", direction
    )
    per_fan = top_n_per_group(
        with_direction, [*PAIR_KEY, "direction"], ["item"], count, "n"
    )
    per_account = top_n_per_group(
        per_fan, ["model_name", "direction"], _ITEM_KEY, 2 * count, "n"
    )
    return materialize(per_account.select(*candidates.columns))


def _search_neighbours(
    queries: DataFrame, candidates: DataFrame, width: int, count: int
) -> DataFrame:
    tile_neighbours = _apply_per_tile(
        queries,
        candidates,
        lambda a, b: _find_tile_neighbours(a, b, width, count),
        _NEIGHBOUR_SCHEMA,
    )
    order = [F.desc("similarity"), "neighbour_fan_id", "neighbour_item"]
    return top_n_per_group(tile_neighbours, _ITEM_KEY, order, count, "neighbour_rank")


def _apply_per_tile(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    ddl: str,
    whole: bool = False,
) -> DataFrame:
    """Split both sides of each cell into bounded blocks and apply ``func`` to every block pair.

    If ``whole`` is set, the right side is not split.
    """
    num_blocks = F.ceil(F.count("*") / _TILE_ROWS)
    right_blocks = right.groupBy(*_CELL_KEY).agg(
        (F.least(num_blocks, F.lit(1)) if whole else num_blocks).alias("b")
    )
    grid = materialize(
        left.groupBy(*_CELL_KEY)
        .agg(num_blocks.alias("a"))
        .join(right_blocks, _CELL_KEY)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        tiled = lookup_join(df, grid, _CELL_KEY).withColumn(
            block_col, F.pmod(F.xxhash64(*_ITEM_KEY), block_col)
        )
        tiled = tiled.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )
        # Both sides share lineage, so re-alias the columns to make them distinct for the cogroup.
        return tiled.toDF(*tiled.columns).groupBy(*_CELL_KEY, "a", "b")

    return (
        group_by_tile(left, "a", "b")
        .cogroup(group_by_tile(right, "b", "a"))
        .applyInArrow(func, ddl)
    )


def _units(table: pa.Table, width: int) -> np.ndarray:
    return normalise_rows(to_matrix(table["embedding"], width))


def _sort_by_key(table: pa.Table) -> pa.Table:
    return table.sort_by([("fan_id", "ascending"), ("item", "ascending")])


def _route_to_cells(rows: pa.Table, pivots: pa.Table, width: int) -> pa.Table:
    """Replicate each row to the cells of its ``visits`` nearest pivots."""
    similarities = _units(rows, width) @ _units(_sort_by_key(pivots), width).T
    nearest_cells = np.argsort(-similarities, axis=1)[
        :, : rows["visits"].to_numpy().max(initial=1)
    ]
    row_idx, probe_idx = np.indices(nearest_cells.shape)
    replicated = rows.select([*_ITEM_KEY, "embedding"]).take(row_idx.ravel())
    return replicated.append_column("cell", [nearest_cells.ravel()]).append_column(
        "visit", [probe_idx.ravel() + 1]
    )


def _top_k_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` finite scores.

    Ties go to the lowest column index. Modifies ``scores`` in place.
    """
    rows = np.arange(len(scores))
    indices = [np.empty((2, 0), int)]
    for _ in range(min(count, scores.shape[1])):
        columns = scores.argmax(axis=1)
        indices.append(np.stack([rows, columns])[:, np.isfinite(scores[rows, columns])])
        scores[rows, columns] = -np.inf
    return tuple(np.hstack(indices))


def _find_tile_neighbours(
    queries: pa.Table, candidates: pa.Table, width: int, count: int
) -> pa.Table:
    """Return each query's nearest candidates in a tile, excluding those of the same fan."""
    candidates = _sort_by_key(candidates)
    query_vectors = _units(queries, width)
    candidate_vectors = _units(candidates, width)
    fan_ids = pa.chunked_array(
        [*queries["fan_id"].chunks, *candidates["fan_id"].chunks], pa.string()
    )
    fan_codes = fan_ids.combine_chunks().dictionary_encode().indices.to_numpy()
    scores = query_vectors @ candidate_vectors.T
    scores[fan_codes[: len(query_vectors), None] == fan_codes[len(query_vectors) :]] = (
        -np.inf
    )
    query_idx, candidate_idx = _top_k_columns(scores, count)
    return pa.table(
        {
            **{name: queries[name].take(query_idx) for name in (*_ITEM_KEY, "visit")},
            "neighbour_fan_id": candidates["fan_id"].take(candidate_idx),
            "neighbour_item": candidates["item"].take(candidate_idx),
            "similarity": (
                query_vectors[query_idx] * candidate_vectors[candidate_idx]
            ).sum(axis=1),
        }
    )
