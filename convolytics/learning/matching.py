"""Match new clusters to old ones to keep IDs stable, and detect splits and merges."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A cluster is split or merged when at least two others each overlap 1/N or more of its rows.
_SPLIT_MERGE_DIVISOR = 5


def max_weight_matching(weights: np.ndarray) -> dict[int, int]:
    """Match as many rows as possible to distinct columns, maximising the total weight.

    Uses the Hungarian algorithm (Kuhn, 1955): each row is assigned along a shortest augmenting
    path, with column potentials keeping reduced costs non-negative. Exact, and runs in cubic time.
    """
    num_rows, num_columns = weights.shape
    if num_rows > num_columns:
        return {row: column for column, row in max_weight_matching(weights.T).items()}
    matched_rows = np.full(num_columns, -1)
    potentials = np.zeros(num_columns, weights.dtype)
    for new_row in range(num_rows):
        distances = potentials - weights[new_row]
        predecessors = np.full(num_columns, -1)
        unvisited = np.ones(num_columns, bool)
        while (
            matched_rows[
                column := np.flatnonzero(unvisited)[distances[unvisited].argmin()]
            ]
            >= 0
        ):
            unvisited[column], costs = False, potentials - weights[matched_rows[column]]
            new_distances = distances[column] + costs - costs[column]
            shorter = unvisited & (new_distances < distances)
            distances[shorter], predecessors[shorter] = new_distances[shorter], column
        potentials[~unvisited] += distances[column] - distances[~unvisited]
        while predecessors[column] >= 0:
            matched_rows[column] = matched_rows[predecessors[column]]
            column = predecessors[column]
        matched_rows[column] = new_row
    return {int(row): column for column, row in enumerate(matched_rows) if row >= 0}


def assign_stable_ids(
    overlaps: dict[tuple[int, int], int], count: int, next_id: int
) -> list[int]:
    """Assign IDs to ``count`` new clusters, given row counts per (old ID, new cluster) pair.

    Maximises the number of rows that keep their ID. Unmatched clusters are numbered from
    ``next_id``.
    """
    old_ids = sorted({old_id for old_id, _ in overlaps})
    weights = [
        [overlaps.get((old_id, new), 0) for old_id in old_ids] for new in range(count)
    ]
    matches = max_weight_matching(
        np.array(weights, np.int64).reshape(count, len(old_ids))
    )
    unused_ids = iter(range(next_id, next_id + count))
    return [
        old_ids[matches[new]] if new in matches else next(unused_ids)
        for new in range(count)
    ]


def flag_splits_and_merges(overlaps: DataFrame) -> DataFrame:
    """Flag splits and merges from the ``overlap_count`` per ``old_cluster_id`` and ``cluster_id``.

    ``is_split`` is true if two or more new clusters each hold at least 20% of the old one, and
    ``is_merge`` if two or more old clusters each contribute at least 20% of the new one.
    """
    for flag, partition_key in ("is_split", "old_cluster_id"), (
        "is_merge",
        "cluster_id",
    ):
        window = Window.partitionBy(partition_key)
        overlap = F.col("overlap_count")
        is_large = (overlap > 0) & (
            _SPLIT_MERGE_DIVISOR * overlap >= F.sum(overlap).over(window)
        )
        overlaps = overlaps.withColumn(flag, is_large)
        overlaps = overlaps.withColumn(flag, F.count_if(flag).over(window) >= 2)
    return overlaps
