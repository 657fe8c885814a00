"""Gibbs sampling of Chinese restaurant process seating arrangements, vectorized over dishes."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from convolytics.llm import arrays

TABLES_PER_CHUNK = 2_000_000

_EPSILON = 1e-300


class Seating(NamedTuple):
    """Table counts per dish (``tables``) and run-length encoded table sizes in dish order (``sizes``,
    with run lengths in ``times``). Even a dish with millions of tables has few distinct sizes.
    """

    tables: np.ndarray
    sizes: np.ndarray
    times: np.ndarray

    def customers(self) -> np.ndarray:
        """Return the number of customers per dish."""
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self.times),
            arrays.lengths_to_offsets(self.tables),
        )
        return arrays.reduce_lists(self.sizes * self.times, offsets)

    def in_parts(self, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the dish index and size of every table, in chunks of at most ``limit`` tables."""
        dish_offsets = arrays.lengths_to_offsets(self.tables)
        run_offsets = arrays.lengths_to_offsets(self.times)
        for start in range(0, dish_offsets[-1], limit):
            table_counts, run_lengths = (
                np.diff(offsets.clip(start, start + limit))
                for offsets in (dish_offsets, run_offsets)
            )
            yield arrays.parent_indices(table_counts), np.repeat(
                self.sizes, run_lengths
            )


def init_seating(customers: np.ndarray, discount: float) -> Seating:
    """Build an initial seating whose table counts follow the process's asymptotic power law."""
    table_counts = np.ceil(customers**discount).astype(np.int64)
    sizes = np.column_stack([customers - table_counts + 1, np.ones_like(table_counts)])
    run_lengths = np.column_stack([table_counts > 0, table_counts - 1])
    return Seating(table_counts, sizes[run_lengths > 0], run_lengths[run_lengths > 0])


def _allocate_to_tables(
    amounts: np.ndarray,
    weights: np.ndarray,
    table_counts: np.ndarray,
    rng: np.random.Generator,
    cap_at_weight: bool = False,
) -> np.ndarray:
    """Sample an allocation of each dish's amount to its tables by repeated binomial splitting."""
    cum_weights = np.append(0, np.cumsum(weights))
    offsets = arrays.lengths_to_offsets(table_counts)
    allocations = np.zeros(len(weights), np.int64)
    low = offsets[:-1]
    high = offsets[1:]
    while len(low):
        is_leaf = high - low == 1
        allocations[low[is_leaf]] = amounts[is_leaf]
        pending = np.flatnonzero(~is_leaf & (amounts > 0))
        low = low[pending]
        high = high[pending]
        amounts = amounts[pending]
        middle = (low + high) // 2
        left = cum_weights[middle] - cum_weights[low]
        right = cum_weights[high] - cum_weights[middle]
        left_amounts = rng.binomial(
            amounts, (left + _EPSILON) / (left + right + 2 * _EPSILON)
        )
        if cap_at_weight:
            left_amounts = np.clip(left_amounts, amounts - right, left)
        low = np.concatenate([low, middle])
        high = np.concatenate([middle, high])
        amounts = np.concatenate([left_amounts, amounts - left_amounts])
    return allocations


class _ChunkedAllocator:
    """Allocates each dish's amount across all of its tables by weight, one chunk at a time."""

    def __init__(
        self, amounts: np.ndarray, weights: np.ndarray, table_counts: np.ndarray
    ):
        self.amounts = amounts
        self.weights = weights
        self.tables = table_counts

    def shares(
        self, dish_ids: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the next chunk's allocations. Integer weights are table sizes and act as caps."""
        cap_at_weight = weights.dtype.kind == "i"
        num_dishes = len(self.amounts)
        table_counts = np.bincount(dish_ids, minlength=num_dishes)
        chunk_weights = np.bincount(dish_ids, weights, num_dishes).astype(weights.dtype)
        self.tables, self.weights = self.tables - table_counts, np.maximum(
            self.weights - chunk_weights, 0
        )
        amounts = self.amounts.copy()
        for dish in np.flatnonzero((table_counts > 0) & (self.tables > 0)):
            split_weights = np.array([chunk_weights[dish], self.weights[dish]])
            amounts[dish] = _allocate_to_tables(
                amounts[[dish]], split_weights, np.array([2]), rng, cap_at_weight
            )[0]
        amounts *= table_counts > 0
        self.amounts = self.amounts - amounts
        return _allocate_to_tables(amounts, weights, table_counts, rng, cap_at_weight)


def _sample_stayers(
    seating: Seating, customers: np.ndarray, discount: float, seed: int, limit: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, each table's dish and remaining customer count, then the indices and
    weights of the tables that movers may join. The output is deterministic for a given seed.
    """
    rng = np.random.default_rng(seed)
    current_customers = seating.customers()
    removal_allocator = _ChunkedAllocator(
        np.maximum(current_customers - customers, 0), current_customers, seating.tables
    )
    for dish_ids, sizes in seating.in_parts(limit):
        if removal_allocator.amounts.any():
            sizes = sizes - removal_allocator.shares(dish_ids, sizes, rng)
        stayers = rng.binomial(sizes, 0.5)
        joinable = np.flatnonzero(stayers)
        weights = rng.standard_gamma(sizes[joinable] - discount)
        yield dish_ids, np.where(
            (stayers == 0) & (sizes > 1), sizes, stayers
        ), joinable, weights


def _table_size_histogram(dish_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.lexsort((sizes, dish_ids))
    offsets = arrays.run_offsets(dish_ids, sizes[order])
    return np.array(
        [dish_ids[offsets[:-1]], sizes[order[offsets[:-1]]], np.diff(offsets)]
    )


def resample_seating(
    seating: Seating,
    customers: np.ndarray,
    new_table_weight: np.ndarray | float,
    discount: float,
    rng: np.random.Generator,
    chunk_size: int = TABLES_PER_CHUNK,
) -> Seating:
    """Run one blocked Gibbs sweep, given each dish's ``new_table_weight``.

    Each customer stays or moves with equal probability. A table with at least one stayer draws its
    weight from Gamma(size - discount). Given these weights, each mover independently joins such a
    table or opens a new one. A shared table with no stayers is left unchanged, which keeps the
    sweep reversible. If a dish's ``customers`` count has changed, surplus customers are first
    removed at random, and new customers are treated as movers.

    With more than ``chunk_size`` tables, the sweep makes two chunked passes: one to sum the weights
    and one to assign the movers. This bounds memory use without changing the distribution.
    """
    sample_chunks = partial(
        _sample_stayers, seating, customers, discount, rng.integers(2**63), chunk_size
    )
    num_dishes = len(customers)
    is_single_chunk = seating.tables.sum() <= chunk_size
    chunks = list(sample_chunks()) if is_single_chunk else sample_chunks()
    movers = customers
    join_weight = np.zeros(num_dishes)
    joinable_counts = np.zeros(num_dishes, np.int64)
    for dish_ids, sizes, joinable, weights in chunks:
        movers = movers - arrays.sum_by_index(dish_ids, sizes, num_dishes)
        join_weight += np.bincount(dish_ids[joinable], weights, num_dishes)
        joinable_counts += np.bincount(dish_ids[joinable], minlength=num_dishes)
    new_table_weight = np.maximum(new_table_weight, _EPSILON)
    new_tables = rng.binomial(
        movers, new_table_weight / (new_table_weight + join_weight)
    )

    allocator = _ChunkedAllocator(movers - new_tables, join_weight, joinable_counts)
    new_table_dishes = np.flatnonzero(new_tables)
    runs = [np.zeros((3, 0), np.int64)]
    for dish_ids, sizes, joinable, weights in (
        chunks if is_single_chunk else sample_chunks()
    ):
        sizes[joinable] += allocator.shares(dish_ids[joinable], weights, rng)
        dish_ids = dish_ids[sizes > 0]
        sizes = sizes[sizes > 0]
        runs.append(
            [dish_ids, sizes, np.ones_like(sizes)]
            if is_single_chunk
            else _table_size_histogram(dish_ids, sizes)
        )
    runs = np.hstack(
        [
            *runs,
            [
                new_table_dishes,
                np.ones_like(new_table_dishes),
                new_tables[new_table_dishes],
            ],
        ]
    )
    dish_ids, sizes, run_lengths = runs.take(np.argsort(runs[0], kind="stable"), axis=1)
    return Seating(
        arrays.sum_by_index(dish_ids, run_lengths, num_dishes), sizes, run_lengths
    )
