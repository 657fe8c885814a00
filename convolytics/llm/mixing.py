"""Sample a corpus so that its token shares match targets along several dimensions at once.

Tokens are aggregated per *cell*, one combination of values such as source, language and topic.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), then scales the cells to each
dimension's targets in turn until all are met. A cell's weight is the sampling probability of each
of its documents.

The last dimension may have high cardinality, such as the hosts of a crawl. The cells therefore stay
in a DataFrame with one row per value of that dimension, and each task scales its own rows to their
quotas. A sweep collects only the totals per *stratum*, a combination of the other dimensions.
"""

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.errors import InputError
from convolytics.llm import arrays
from convolytics.llm.scratch import Scratch
from convolytics.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from convolytics.sources.tables import create_literal_df
from convolytics.sources.workspace import materialize

_MAX_SWEEPS, _TOLERANCE = 500, 1e-9
_SHARE_TOLERANCE = 1e-3
# Stop early if the error is still above _STALLED times its value from _PATIENCE sweeps ago.
_PATIENCE, _STALLED = 10, 0.9
_MAX_STEP = 4
# Nested dimensions converge slowly, so the strata are also raked on the driver between sweeps.
_MAX_LOCAL_ITERATIONS = 2_000
_CELLS_SCHEMA = "_stratum int, tokens long, probability double"
_HASH_RANGE = 1 << 53


class Within(NamedTuple):
    """A target that applies an exponent to the shares within each value of a parent dimension.

    Use it for nested dimensions. If each topic belongs to one language, an exponent over all topics
    would also determine the language shares and conflict with the language target.
    """

    dimension: str
    exponent: float


Target = Mapping | float | Within


def _scale_to_quotas(
    tokens: np.ndarray, weights: np.ndarray, group_ids: np.ndarray, quotas: np.ndarray
) -> np.ndarray:
    """Scale the weights into probabilities, capped at 1, that meet each group's token quota."""
    is_capped = np.zeros(len(tokens), bool)
    while True:
        remaining = np.maximum(
            quotas - np.bincount(group_ids, tokens * is_capped, len(quotas)), 0
        )
        weighted = np.bincount(group_ids, tokens * weights * ~is_capped, len(quotas))
        scales = np.divide(
            remaining, weighted, np.zeros(len(quotas)), where=weighted > 0
        )
        probabilities = np.where(is_capped, 1, weights * scales[group_ids])
        if not (probabilities > 1).any():
            return probabilities
        is_capped |= probabilities > 1


def _steps(
    uncapped: np.ndarray,
    capped: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute stratum weight multipliers that would meet all but the last dimension's quotas."""
    factors = np.ones(len(uncapped))
    bound = _MAX_STEP ** len(margins)
    for _ in range(_MAX_LOCAL_ITERATIONS):
        previous = factors
        for codes, quotas in margins:
            remaining = quotas - np.bincount(codes, capped)
            weighted = np.bincount(codes, uncapped * factors)
            steps = np.divide(
                remaining,
                weighted,
                np.where(remaining < 0, 0.0, 1.0),
                where=weighted > 0,
            )
            factors = factors * steps.clip(1 / _MAX_STEP, _MAX_STEP)[codes]
        if factors.max() >= bound or factors.min() <= 1 / bound:
            return factors.clip(1 / bound, bound)
        if np.abs(factors - previous).max() < _TOLERANCE:
            break
    return factors


def rake(
    estimate_tokens: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Fit stratum weights to margins, given per dimension as (stratum codes, quota per code).

    ``estimate_tokens`` scales the last dimension under the given weights. It returns each stratum's
    expected tokens from uncapped cells and from cells capped at probability 1, which a higher
    weight cannot increase. Conflicting quotas raise a warning, and the last dimension's quotas are
    then matched most closely.
    """
    weights = np.prod(
        [quotas[codes] > 0 for codes, quotas in margins], axis=0, dtype=float
    )
    max_errors = []
    for _ in range(_MAX_SWEEPS):
        uncapped, capped = estimate_tokens(weights)
        errors = [
            (np.bincount(c, uncapped + capped) - q) / max(q.sum(), 1)
            for c, q in margins
        ]
        max_errors.append(np.abs(np.concatenate(errors)).max())
        has_stalled = (
            len(max_errors) > _PATIENCE
            and max_errors[-1] > _STALLED * max_errors[-1 - _PATIENCE]
        )
        if max_errors[-1] < _TOLERANCE or has_stalled:
            break
        weights = weights * _steps(uncapped, capped, margins)
    if max_errors[-1] > _SHARE_TOLERANCE:
        message = (
            f"The targets cannot all be met; a share is off by {max_errors[-1]:.1%}"
        )
        warnings.warn(message, stacklevel=2)
    return weights


def _dictionary_encode(column: pa.Array) -> tuple[np.ndarray, list]:
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary.to_pylist()


def _compute_margin(
    column: pa.Array, tokens: np.ndarray, target: Mapping | float, budget: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one dimension's stratum codes and each code's quota, capped at its token supply."""
    codes, categories = _dictionary_encode(column)
    supply = np.bincount(codes, tokens)
    if isinstance(target, Mapping):
        shares = np.array([target.get(category, 0) for category in categories], float)
    else:
        shares = supply**target
    single_group = np.zeros(len(supply), int), np.array([budget])
    return codes, supply * _scale_to_quotas(supply, shares / supply, *single_group)


def _compute_nested_margin(
    column: pa.Array,
    tokens: np.ndarray,
    exponent: float,
    parent_margin: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a margin by splitting each parent quota among its children using the exponent."""
    codes, (parent_codes, parent_quotas) = _dictionary_encode(column)[0], parent_margin
    (parents, children), pair_ids = np.unique(
        [parent_codes, codes], axis=1, return_inverse=True
    )
    supply = np.bincount(pair_ids.ravel(), tokens)
    quotas = supply * _scale_to_quotas(
        supply, supply ** (exponent - 1), parents, parent_quotas
    )
    return codes, np.bincount(children, quotas)


def _compute_margins(
    strata: pa.Table, targets: Mapping[str, Target], budget: float
) -> list:
    tokens = strata["tokens"].to_numpy()
    stratum_keys = strata["_names"].combine_chunks()

    def get_margin(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = stratum_keys.field(name)
        target = targets[name]
        if isinstance(target, Within):
            return _compute_nested_margin(
                column, tokens, target.exponent, get_margin(target.dimension)
            )
        return _compute_margin(column, tokens, target, budget)

    return [get_margin(name) for name in targets]


def _with_target_shares(values_df: DataFrame, target: Mapping | float) -> DataFrame:
    if not isinstance(target, Mapping):
        return values_df.withColumn("share", F.pow("supply", F.lit(float(target))))
    value_type = values_df.schema["_value"].dataType["name"].dataType.simpleString()
    shares_df = create_literal_df(
        values_df.sparkSession, target.items(), f"name {value_type}, share double"
    )
    shares_df = shares_df.select(F.struct("name").alias("_value"), "share")
    return values_df.join(shares_df, "_value", "left").fillna({"share": 0.0})


def _with_token_quotas(values_df: DataFrame, budget: float) -> DataFrame:
    """Allocate the budget by ``share``, redistributing any excess over a value's ``supply``."""
    scale = 0.0
    while True:
        is_capped = F.col("share") * scale > F.col("supply")
        remaining = budget - F.zeroifnull(F.sum(F.when(is_capped, F.col("supply"))))
        uncapped_shares = F.sum(F.when(~is_capped, F.col("share")))
        (next_scale,) = values_df.agg(F.try_divide(remaining, uncapped_shares)).first()
        if next_scale is None or next_scale <= scale * (1 + _TOLERANCE):
            return values_df.withColumn(
                "goal", F.least(F.col("share") * scale, "supply")
            )
        scale = next_scale


def _compute_cell_probabilities(values_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute the cell probabilities that meet each value's quota under the stratum weights."""

    def scale_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            strata, counts = arrays.from_list_array(table["strata"])
            tokens = arrays.from_list_array(table["tokens"])[0]
            row_ids = arrays.parent_indices(counts)
            probabilities = _scale_to_quotas(
                tokens, weights[strata], row_ids, table["goal"].to_numpy()
            )
            columns = [table["_value"].take(row_ids), strata, tokens, probabilities]
            yield from pa.table(columns, schema.names).to_batches()

    schema = StructType(
        [values_df.schema["_value"], *StructType.fromDDL(_CELLS_SCHEMA)]
    )
    return values_df.mapInArrow(scale_batches, schema)


def _calibrate(
    docs: DataFrame,
    strata: pa.Table,
    targets: Mapping,
    fraction: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the raked ``probability`` of each ``(_value, _stratum)`` cell that has tokens."""
    *stratum_dims, last_dim = targets
    budget = float(fraction * strata["tokens"].to_numpy().sum())
    cells_df = docs.groupBy("_value", "_stratum").agg(F.sum("n_tokens").alias("tokens"))
    sorted_cells = F.sort_array(F.collect_list(F.struct("_stratum", "tokens")))
    values_df = (
        cells_df.filter("tokens > 0")
        .groupBy("_value")
        .agg(
            F.sum("tokens").alias("supply"),
            sorted_cells["_stratum"].alias("strata"),
            sorted_cells["tokens"].alias("tokens"),
        )
    )
    values_df = _with_token_quotas(
        scratch.store(_with_target_shares(values_df, targets[last_dim])), budget
    )

    def estimate_tokens(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        uncapped = F.expr("sum(IF(probability < 1, tokens * probability, 0)) AS partly")
        capped = F.expr("sum(IF(probability < 1, 0, tokens)) AS wholly")
        totals = (
            _compute_cell_probabilities(values_df, weights)
            .groupBy("_stratum")
            .agg(uncapped, capped)
        )
        totals = totals.toArrow().sort_by("_stratum")
        return totals["partly"].to_numpy(), totals["wholly"].to_numpy()

    weights = np.ones(len(strata))
    if stratum_dims and len(strata):
        weights = rake(
            estimate_tokens,
            _compute_margins(
                strata, {name: targets[name] for name in stratum_dims}, budget
            ),
        )
    return scratch.store(_compute_cell_probabilities(values_df, weights).drop("tokens"))


def mix_to_targets(
    docs: DataFrame, targets: Mapping[str, Target], fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the tokens, matching the target shares in each dimension.

    ``docs`` has ``doc_id``, ``n_tokens`` and one column per dimension. A target is either a mapping
    from values to relative shares, where unlisted values get zero, or an exponent applied to the
    current shares: 1 preserves them and 0 makes them uniform. Null is treated as a regular value.
    Sampling is without replacement, so a share that exceeds a value's available tokens is capped
    and the excess is redistributed. The parent of a ``Within`` target must have a non-nested
    target, and neither may be the last dimension.

    Returns every input row with those columns, its ``probability`` and a ``selected`` flag. The
    random draw depends only on the seed and id, so duplicate rows get the same result. Documents
    without tokens have probability 0. List the highest-cardinality dimension last: the combinations
    of the others must be few enough to broadcast, or ``InputError`` is raised. Empty input returns
    no rows.
    """
    shares = [
        share
        for t in targets.values()
        if isinstance(t, Mapping)
        for share in t.values()
    ]
    if not all(0 <= share < np.inf for share in [fraction, *shares]):
        raise ValueError(
            "The fraction and the target shares must be finite and not negative"
        )
    (*stratum_dims, last_dim), spark = targets, docs.sparkSession
    nested = {name: t.dimension for name, t in targets.items() if isinstance(t, Within)}
    if last_dim in nested or not set(nested.values()) <= set(stratum_dims) - set(
        nested
    ):
        raise ValueError(
            "A nested target must lie within a plain one, and neither may be the last"
        )
    n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    # Structs make the join keys null-safe; the constant field prevents an empty struct.
    stratum_key = F.struct(F.lit(0).alias("_all"), *stratum_dims).alias("_names")
    value_key = F.struct(F.col(last_dim).alias("name")).alias("_value")
    with Scratch(spark) as scratch:
        input_df = scratch.store(docs.select("doc_id", *targets, n_tokens))
        strata = (
            input_df.filter("n_tokens > 0")
            .groupBy(stratum_key)
            .agg(F.sum("n_tokens").alias("tokens"))
        )
        strata = strata.orderBy("_names").limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if len(strata) > MAX_BROADCAST_ROWS:
            raise InputError(
                f"Expected at most {MAX_BROADCAST_ROWS} combinations of {stratum_dims}"
            )
        stratum_ids = {
            "_names": strata["_names"],
            "_stratum": np.arange(len(strata), dtype=np.int32),
        }
        stratum_ids = F.broadcast(spark.createDataFrame(pa.table(stratum_ids)))
        stratified_df = input_df.select("*", stratum_key, value_key).join(
            stratum_ids, "_names", "left"
        )

        cells_df = _calibrate(stratified_df, strata, targets, fraction, scratch)
        joined_df = lookup_join(stratified_df, cells_df, ["_value", "_stratum"], "left")
        probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
        uniform_hash = (
            F.pmod(F.xxhash64(F.lit(f"mix {seed}"), "doc_id"), F.lit(_HASH_RANGE))
            / _HASH_RANGE
        )
        sample_cols = probability.alias("probability"), (
            uniform_hash < probability
        ).alias("selected")
        return materialize(joined_df.select(*input_df.columns, *sample_cols))
