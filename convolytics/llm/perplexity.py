"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus.

In Chinese restaurant process terms, every word has a *context* restaurant whose customers are the
words that follow it. Each of its tables adds a customer to the shared *parent* restaurant, whose
tables draw from a uniform base distribution. Nothing is pruned, and neither the vocabulary nor the
bigrams have to fit on one machine: words and bigrams are hash-partitioned, and each Gibbs iteration
alternates between the two kinds of shard.

* Word shards resample the parent's seating, then sample each word's dish weight and each
  context's new-table weight.
* Bigrams are conditionally independent given those weights, so bigram shards resample their
  seatings in parallel and emit the updated table counts.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, shards, texts
from convolytics.llm.scratch import Scratch
from convolytics.llm.seating import (
    TABLES_PER_CHUNK,
    Seating,
    init_seating,
    resample_seating,
)
from convolytics.llm.shards import Exchange, Shard, filter_by_topic
from convolytics.sources.workspace import materialize

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and Gibbs sampler settings.

    Predictions are averaged over ``samples`` iterations after ``burn_in`` iterations; each runs
    ``sweeps`` sweeps. Every bigram has a single seating, regardless of its frequency. A task
    expands at most ``tables_at_once`` of its tables at a time, which affects memory usage but not
    the model.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    sweeps: int = 2
    tables_at_once: int = TABLES_PER_CHUNK
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength, self.samples, self.sweeps) <= 0:
            raise ValueError("Strengths, samples and sweeps must be positive")


class _ModelTotals(NamedTuple):
    """Global counts of training tokens and the parent restaurant's dishes, customers and tables."""

    tokens: int
    dishes: int
    customers: int
    tables: int


class _Bigrams(NamedTuple):
    """A block's distinct bigrams as indices into ``word_ids``, and each token's bigram index."""

    word_ids: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    of_token: np.ndarray


def _tokenize_block(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct word hashes, each token's index into them, and tokens per document."""
    words = texts.split_words(docs["text"], texts.NON_SPACE)
    hashes = np.insert(words.hashes(), np.cumsum(words.counts), 0)
    first_idx, tokens = arrays.distinct(hashes)
    return hashes[first_idx], tokens, words.counts + 1


def _extract_bigrams(id_deltas: np.ndarray, tokens: np.ndarray) -> _Bigrams:
    """Extract a block's distinct bigrams.

    Every document ends with the end token, so it is also the context of the next one's first word.
    """
    contexts = np.roll(tokens, 1)
    first_idx, bigram_idx = arrays.distinct(
        contexts.astype(np.int64) * len(id_deltas) + tokens
    )
    return _Bigrams(
        np.cumsum(id_deltas), contexts[first_idx], tokens[first_idx], bigram_idx
    )


def _hash_bigrams(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    return arrays.mix_hash(arrays.mix_hash(contexts + 1) + dishes.view(np.uint64))


@dataclass(frozen=True)
class _SamplerSteps:
    """Per-block and per-shard sampler stages. A word's id is ``rank * word_shards + shard``."""

    model: PitmanYor
    word_shards: int
    bigram_shards: int

    def _base_weight(self, totals: _ModelTotals) -> float:
        """Return a word's new-table weight in the parent. All unseen words count as one word."""
        new_table_mass = (
            self.model.parent_strength + self.model.parent_discount * totals.tables
        )
        return new_table_mass / (totals.dishes + 1)

    def _parent_probability(self, mass: np.ndarray, totals: _ModelTotals) -> np.ndarray:
        return (mass + self._base_weight(totals)) / (
            self.model.parent_strength + totals.customers
        )

    def _home(self, contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        return shards.hash_to_shard(_hash_bigrams(contexts, dishes), self.bigram_shards)

    def count_words(self, block: Shard, docs: pa.Table) -> pa.Table:
        hashes, tokens, lengths = _tokenize_block(docs)
        counts = arrays.sum_by_index(
            tokens, np.repeat(~docs["held_out"].to_numpy(), lengths)
        )
        target_shards = shards.hash_to_shard(hashes, self.word_shards)
        return block.deal("words", target_shards, hashes, counts.astype("u4"))

    def number_words(self, shard: Shard) -> pa.Table:
        """Assign word ids by descending frequency, since small ids compress well."""
        blocks, (hashes, counts) = shard.receive("words")
        _, word_idx = arrays.distinct(hashes)
        totals = arrays.sum_by_index(word_idx, counts)
        ranks = arrays.stable_argsort(arrays.stable_argsort(totals.max() - totals))
        ids = ranks * self.word_shards + shard.number
        return shard.deal("ids", blocks, ids[word_idx], totals[word_idx])

    def encode(self, block: Shard, docs: pa.Table) -> pa.Table:
        """Encode a block as word ids and store it with its per-document unigram statistics."""
        _, tokens, lengths = _tokenize_block(docs)
        ids, counts = block.read("ids")
        id_order, id_ranks = arrays.distinct(ids)
        offsets = arrays.lengths_to_offsets(lengths)
        return block.keep(
            "text",
            np.diff(ids[id_order], prepend=0),
            id_ranks[tokens].astype("i4"),
            docs["held_out"].to_numpy(),
            lengths,
            docs["doc_id"].to_numpy(),
            arrays.reduce_lists((counts > 0)[tokens], offsets),
            arrays.reduce_lists(np.log10(counts + 1)[tokens], offsets),
        )

    def count_bigrams(self, block: Shard, with_words: bool = False) -> pa.Table:
        """Emit a block's bigrams with their training counts, plus its words if ``with_words``."""
        id_deltas, tokens, held_out, lengths, *_ = block.recall("text")
        ids, contexts, dishes, bigram_idx = _extract_bigrams(id_deltas, tokens)
        counts = arrays.sum_by_index(bigram_idx, np.repeat(~held_out, lengths)).astype(
            "u4"
        )
        target_shards = self._home(ids[contexts], ids[dishes])
        compact_ids = ids.astype("i4") if ids[-1] < 1 << 31 else ids
        messages = [
            block.deal(
                "bigrams",
                target_shards,
                compact_ids[contexts],
                compact_ids[dishes],
                counts,
            )
        ]
        if with_words:
            messages.append(
                block.deal("words", ids % self.word_shards, ids // self.word_shards)
            )
        return pa.concat_tables(messages)

    def _report(
        self, shard: Shard, topic: str, contexts, dishes, tables, *extra_counts
    ) -> pa.Table:
        """Send word shards the table counts by dish and by context, and extra counts by context."""
        word_ids = np.concatenate([contexts, dishes])
        first_idx, word_idx = arrays.distinct(word_ids)
        ranks, target_shards = np.divmod(word_ids[first_idx], self.word_shards)
        context_idx, dish_idx = np.split(word_idx, 2)
        by_context = [
            arrays.sum_by_index(context_idx, c, len(ranks))
            for c in (tables, *extra_counts)
        ]
        by_dish = arrays.sum_by_index(dish_idx, tables, len(ranks))
        return shard.deal(topic, target_shards, ranks, by_dish, *by_context)

    def total_bigrams(self, shard: Shard) -> pa.Table:
        """Aggregate bigram counts. Singletons always have one table, so they need no seating."""
        contexts, dishes, counts = (c.astype(np.int64) for c in shard.read("bigrams"))
        first_idx, bigram_idx = arrays.distinct(_hash_bigrams(contexts, dishes))
        contexts, dishes, counts = (
            contexts[first_idx],
            dishes[first_idx],
            arrays.sum_by_index(bigram_idx, counts),
        )
        is_seen = counts > 0
        contexts, dishes, counts = contexts[is_seen], dishes[is_seen], counts[is_seen]
        fixed = self._report(shard, "fixed", contexts, dishes, counts == 1, counts)

        contexts, dishes, counts = (
            column[counts > 1] for column in (contexts, dishes, counts)
        )
        repeated = shard.deal(
            "repeated", np.full(len(counts), shard.number), contexts, dishes, counts
        )
        return pa.concat_tables([fixed, repeated])

    def _sweep(self, seating: Seating, *resample_args) -> Seating:
        for _ in range(self.model.sweeps):
            seating = resample_seating(
                seating, *resample_args, self.model.tables_at_once
            )
        return seating

    def seat_contexts(
        self, shard: Shard, step: int, totals: _ModelTotals | None
    ) -> pa.Table:
        model = self.model
        if totals is None:
            repeated = shard.read("repeated")
            order = np.lexsort(repeated[::-1])
            contexts, dishes, customers = (column[order] for column in repeated)
            seating = init_seating(customers, model.discount)
            table_sums = np.zeros_like(customers)
        else:
            contexts, dishes, table_sums, *state = shard.recall("seating")
            seating = Seating(*state)
            customers = seating.customers()
            word_ids = np.concatenate([contexts, dishes])
            first_idx, word_idx = arrays.distinct(word_ids)
            context_idx, dish_idx = np.split(word_idx, 2)
            context_weight, mass = shard.answers(
                "draws", word_ids[first_idx] % self.word_shards
            )
            new_table_weight = (
                context_weight[context_idx]
                * self._parent_probability(mass.astype(float), totals)[dish_idx]
            )
            rng = np.random.default_rng([model.seed, step, shard.number, 0])
            seating = self._sweep(
                seating, customers, new_table_weight, model.discount, rng
            )
        if step > model.burn_in:
            table_sums = table_sums + seating.tables
        state = shard.keep("seating", contexts, dishes, table_sums, *seating)
        table_counts = self._report(shard, "tables", contexts, dishes, seating.tables)
        return pa.concat_tables([state, table_counts])

    def seat_parent(
        self, shard: Shard, step: int, totals: _ModelTotals | None
    ) -> pa.Table:
        """Initialize or resample the parent seating, then sample the dish and context weights.

        Per-word arrays are indexed by rank, with a trailing zero entry for unseen words.
        """
        model = self.model
        rng = np.random.default_rng([self.model.seed, step, shard.number, 1])
        if totals is None:
            ranks, *counts = shard.read("fixed")
            fixed, samples = [
                arrays.sum_by_index(ranks, c, ranks.max() + 2) for c in counts
            ], []
        else:
            state = shard.recall("parent")
            seating, fixed, samples = Seating(*state[:3]), state[3:6], state[6:]
        empty = np.zeros(0, np.int64), np.zeros((3, 0), np.int64)
        senders, (ranks, *counts) = (
            shard.receive("tables") if shard.has("tables") else empty
        )
        customers, tables = (
            f + arrays.sum_by_index(ranks, c, len(f)) for f, c in zip(fixed, counts)
        )

        if totals is None:
            seating = init_seating(customers, model.parent_discount)
        else:
            new_table_weight = self._base_weight(totals)
            seating = self._sweep(
                seating, customers, new_table_weight, model.parent_discount, rng
            )
        if step > model.burn_in:
            samples = [*samples, tables, customers, seating.tables]

        context_weight = model.discount * rng.standard_gamma(
            model.strength / model.discount + tables
        )
        mass = rng.standard_gamma(customers - model.parent_discount * seating.tables)
        sums = [
            fixed[2].sum(),
            np.count_nonzero(customers),
            customers.sum(),
            seating.tables.sum(),
        ]
        return pa.concat_tables(
            [
                shard.keep("parent", *seating, *fixed, *samples),
                shard.keep("totals", np.array(sums)),
                shard.deal(
                    "draws",
                    senders,
                    *np.array([context_weight, mass], np.float32)[:, ranks],
                ),
            ]
        )

    def report_samples(self, shard: Shard) -> pa.Table:
        contexts, dishes, table_sums, *_ = shard.recall("seating")
        return shard.deal(
            "sampled", self._home(contexts, dishes), contexts, dishes, table_sums
        )

    def answer(self, shard: Shard) -> pa.Table:
        """Respond to the blocks' bigram and word lookups with counts from the sampled seatings."""
        messages = [shard.parcels.slice(0, 0)]
        if shard.has("bigrams"):
            blocks, (contexts, dishes, counts) = shard.receive("bigrams")
            sampled = (
                shard.read("sampled")
                if shard.has("sampled")
                else np.zeros((3, 0), np.int64)
            )
            keys = _hash_bigrams(
                np.append(contexts, sampled[0]), np.append(dishes, sampled[1])
            )
            request_idx, sampled_idx = np.split(arrays.distinct(keys)[1], [len(counts)])
            customers = arrays.sum_by_index(request_idx, counts)
            tables = arrays.sum_by_index(sampled_idx, sampled[2], len(customers))
            # Customers beyond the first at each table, summed over the samples.
            extra_customers = np.where(
                customers > 1, self.model.samples * customers - tables, 0
            )
            messages.append(
                shard.deal(
                    "bigram counts",
                    blocks,
                    customers[request_idx],
                    extra_customers[request_idx],
                )
            )
        if shard.has("words"):
            blocks, (ranks,) = shard.receive("words")
            unseen_counts = np.zeros((1 + 3 * self.model.samples, 1), np.int64)
            counts = (
                np.array(shard.recall("parent")[5:])
                if shard.has("parent")
                else unseen_counts
            )
            counts = counts[:, np.minimum(ranks, counts.shape[1] - 1)]
            messages.append(shard.deal("word counts", blocks, *counts))
        return pa.concat_tables(messages)

    def score(self, block: Shard, samples: list[_ModelTotals]) -> pa.Table:
        """Score a block's documents, averaging each token's predictive probability over samples."""
        model = self.model
        id_deltas, tokens, held_out, lengths, doc_ids, n_known, log_counts = (
            block.recall("text")
        )
        ids, contexts, dishes, bigram_idx = _extract_bigrams(id_deltas, tokens)
        customers, extra_customers = block.answers(
            "bigram counts", self._home(ids[contexts], ids[dishes])
        )
        context_counts, *counts = block.answers("word counts", ids % self.word_shards)

        mass = customers - model.discount * (customers - extra_customers / len(samples))
        for i, totals in enumerate(samples):
            tables, parent_customers, parent_tables = counts[3 * i : 3 * i + 3]
            parent_mass = parent_customers - model.parent_discount * parent_tables
            backoff = (model.strength + model.discount * tables) / len(samples)
            mass += (
                backoff[contexts]
                * self._parent_probability(parent_mass, totals)[dishes]
            )
        log_probs = np.log10(mass / (model.strength + context_counts[contexts]))
        scores = arrays.reduce_lists(
            log_probs[bigram_idx], arrays.lengths_to_offsets(lengths)
        )
        column_names = [field.split()[0] for field in _SCORES_SCHEMA.split(",")]
        return pa.table(
            [doc_ids, held_out, lengths, n_known, log_counts, scores], column_names
        )


def _aggregate_totals(parents_df: DataFrame, exchange: Exchange) -> _ModelTotals:
    def read_totals(shard: Shard) -> pa.Table:
        return pa.table(list(shard.recall("totals")[0][:, None]), _ModelTotals._fields)

    ddl = ", ".join(f"{name} long" for name in _ModelTotals._fields)
    sums = (
        exchange.per_parcel(read_totals, filter_by_topic(parents_df, "totals"), ddl)
        .groupBy()
        .sum()
        .first()
    )
    return _ModelTotals(*(value or 0 for value in sums))


def _run_gibbs_sampler(
    encoded_df: DataFrame, steps: _SamplerSteps, exchange: Exchange, scratch: Scratch
) -> tuple[DataFrame, DataFrame, list[_ModelTotals]]:
    """Run the Gibbs chain. Return the final context and parent states, and each sample's totals."""
    bigrams_df = exchange.per_parcel(steps.count_bigrams, encoded_df)
    counts_df = scratch.store(exchange.per_shard(steps.total_bigrams, bigrams_df))
    context_input = filter_by_topic(counts_df, "repeated")
    parent_inputs = [filter_by_topic(counts_df, "fixed")]
    context_state = None
    parent_state = None
    history = [None]
    stale_dfs = [counts_df]
    for step in range(1 + steps.model.burn_in + steps.model.samples):
        seat_fn = partial(steps.seat_contexts, step=step, totals=history[-1])
        contexts_df = scratch.store(
            exchange.per_shard(seat_fn, context_input, kept=context_state)
        )
        context_state = filter_by_topic(contexts_df, "seating")
        tables_df = filter_by_topic(contexts_df, "tables")
        seat_fn = partial(steps.seat_parent, step=step, totals=history[-1])
        parents_df = scratch.store(
            exchange.per_shard(seat_fn, *parent_inputs, tables_df, kept=parent_state)
        )
        parent_state = filter_by_topic(parents_df, "parent")
        context_input = filter_by_topic(parents_df, "draws")
        history.append(_aggregate_totals(parents_df, exchange))
        scratch.discard(*stale_dfs)
        parent_inputs = []
        stale_dfs = [contexts_df, parents_df]
    return context_state, parent_state, history[-steps.model.samples :]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = shards.BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit hashes.
    An end token is appended; a null or blank text has only that token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (add-one unigrams) and ``score`` (the model), and ``perplexity``.

    A null ``held_out`` is treated as false. With no training data, every token maps to the single
    unseen word, with probability 1. Rows with a null id are dropped, and rows are deduplicated by
    id. Empty input returns no rows. Each text is loaded in full by a single task, using about 100
    bytes per word.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    blocks = shards.DocumentBlocks(
        texts.select_documents(docs, is_held_out), block_bytes
    )
    steps = _SamplerSteps(
        model, word_shards=blocks.shards(4), bigram_shards=blocks.shards(2)
    )
    exchange = blocks.exchange
    with Scratch(docs.sparkSession) as scratch:
        word_ids_df = exchange.per_shard(
            steps.number_words, blocks.map(steps.count_words)
        )
        encoded_df = scratch.store(
            blocks.join(word_ids_df, steps.encode, shards.MESSAGE_SCHEMA)
        )
        context_state, parent_state, samples = _run_gibbs_sampler(
            encoded_df, steps, exchange, scratch
        )
        requests_df = exchange.per_parcel(
            partial(steps.count_bigrams, with_words=True), encoded_df
        )
        sampled_df = exchange.per_parcel(steps.report_samples, context_state)
        responses_df = exchange.per_shard(
            steps.answer, requests_df, sampled_df, kept=parent_state
        )
        score_fn = partial(steps.score, samples=samples)
        scores_df = exchange.per_shard(
            score_fn, responses_df, kept=encoded_df, ddl=_SCORES_SCHEMA
        )

        totals, n_tokens = samples[-1], F.col("n_tokens")
        base_score = F.col("log_counts") - n_tokens * F.log10(
            F.lit(totals.tokens + totals.dishes + 1)
        )
        return materialize(
            scores_df.select(
                *scores_df.columns[:4],
                F.lit(totals.tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                "score",
                F.pow(F.lit(10.0), -F.col("score") / n_tokens).alias("perplexity"),
            )
        )
