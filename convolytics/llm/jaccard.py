"""Exact Jaccard similarity join on word shingles using the grouped prefix join (Bouros et al., 2012).

Shingles are sorted by ascending corpus frequency. Two sets can only be similar if they share a
shingle among their first few, the *prefix*. Documents with the same prefix and size form a *group*.
Group pairs are pruned by the prefix, size and position filters, and only the members of the
remaining pairs are compared.

A shingle that occurs in only one document cannot match, so it counts toward sizes and positions but
is not stored. Near duplicates that differ only in such shingles therefore fall into one group.

Candidate pairs are never materialized as rows, and a set is only shuffled once its group has a
candidate match. Each prefix shingle's posting list is first filtered by size, position and member
bitmaps, which splits it into candidate clusters (the ``circle`` column); pages that only share
boilerplate paragraphs are dropped here. A posting list too large for one task remains a single
cluster. Groups that share clusters are co-located under a partition key (``hub``), each hub's
members are split into size-bounded buckets (*packs*), and each pair of packs (a *tile*) is joined
in one task.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, bitmaps, shards, texts
from convolytics.llm.scratch import Scratch
from convolytics.operators.components import connected_components
from convolytics.operators.joins import (
    broadcast_if_small,
    tiled_skew_join,
    lookup_join,
    repartition_by_keys,
)
from convolytics.sources.workspace import materialize

SHINGLES_PER_PACK = 400_000
# Fixed overhead added to each member's shingle count, which bounds the number of members per pack.
_MEMBER_WEIGHT = 500
# Bitmaps are much smaller than sets, so one task can filter this many packs at once.
_SCREENED_PACKS = 10
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, group_key binary, bitmap binary, "
    "prefix array<long>, suffix array<long>"
)
_CANDIDATE_CLUSTERS_SCHEMA = "group_key binary, circle long, hub long"
_LINKS_SCHEMA = "a long, b long, jaccard double"


def _hash_shingles(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document row) pairs, sorted by hash."""
    words = texts.split_words(docs["text"], texts.NON_SPACE)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = word_hashes[: offsets[-1]]
    for shift in range(1, width):
        hashes = arrays.mix_hash(hashes) + word_hashes[shift : offsets[-1] + shift]

    counts = np.maximum(padded_lengths - width + 1, 0)
    hashes = hashes[arrays.concat_ranges(offsets[:-1], counts)]
    order = arrays.stable_argsort(hashes)
    hashes = hashes[order]
    rows = arrays.parent_indices(counts)[order]
    is_first = arrays.run_start_mask(hashes, rows)
    return hashes[is_first], rows[is_first]


def _digest(shingles: np.ndarray, *header_values: int) -> bytes:
    content = np.array(header_values, np.int64).tobytes() + shingles.tobytes()
    return hashlib.blake2b(content, digest_size=16).digest()


def _build_ordered_sets(
    block: shards.Shard, docs: pa.Table, width: int, least: Fraction
) -> pa.Table:
    """Return each document's set size, plus its shared shingles if it has enough of them to match."""
    hashes, rows = _hash_shingles(docs, width)
    frequency = shards.read_corpus_counts(block)[
        np.cumsum(arrays.run_start_mask(hashes)) - 1
    ]
    sizes = np.bincount(rows, minlength=len(docs))
    shared_counts = np.bincount(rows[frequency > 1], minlength=len(docs))
    min_overlap = np.maximum(1, -(-sizes * least.numerator // least.denominator))
    shared_counts[shared_counts < min_overlap] = 0
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    keep_mask = (frequency > 1) & (shared_counts[rows] > 0)
    order = arrays.stable_argsort(rows[keep_mask] << 32 | frequency[keep_mask])
    hashes, offsets = (
        hashes[keep_mask][order].view(np.int64),
        arrays.lengths_to_offsets(shared_counts)[:-1],
    )
    doc_ids = docs["doc_id"].to_numpy()
    set_keys, group_keys, parity_bitmaps = ([None] * len(docs) for _ in range(3))
    for row in np.flatnonzero(shared_counts):
        doc_hashes = hashes[offsets[row] :][: shared_counts[row]]
        set_keys[row] = _digest(
            doc_hashes, sizes[row], doc_ids[row] if len(doc_hashes) < sizes[row] else 0
        )
        group_keys[row] = _digest(doc_hashes[: prefix_lengths[row]], sizes[row])
        parity_bitmaps[row] = bitmaps.parity_bitmap(doc_hashes, sizes[row])

    def slice_hashes(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return arrays.to_list_array(
            hashes[arrays.concat_ranges(starts, lengths)], lengths
        )

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
            "bitmap": pa.array(parity_bitmaps, pa.binary()),
            "prefix": slice_hashes(offsets, prefix_lengths),
            "suffix": slice_hashes(
                offsets + prefix_lengths, shared_counts - prefix_lengths
            ),
        }
    )


def _max_partner_size(remaining, size, least: Fraction):
    """Return the largest set size that can match if only the last ``remaining`` shingles can overlap."""
    return remaining * (least.numerator + least.denominator) / least.numerator - size


def _split_into_candidate_clusters(postings: pa.Table, least: Fraction) -> pa.Table:
    """Split complete posting lists into clusters keyed by a hash of their members; drop singletons."""
    postings = postings.sort_by([("shingle", "ascending"), ("n_shingles", "ascending")])
    columns = [
        postings[name].to_numpy()
        for name in ("shingle", "n_shingles", "shared", "reach")
    ]
    parity_bitmaps = postings["bitmap"].cast(pa.large_binary()).combine_chunks()
    labels = bitmaps.label_candidate_clusters(
        bitmaps.CandidateSets(*columns, parity_bitmaps), least
    )

    order = np.argsort(labels)
    order = order[np.bincount(labels)[labels[order]] > 1]
    clustered = postings.take(order)
    offsets = arrays.run_offsets(labels[order])
    cluster_ids = arrays.reduce_lists(
        arrays.mix_hash(~clustered["doc_id"].to_numpy()).view(np.int64), offsets
    )
    hubs = arrays.reduce_lists(clustered["group_hash"].to_numpy(), offsets, np.minimum)
    cluster_idx = arrays.parent_indices(np.diff(offsets))
    return pa.table(
        {
            "group_key": clustered["group_key"],
            "circle": cluster_ids[cluster_idx],
            "hub": hubs[cluster_idx],
        }
    )


def _find_candidate_group_pairs(
    prefixes: pa.ChunkedArray,
    sizes: np.ndarray,
    shared_counts: np.ndarray,
    least: Fraction,
):
    """Yield each group with the groups at or after it that pass the prefix, size and position filters."""
    shingles, lengths = arrays.from_list_array(prefixes)
    group_ids = arrays.parent_indices(lengths)
    offsets = arrays.lengths_to_offsets(lengths)
    max_sizes = _max_partner_size(
        shared_counts[group_ids] - arrays.concat_ranges(0, lengths),
        sizes[group_ids],
        least,
    )
    order = np.argsort(shingles, kind="stable")
    ranks = np.argsort(order)
    tail_lengths = np.searchsorted(shingles[order], shingles, "right") - ranks
    for group_id, size in enumerate(sizes):
        prefix_slice = slice(offsets[group_id], offsets[group_id + 1])
        hits = order[
            arrays.concat_ranges(ranks[prefix_slice], tail_lengths[prefix_slice])
        ]
        is_candidate = (size <= max_sizes[hits]) & (
            sizes[group_ids[hits]]
            <= np.repeat(max_sizes[prefix_slice], tail_lengths[prefix_slice])
        )
        yield group_id, np.flatnonzero(np.bincount(group_ids[hits[is_candidate]]))


def _join_tile(tile: pa.Table, least: Fraction, every_link: bool) -> pa.Table:
    """Find a tile's candidate group pairs, then verify their members against the threshold ``least``.

    Unless ``every_link`` is set, members already in the same component are not compared.
    """
    tile = tile.sort_by([("group_key", "ascending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    group_offsets = arrays.run_offsets(tile["group_key"].to_numpy())
    hashes, shared_counts = arrays.from_list_array(tile["shingles"])
    first_indices, shingle_ids = arrays.distinct(hashes.view(np.uint64))
    offsets = arrays.lengths_to_offsets(shared_counts)
    in_probe_set = np.zeros(len(first_indices), bool)

    links = [np.zeros((4, 0), np.int64)]
    group_starts = group_offsets[:-1]
    group_sizes = np.diff(group_offsets)
    pairs = _find_candidate_group_pairs(
        tile["prefix"].take(group_starts),
        sizes[group_starts],
        shared_counts[group_starts],
        least,
    )
    for group_id, candidate_groups in pairs:
        candidates = arrays.concat_ranges(
            group_starts[candidate_groups], group_sizes[candidate_groups]
        )
        for row in range(group_offsets[group_id], group_offsets[group_id + 1]):
            other_rows = candidates[
                (candidates > row) & (labels[candidates] != labels[row])
            ]
            if not len(other_rows):
                continue
            probe_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_probe_set[probe_shingles] = True
            hits = in_probe_set[
                shingle_ids[
                    arrays.concat_ranges(offsets[other_rows], shared_counts[other_rows])
                ]
            ]
            in_probe_set[probe_shingles] = False
            intersection = arrays.reduce_lists(
                hits, arrays.lengths_to_offsets(shared_counts[other_rows])
            )
            union = sizes[row] + sizes[other_rows] - intersection
            matches = np.flatnonzero(
                intersection * least.denominator >= union * least.numerator
            )
            if not every_link:
                merged_labels, first_matches = np.unique(
                    labels[other_rows[matches]], return_index=True
                )
                labels[np.isin(labels, merged_labels)] = labels[row]
                matches = matches[first_matches]
            links.append(
                np.stack(
                    [np.full(len(other_rows), row), other_rows, intersection, union]
                )[:, matches]
            )
    links = np.concatenate(links, axis=1)
    a, b = np.sort(doc_ids[links[:2]], axis=0)
    return pa.table({"a": a, "b": b, "jaccard": links[2] / links[3]})


def _pack_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("packs"))


class _SimilarityJoin:
    """Materializes a corpus's shingle sets and runs the stages of the similarity self-join."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        pack_shingles: int,
        scratch: Scratch,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        least = Fraction(threshold).limit_denominator(1_000_000)
        self._least = least
        self._pack = pack_shingles
        self._store = scratch.store
        blocks = shards.DocumentBlocks(texts.select_documents(docs))
        counts = shards.count_corpus_keys(
            blocks, lambda block_docs: _hash_shingles(block_docs, width)[0], 2
        )
        self._sets = self._store(
            blocks.join(
                counts,
                lambda block, block_docs: _build_ordered_sets(
                    block, block_docs, width, least
                ),
                _SETS_SCHEMA,
            )
        )
        self._sharing = self._sets.filter(F.col("set_key").isNotNull())
        identical_sets = self._sharing.groupBy(
            "set_key", "group_key", "n_shingles", "bitmap"
        )
        self._representatives = self._store(
            identical_sets.agg(F.min("doc_id").alias("doc_id"))
        )
        self._groups = self._store(
            self._place_groups(self._store(self._live_postings()))
        )
        weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
        with_hubs = lookup_join(
            self._representatives, self._groups.drop("circles"), ["group_key"]
        )
        self._members = self._store(
            with_hubs.select("doc_id", "group_key", "hub", weight)
        )

    def _live_postings(self) -> DataFrame:
        """Return the prefix postings that can produce a match, with each posting list's weight.

        Shingles with identical posting lists, such as those of one passage, are deduplicated, since
        only the earliest is needed.
        """
        least, size = self._least, F.col("n_shingles")
        set_count = F.count_distinct("set_key").alias("sets")
        groups = self._sharing.groupBy("prefix", "n_shingles", "group_key").agg(
            set_count
        )
        min_overlap = F.ceil(size * least.numerator / least.denominator)
        shared_count = (F.size("prefix") + min_overlap - 1).alias("shared")
        prefix_entries = F.posexplode("prefix").alias("position", "shingle")
        postings = groups.select(
            "group_key", size, "sets", shared_count, prefix_entries
        ).withColumn(
            "reach", _max_partner_size(F.col("shared") - F.col("position"), size, least)
        )
        list_stats = postings.groupBy("shingle").agg(
            F.sum("sets").alias("listed"),
            F.sum(F.col("sets") * (size + _MEMBER_WEIGHT)).alias("weight"),
            F.min(size).alias("smallest"),
            F.max("reach").alias("farthest"),
            F.min(F.xxhash64("group_key")).alias("hub"),
            F.bit_xor(F.xxhash64("group_key")).alias("roster"),
        )
        distinct_lists = (
            list_stats.filter("listed > 1")
            .groupBy("roster", "hub", "weight", "smallest")
            .agg(
                F.expr("max_by(shingle, farthest) AS shingle"),
                F.max("farthest").alias("limit"),
            )
        )
        candidates = postings.join(distinct_lists, "shingle").filter(
            "reach >= smallest AND n_shingles <= limit"
        )
        return candidates.select(
            "group_key", "shingle", "shared", "reach", "hub", "weight"
        )

    def _place_groups(self, postings: DataFrame) -> DataFrame:
        """Assign a hub and clusters to each group with a candidate match, even one within the group."""
        least = self._least
        max_weight = _SCREENED_PACKS * self._pack
        small_lists = postings.filter(f"weight <= {max_weight}")
        large_lists = postings.filter(f"weight > {max_weight}")
        (total_weight,) = (
            small_lists.select("shingle", "weight")
            .distinct()
            .agg(F.sum("weight"))
            .first()
        )
        batch_id = F.pmod(
            F.xxhash64("shingle"), F.lit(1 + (total_weight or 0) // max_weight)
        )
        set_postings = lookup_join(
            self._representatives, small_lists.drop("hub", "weight"), ["group_key"]
        )
        set_postings = set_postings.drop("set_key").withColumn("batch", batch_id)
        set_postings = repartition_by_keys(set_postings, "batch").withColumn(
            "group_hash", F.xxhash64("group_key")
        )
        split_clusters = set_postings.groupBy("batch").applyInArrow(
            lambda rows: _split_into_candidate_clusters(rows, least),
            _CANDIDATE_CLUSTERS_SCHEMA,
        )
        clusters = split_clusters.union(
            large_lists.select("group_key", "shingle", "hub")
        )
        return clusters.groupBy("group_key").agg(
            F.min("hub").alias("hub"), F.collect_set("circle").alias("circles")
        )

    def _packs(self) -> Column:
        return F.least(F.ceil(F.sum("weight") / self._pack), F.count("*")).alias(
            "packs"
        )

    def _verify(self, assignments: DataFrame, every_link: bool = False) -> DataFrame:
        """Join every tile, given rows of ``tile``, ``doc_id`` and the current ``component``."""
        least = self._least
        assignments = self._store(assignments.select("tile", "doc_id", "component"))
        shingles = F.concat("prefix", "suffix").alias("shingles")
        sets = self._sharing.select(
            "doc_id", "n_shingles", "group_key", "prefix", shingles
        )
        tiles = sets.join(broadcast_if_small(assignments), "doc_id").groupBy("tile")
        return self._store(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, least, every_link), _LINKS_SCHEMA
            )
        )

    def crowd_links(self) -> DataFrame | None:
        """Find links in linear time by joining each pack of a multi-pack hub with its first pack.

        This connects large clusters of near duplicates, so their remaining pairs can be skipped.
        """
        large_hubs = self._store(
            self._members.groupBy("hub").agg(self._packs()).filter("packs > 1")
        )
        if large_hubs.isEmpty():
            return None
        target_packs = F.expr("IF(pack = 0, sequence(1L, packs - 1), array(pack))")
        assignments = lookup_join(self._members, large_hubs, ["hub"]).withColumn(
            "pack", _pack_id()
        )
        assignments = assignments.withColumn("pack", F.explode(target_packs))
        tile_id = F.concat_ws("/", "hub", "pack")
        return self._verify(
            assignments.withColumns({"tile": tile_id, "component": F.col("doc_id")})
        )

    def links(
        self, known: DataFrame | None = None, every_link: bool = False
    ) -> DataFrame:
        """Return enough links to complete the ``known`` components, or all links if ``every_link``.

        Members are partitioned by ``cell``: either a large known component, which needs no internal
        comparisons (``settled``), or the remaining members of a hub.
        """
        members = self._members.withColumn("component", F.col("doc_id"))
        is_resolved = F.lit(False)
        if known is not None:
            labels = broadcast_if_small(known.toDF("doc_id", "label"))
            members = members.join(labels, "doc_id", "left")
            members = members.withColumn("component", F.coalesce("label", "doc_id"))
            large_components = members.groupBy("component").agg(
                F.sum("weight").alias("mass")
            )
            large_components = self._store(
                large_components.filter(F.col("mass") > self._pack / 2)
            )
            members = lookup_join(members, large_components, ["component"], "left")
            is_resolved = F.isnotnull("mass")
        cell_key = F.when(is_resolved, F.col("component")).otherwise(F.col("hub"))
        members = members.withColumns(
            {"cell": F.concat_ws("/", is_resolved, cell_key), "settled": is_resolved}
        )
        cells = self._store(members.groupBy("cell").agg(self._packs()))
        members = lookup_join(members, cells, ["cell"]).withColumn("pack", _pack_id())
        return self._verify(
            members.join(self._tiles(members), ["cell", "pack"]), every_link
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return each tile's packs. Two packs are paired if their cells share a candidate cluster."""
        groups = members.select("group_key", "cell", "packs", "settled").distinct()
        postings = groups.join(self._groups, "group_key")
        postings = postings.select(
            F.explode("circles"), "cell", "packs", "settled"
        ).distinct()
        left = self._store(postings.toDF("circle", "a", "in_a", "settled"))
        right = left.drop("settled").toDF("circle", "b", "in_b")
        tiles = (
            tiled_skew_join(left, right, ["circle"])
            .filter("a < b OR (a = b AND NOT settled)")
            .drop("circle")
            .distinct()
            .withColumn("i", F.expr("explode(sequence(0L, in_a - 1))"))
            .withColumn("j", F.expr("explode(sequence(IF(a = b, i, 0L), in_b - 1))"))
        )
        sides = F.expr(
            "array(struct(a AS cell, i AS pack), struct(b AS cell, j AS pack))"
        )
        tile_id = F.concat_ws("/", "a", "i", "b", "j").alias("tile")
        return tiles.select(tile_id, F.inline(F.array_distinct(sides)))

    def membership(self) -> DataFrame:
        """Return each document's set size and ``representative``, the smallest id with the same set."""
        representatives = self._representatives.select(
            "set_key", F.col("doc_id").alias("representative")
        )
        matchable = lookup_join(self._sharing, representatives, ["set_key"])
        singletons = self._sets.filter(F.col("set_key").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return matchable.select("doc_id", "n_shingles", "representative").union(
            singletons
        )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pack_shingles: int = SHINGLES_PER_PACK,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A document's set is its distinct shingles of ``width`` words, tokenized on ASCII whitespace with
    A-Z lowercased, and compared by 64-bit hash. A shorter text is a single shingle; a null or blank
    text has none and matches nothing. Two documents are linked when their Jaccard similarity is at
    least ``threshold``, and clusters are the connected components of those links. Rows with a null
    id are dropped, and rows with the same id count once. Empty input returns no rows. Each text is
    processed whole by one task, using memory proportional to its length.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, width, threshold, pack_shingles, scratch)
        if (links := join.crowd_links()) is None:
            links = join.links()
        else:
            links = links.union(join.links(connected_components(links, scratch.store)))
        labels = connected_components(links, scratch.store).toDF(
            "representative", "component"
        )
        clusters = lookup_join(join.membership(), labels, ["representative"], "left")
        component_id = F.coalesce("component", "representative").alias("component_id")
        return materialize(clusters.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pack_shingles: int = SHINGLES_PER_PACK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(a, b, jaccard)`` of distinct sets, and a document-to-set mapping.

    The second DataFrame maps each ``doc_id`` to its ``representative``, the id used in the pairs.
    Shingling and edge cases are as in ``cluster_near_duplicates``, which is much cheaper on large
    clusters of near duplicates because it does not have to enumerate their pairs.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, width, threshold, pack_shingles, scratch)
        return materialize(join.links(every_link=True).distinct()), materialize(
            join.membership()
        )
