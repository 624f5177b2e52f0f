"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two sets can be similar only if their *prefixes* share a shingle.

1. Deduplicate identical texts and prune texts that share no prefix shingle with any other text.
2. Sort the remaining texts' shingles in the global order. A shingle unique to one text only affects the
   set size, so texts that differ in nothing else are interchangeable and are merged into one *member*.
3. Combine members with the same size and prefix into a *group*. Partition similar groups into *tiles* of
   bounded size, so that a large bucket of near-duplicates is distributed across many tasks.
4. Join on the groups' prefixes to find the tile pairs that contain a candidate pair of groups.
5. For each tile pair, filter the group pairs, expand them and verify their members. Tasks return link counts
   and a spanning forest instead of every matching pair, and the forests are merged into connected components.

Counting every link requires all candidate tile pairs, which is quadratic in a large bucket. Deduplication only
needs the components, so it first connects such a bucket into a cluster (``crowd``) along a tree of its tiles.
Steps 4 and 5 then skip pairs within a cluster, since they cannot change the components.

Texts are identified by 128-bit digests and shingles by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import or_zero
from tillflow.llm.jaccard_tiles import LINKS_SCHEMA, verify_tile_pairs
from tillflow.llm.ngrams import WORD_PATTERN, hash_ngrams, iter_text_slices, hash_words
from tillflow.llm.tables import interim, null_to_empty, private_name, stored
from tillflow.operators.accounts import connected_components
from tillflow.operators.skew import skew_join

# Fixed per-member cost, in shingles, used when sizing tiles. This also bounds the number of members per tile.
_MEMBER_OVERHEAD = 256
# Up to this many tiles, comparing all pairs costs little more than comparing along a tree.
_TILE_COUNT_THRESHOLD = 3
_NO_CLUSTER = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words has one shingle.
    ``tile_shingles`` is the approximate number of shingles per tile; it does not affect the results.
    """

    words: int = 5
    percent: int = 80
    tile_shingles: int = 250_000
    key: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

        ``component_id`` is the minimum key in the row's connected component, and ``n_links`` is the number of
        other rows it links to directly. Null or blank texts have no shingles or links. Duplicate rows count as
        copies of each other, while rows with the same key but different texts are distinct documents. A null key
        is used as the component ID only if the component has no other key. Empty input returns no rows. Texts are
        never truncated, the ``percent`` threshold is inclusive, and only the key and text columns are read.
        """
        rows, texts = self._classify(docs, self._all_links)
        return skew_join(rows, texts, "digest", "left").select(
            F.col("id").alias(self.key),
            F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("first.id"))
            .otherwise(F.col("id"))
            .alias("component_id"),
            or_zero("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum key in each component, preserving all columns regardless of their names.

        Rows without words are all kept. Otherwise duplicate rows are reduced to one, null keys sort last, and
        ties on the key are broken by text digest. Empty input returns no rows.
        """
        _, texts = self._classify(docs, self._connecting_links)
        join_key = private_name("row")
        canonical_keys = texts.filter(F.col("digest") == F.col("first.digest")).select(
            F.struct("first.id", "digest").alias(join_key)
        )
        keyed_docs = docs.withColumn(
            join_key, F.struct(F.col(self.key).alias("id"), self._digest)
        )
        deduplicated = (
            keyed_docs.join(canonical_keys, join_key, "left_semi")
            .dropDuplicates([join_key])
            .drop(join_key)
        )
        return deduplicated.unionByName(
            docs.filter(~null_to_empty(self.text).rlike(WORD_PATTERN))
        )

    @property
    def _digest(self) -> Column:
        return F.unhex(F.md5(null_to_empty(self.text))).alias("digest")

    @property
    def _prefix_length(self) -> Column:
        """The prefix length for a set of this ``size``: the most shingles a matching set can be missing, plus one."""
        return F.expr(f"size * {100 - self.percent} div 100 + 1")

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def _classify(
        self, docs: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``id``, ``digest`` and ``size`` per row, and ``n_links`` and the canonical row (``first``) per digest."""
        shingle_sets = docs.select(
            F.col(self.key).alias("id"),
            self._digest,
            shingle_set(self.text, self.words).alias("all"),
        )
        # Sample a fraction of the hash space well above the fraction of a set that its prefix covers.
        sample_percent = min(100, 100 - self.percent + 12)
        sampled_shingles = F.filter(
            "all", lambda shingle: F.pmod(shingle, F.lit(100)) < sample_percent
        )
        size = F.size("all").cast("bigint").alias("size")
        with interim(
            shingle_sets.select("id", "digest", size, sampled_shingles.alias("probe"))
        ) as samples:
            rows = stored(samples.drop("probe"))
            by_digest = rows.filter(F.col("size") > 0).groupBy("digest", "size")
            texts = by_digest.agg(F.count("*").alias("copies"), F.min("id").alias("id"))
            texts = stored(
                self._with_suspicion(texts, samples).withColumn(
                    "node", F.monotonically_increasing_id()
                )
            )
        candidates = texts.filter("suspect")
        with interim(self._whole_sets(docs, candidates)) as shingle_sets, interim(
            self._ordered_sets(shingle_sets, candidates)
        ) as sorted_sets:
            members = stored(_deduplicate_shingle_sets(sorted_sets))
            membership = stored(
                skew_join(
                    sorted_sets.select("node", "twins"),
                    members.select("twins", "member"),
                    "twins",
                )
            )
        return rows, self._settle(
            texts, membership, members, find_links(_with_minhash_bucket(members))
        )

    def _with_suspicion(self, texts: DataFrame, samples: DataFrame) -> DataFrame:
        """Add the candidate flag ``suspect``, which is false if a text's prefix provably has only unique shingles.

        Exact counts over a sample of the hash space rule out most texts at a fraction of the shuffle cost.
        """
        digest_hash = F.xxhash64("digest").alias("tag")
        by_shingle = samples.select(
            digest_hash, F.explode("probe").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("tag").alias("tag"), F.max("tag").alias("last")
        ).filter("tag = last")
        with_counts = texts.select("*", digest_hash).join(
            unique_shingles.groupBy("tag").count(), "tag", "left"
        )
        has_unique_prefix = (or_zero("count") >= self._prefix_length) & (
            F.count("*").over(Window.partitionBy("tag")) == 1
        )
        return with_counts.select(*texts.columns, (~has_unique_prefix).alias("suspect"))

    def _whole_sets(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        distinct_texts = docs.select(
            self._digest, F.col(self.text).alias("body")
        ).dropDuplicates(["digest"])
        return distinct_texts.join(candidates, "digest").select(
            "node", shingle_set("body", self.words).alias("all")
        )

    def _ordered_sets(
        self, shingle_sets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return each candidate's shared ``shingles``, rarest first. The first ``in_prefix`` belong to its prefix."""
        postings = shingle_sets.select("node", F.explode("all").alias("shingle"))
        shared_postings = skew_join(
            postings,
            postings.groupBy("shingle").count().filter(F.col("count") > 1),
            "shingle",
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        sorted_sets = (
            shared_postings.groupBy("node")
            .agg(sorted_shingles.alias("shingles"))
            .join(candidates, "node")
        )
        in_prefix = self._prefix_length - (F.col("size") - F.size("shingles"))
        fingerprint = F.struct(
            F.xxhash64("size", "shingles").alias("high"),
            F.xxhash64("shingles", "size").alias("low"),
        )
        return sorted_sets.filter(in_prefix > 0).select(
            "node",
            "copies",
            "size",
            "shingles",
            in_prefix.cast("int").alias("in_prefix"),
            fingerprint.alias("twins"),
        )

    def _with_tile(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket into ``n_tiles`` tiles, forming a binary tree whose root is its own ``parent``."""
        tile_counts = members.groupBy("family").agg(
            F.ceil(F.sum(_estimate_member_load()) / self.tile_shingles).alias("n_tiles")
        )
        tile_index = F.pmod("twins.low", "n_tiles")
        tile_columns = {
            "tile": F.xxhash64("family", tile_index),
            "parent": F.xxhash64("family", F.shiftright(tile_index, 1)),
        }
        return skew_join(members, tile_counts, "family").withColumns(tile_columns)

    def _candidate_tiles(
        self, tiles: DataFrame, skip_crowds: bool = False
    ) -> DataFrame:
        """Return the pairs of distinct tiles whose groups pass the prefix, position and size filters.

        Starting at their first common shingle, both sets need enough remaining shingles to reach the required
        overlap, so that shingle occurs early enough in the smaller set to be indexed. With ``skip_crowds``, tiles
        join to the clusters containing a shingle before joining to their tiles, so no intra-cluster pair is generated.
        """
        groups = tiles.select("tile", "crowd", F.inline("groups")).withColumn(
            "in_prefix", F.size("prefix")
        )
        prefix_entries = groups.select(
            "tile",
            "crowd",
            "size",
            "in_prefix",
            F.posexplode("prefix").alias("at", "shingle"),
        )
        remaining = (
            F.col("size") - self._prefix_length + F.col("in_prefix") - F.col("at")
        )
        postings = prefix_entries.groupBy("shingle", "tile").agg(
            F.min("size").alias("size"),
            F.max(remaining).alias("rest"),
            F.min("crowd").alias("crowd"),
        )
        indexed = postings.filter(self._reaches(F.col("rest"), 2 * F.col("size")))
        other_postings = postings.toDF(
            "shingle", "other", "other_size", "other_rest", "other_crowd"
        )
        join_keys = ["shingle"]
        if skip_crowds:
            join_keys = ["shingle", "other_crowd"]
            not_same_cluster = (F.col("crowd") != F.col("other_crowd")) | (
                F.col("crowd") == _NO_CLUSTER
            )
            indexed = indexed.join(
                other_postings.select(*join_keys).distinct(), "shingle"
            ).filter(not_same_cluster)
        can_match = self._reaches(
            F.least("rest", "other_rest"), F.col("size") + F.col("other_size")
        )
        pair_columns = F.least("tile", "other").alias("tile"), F.greatest(
            "tile", "other"
        ).alias("other")
        return (
            indexed.join(other_postings, join_keys)
            .filter((F.col("tile") != F.col("other")) & can_match)
            .select(*pair_columns)
            .distinct()
        )

    def _verified(self, tiles: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the verified links between the given tile pairs and within each unclustered tile."""
        left = tiles.select("tile", F.col("groups").alias("left"))
        cross_pairs = (
            pairs.join(left, "tile")
            .join(left.toDF("other", "right"), "other")
            .select("left", "right")
        )
        self_pairs = tiles.filter(F.col("crowd") == _NO_CLUSTER).select(
            F.col("groups").alias("left")
        )
        all_pairs = cross_pairs.hint("rebalance").unionByName(
            self_pairs, allowMissingColumns=True
        )
        return stored(
            all_pairs.mapInArrow(
                partial(verify_tile_pairs, percent=self.percent), LINKS_SCHEMA
            )
        )

    def _all_links(self, members: DataFrame, skip_crowds: bool = False) -> DataFrame:
        with interim(_build_tiles(self._with_tile(members))) as tiles:
            return self._verified(tiles, self._candidate_tiles(tiles, skip_crowds))

    def _connecting_links(self, members: DataFrame) -> DataFrame:
        """Return enough links to produce the same components as ``_all_links``. Link counts are not preserved."""
        with interim(
            _build_tiles(
                self._with_tile(members).filter(
                    F.col("n_tiles") > _TILE_COUNT_THRESHOLD
                )
            )
        ) as tiles:
            if tiles.isEmpty():
                return self._all_links(members)
            # A component can span several buckets, so compare their root tiles to connect them.
            is_root = F.col("tile") == F.col("parent")
            tree_edges = tiles.filter(~is_root).select(
                "tile", F.col("parent").alias("other")
            )
            initial_links = self._verified(
                tiles,
                tree_edges.unionByName(self._candidate_tiles(tiles.filter(is_root))),
            )
        return initial_links.unionByName(
            self._all_links(self._with_crowds(members, initial_links), skip_crowds=True)
        )

    def _with_crowds(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Give each component of ``links`` larger than one tile its own cluster (``crowd``) and bucket (``family``)."""
        loads = members.select("member", _estimate_member_load().alias("load")).join(
            _find_component_roots(links), "member", "left"
        )
        loads = loads.withColumn("root", F.coalesce("root", "member"))
        large_components = (
            loads.groupBy("root")
            .agg(F.sum("load").alias("total"))
            .filter(F.col("total") > self.tile_shingles)
        )
        clustered_members = stored(
            skew_join(loads, large_components, "root").select("member", "root")
        )
        updated_columns = {
            name: F.coalesce("root", name) for name in ("family", "crowd")
        }
        return (
            members.join(clustered_members, "member", "left")
            .withColumns(updated_columns)
            .drop("root")
        )

    def _settle(
        self,
        texts: DataFrame,
        membership: DataFrame,
        members: DataFrame,
        links: DataFrame,
    ) -> DataFrame:
        """Map member links back to texts. A member's texts share a component if they have any link, even to each other."""
        has_internal_links = self._reaches(
            F.size("shingles").cast("bigint"), 2 * F.col("size")
        )
        linked_members = (
            members.select(
                "member", F.when(has_internal_links, F.col("docs")).alias("twin_docs")
            )
            .join(
                links.groupBy("member").agg(F.sum("linked_docs").alias("linked_docs")),
                "member",
                "left",
            )
            .filter(F.coalesce("twin_docs", "linked_docs").isNotNull())
            .join(_find_component_roots(links), "member", "left")
            .withColumn("root", F.coalesce("root", "member"))
        )
        text_components = texts.join(
            skew_join(membership, linked_members, "member"), "node", "left"
        ).select(
            "digest",
            F.struct(F.isnull("id").alias("unnamed"), "id", "digest").alias("first"),
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("twin_docs", "copies") - 1 + or_zero("linked_docs")).alias(
                "n_links"
            ),
        )
        with interim(text_components) as text_components:
            canonical_rows = text_components.groupBy("root").agg(
                F.min("first").alias("first")
            )
            return stored(
                skew_join(text_components.drop("first"), canonical_rows, "root").drop(
                    "root"
                )
            )


def _deduplicate_shingle_sets(sorted_sets: DataFrame) -> DataFrame:
    """Merge texts with the same size and shared shingles into one ``member`` representing ``docs`` documents."""
    common_columns = (
        F.any_value(name).alias(name) for name in ("size", "shingles", "in_prefix")
    )
    return sorted_sets.groupBy("twins").agg(
        F.min("node").alias("member"), F.sum("copies").alias("docs"), *common_columns
    )


def _with_minhash_bucket(members: DataFrame) -> DataFrame:
    """Add each member's MinHash bucket (``family``) and initialize its cluster (``crowd``) as unassigned.

    The bucket only determines tile assignment, so it cannot cause missed links. Near-duplicates usually share
    the minimum hash of the middle of their sorted shingles, after their own edits and before the boilerplate.
    """
    middle_shingles = F.slice(
        "shingles", F.col("in_prefix"), F.expr("int(size div 2 + 1)")
    )
    return members.withColumns(
        {
            "family": F.array_min(middle_shingles),
            "crowd": F.lit(_NO_CLUSTER).cast("bigint"),
        }
    )


def _estimate_member_load() -> Column:
    return F.size("shingles") + _MEMBER_OVERHEAD


def _build_tiles(members: DataFrame) -> DataFrame:
    """Aggregate each tile's members into ``groups``. A tile belongs to a cluster if all of its members do."""
    cluster_id = F.when(F.min("crowd") == F.max("crowd"), F.min("crowd")).otherwise(
        _NO_CLUSTER
    )
    metadata_aggs = F.min("parent").alias("parent"), cluster_id.alias("crowd")
    groups = (
        members.repartition("tile")
        .groupBy(
            "tile", "size", F.slice("shingles", 1, F.col("in_prefix")).alias("prefix")
        )
        .agg(
            F.collect_list(F.struct("member", "docs", "shingles")).alias("members"),
            *metadata_aggs,
        )
    )
    return groups.groupBy("tile").agg(
        F.collect_list(F.struct("size", "prefix", "members")).alias("groups"),
        *metadata_aggs,
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("member", "leader")).withColumnRenamed(
        "node", "member"
    )


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the distinct shingle hashes of the full text."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            hashes, text_indices = hash_ngrams(
                *hash_words(pc.ascii_lower(texts)), shingle_size
            )
            for text_hashes in np.split(
                hashes, np.flatnonzero(np.diff(text_indices)) + 1
            ):
                text_hashes.sort()
            is_first_occurrence = (hashes != np.roll(hashes, 1)) | (
                np.diff(text_indices, prepend=-1) > 0
            )
            offsets = np.searchsorted(
                text_indices[is_first_occurrence], np.arange(len(texts) + 1)
            )
            yield pa.ListArray.from_arrays(
                offsets, hashes[is_first_occurrence].view(np.int64)
            )

    return hash_shingles(text)
