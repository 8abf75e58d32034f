"""Exact Jaccard similarity join on word shingles, used to group near-duplicate documents.

Uses prefix filtering with length, positional and suffix filters (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). With every set sorted by ascending
frequency, two similar sets must share one of their first few shingles, so only prefixes are joined.

Text is tokenised on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle width yields
one shingle. Null or wordless text yields none and is never linked; nor are rows with a null id.
Rows sharing an id are treated as one document, which is linked if any of its texts matches. Other
columns are not read. Shingles are compared by 58-bit hashes, and whole sets by 128-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from salesflow.llm import datasets
from salesflow.llm.batches import Columns, map_partitions
from salesflow.llm.components import connected_components
from salesflow.llm.frames import stage, select_text_columns
from salesflow.llm.set_overlap import (
    LINK_COUNTS_SCHEMA,
    SetBundle,
    to_numpy_arrays,
    similarity,
    suffix_bound,
    count_links,
)
from salesflow.llm.shingle_order import (
    BLOCK_BYTES,
    first_with_similar_frequency,
    build_frequency_ordered_sets,
    compute_set_sizes,
)
from salesflow.operators.skew import MaterializedLookup, salted_join

__all__ = [
    "JaccardJoin",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similarity",
    "suffix_bound",
]

# At or below this average number of candidates per posting, joining them all is cheaper than another pass.
_FEW_CANDIDATES_THRESHOLD = 8
# Approximate limits on sets and shingles per bundle; larger groups are split into several bundles.
_BUNDLE_SETS = 256
_BUNDLE_SHINGLES = 1 << 16


class JaccardJoin:
    """Self-join of documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in (0, 100]"
            )
        self._percent = percent
        # Deduplicate first: identical rows would all land in one block, each verified against every candidate.
        texts = _with_id_key(select_text_columns(docs))
        duplicate_ids = MaterializedLookup(
            texts.groupBy("id_key").count().where("count > 1").drop("count")
        )
        unique, duplicates = (
            duplicate_ids.join_to(texts, ["id_key"], how) for how in ("anti", "semi")
        )
        all_sets = build_frequency_ordered_sets(
            unique.unionByName(duplicates.distinct()), width, percent, block_bytes
        )
        unique_id_sizes = duplicate_ids.join_to(
            _with_id_key(all_sets), ["id_key"], "anti"
        ).select("doc_id", "size")
        self._sizes = unique_id_sizes.union(compute_set_sizes(duplicates, width)).toDF(
            "doc_id", "n_shingles"
        )

        linkable = all_sets.where(col("doc_id").isNotNull() & (F.size("shared") > 0))
        fingerprints = linkable.where(col("fingerprint").isNotNull()).select(
            "doc_id", "fingerprint"
        )
        # An id with several texts may have links its exact duplicates lack, so exclude it from exact deduplication.
        self._mixed_ids = MaterializedLookup(
            duplicates.distinct()
            .groupBy("doc_id")
            .count()
            .where("count > 1")
            .drop("count")
        )
        fingerprints = self._mixed_ids.join_to(fingerprints, ["doc_id"], "anti")
        originals = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("original"))
        )
        self._copies = MaterializedLookup(
            salted_join(fingerprints, originals, ["fingerprint"]).where(
                "doc_id != original"
            )
        )
        self._sets = stage(
            self._copies.join_to(linkable, ["doc_id", "fingerprint"], "anti").drop(
                "fingerprint"
            )
        )

    def copies(self) -> DataFrame:
        """Return each exact duplicate's ``doc_id``, with the smallest id that has the same set as ``original``.

        Ids with several distinct texts are excluded.
        """
        return self._copies.rows.select("doc_id", "original")

    def links(self) -> DataFrame:
        """Return linked pairs (``doc_id`` < ``other_id``) with their ``similarity``, excluding exact duplicates."""
        postings = self._postings()
        pairs = self._filtered(
            salted_join(postings, _as_other(postings), ["shingle"]).where(
                "doc_id < other.doc_id"
            )
        )
        return self._verified(pairs).where(col("similarity").isNotNull())

    def link_counts(self) -> DataFrame:
        """Return ``n_links``, the number of linked documents, for each ``doc_id`` that has any.

        Exact duplicates are counted by weight and near duplicates per bundle, so neither is expanded into
        one row per pair. Unlike ``groups``, this still computes the overlap of every near-duplicate pair.
        """
        partials = self._link_tallies
        counts = (
            partials.where("NOT is_pair")
            .union(partials.where("is_pair").distinct())
            .select("doc_id", "n_links")
        )
        with_copies = (
            self.copies().select("original", lit(1).alias("n_links")).union(counts)
        )
        totals = stage(
            with_copies.groupBy("original").agg(F.sum("n_links").alias("n_links"))
        )
        return (
            salted_join(self.copies(), totals, ["original"])
            .select("doc_id", "n_links")
            .union(totals)
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each input row.

        The groups are exactly those implied by ``links``, but pairs already known to be connected are
        skipped. Documents sharing a prefix shingle are first compared only with that shingle's leader,
        which connects a large group of near duplicates with one comparison per member. All candidate
        pairs that still span different groups are then checked.
        """
        components, postings, prev_n_pairs = (
            self.copies().toDF("node", "component"),
            self._postings(),
            math.inf,
        )
        verified: list[DataFrame] = []

        def update_components(candidates: DataFrame) -> DataFrame:
            pairs = self._filtered(candidates)
            for previous_pairs in verified:
                pairs = pairs.join(previous_pairs, ["doc_id", "other_id"], "anti")
            verified.append(self._verified(pairs))
            links = (
                verified[-1]
                .where(col("similarity").isNotNull())
                .select("doc_id", "other_id")
            )
            is_unchanged = len(verified) > 1 and links.isEmpty()
            return (
                components
                if is_unchanged
                else connected_components(links.union(components))
            )

        while True:
            leader_pairs = _with_leaders(postings)
            components = update_components(leader_pairs)
            postings = _filter_cross_component_postings(
                leader_pairs.where("members > 2"), components
            )
            n_postings, n_pairs = postings.agg(count("*"), F.sum("outsiders")).first()
            if not n_postings:
                break
            if (
                n_pairs <= _FEW_CANDIDATES_THRESHOLD * n_postings
                or n_pairs > prev_n_pairs / 2
            ):
                minority_postings = _as_other(postings.where("is_outsider"))
                components = update_components(
                    salted_join(postings, minority_postings, ["shingle"])
                )
                break
            prev_n_pairs = n_pairs

        return self._labelled(components)

    def groups_with_link_counts(self) -> DataFrame:
        """Return ``groups`` with each document's ``n_links``, computing both from a single verification pass."""
        links = self._link_tallies.select("doc_id", "reached").union(self.copies())
        grouped = self._labelled(connected_components(links))
        return grouped.join(stage(self.link_counts()), "doc_id", "left").withColumn(
            "n_links", zeroifnull("n_links")
        )

    @cached_property
    def _link_tallies(self) -> DataFrame:
        """The output of ``count_links`` for each bundle and for each bundle pair that passes the filters."""
        percent = self._percent

        def count_bundle_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                results = []
                for sets, other_sets in zip(
                    batch["sets"], batch["other_sets"], strict=True
                ):
                    bundle = SetBundle.of(sets.values)
                    results += count_links(
                        bundle,
                        (
                            SetBundle.of(other_sets.values)
                            if other_sets.is_valid
                            else bundle
                        ),
                        percent,
                    )
                if results:
                    yield dict(
                        zip(
                            ("doc_id", "reached", "n_links", "is_pair"),
                            map(np.concatenate, zip(*results)),
                        )
                    )

        bundles = self._bundles()
        left_sets = salted_join(self._bundle_pairs(bundles), bundles, ["bundle"])
        cross_bundle = left_sets.join(
            bundles.toDF("other_bundle", "other_sets"), "other_bundle"
        ).select("sets", "other_sets")
        within_bundle = bundles.where(F.size("sets") > 1).select("sets")
        return stage(
            map_partitions(
                cross_bundle.unionByName(within_bundle, allowMissingColumns=True),
                count_bundle_links,
                LINK_COUNTS_SCHEMA,
            )
        )

    def _bundles(self) -> DataFrame:
        """Assign each set to one ``bundle`` of ``sets``. The assignment does not affect results.

        Sets in a bundle share a prefix shingle, the anchor, so the prefix join would pair them all anyway.
        The anchor comes from the high-frequency end of the prefix, where near duplicates agree despite their edits.
        """
        copy_counts = (
            self.copies()
            .groupBy(col("original").alias("doc_id"))
            .agg(count("*").alias("n_copies"))
        )
        mixed_flags = self._mixed_ids.rows.withColumn("is_mixed", lit(True))
        doc_metadata = MaterializedLookup(
            copy_counts.unionByName(mixed_flags, allowMissingColumns=True)
        )

        prefix = F.slice("shared", 1, self._prefix_length())
        last = element_at("shared", self._prefix_length())
        anchored = self._sets.withColumn(
            "anchor", first_with_similar_frequency(prefix, last)
        )
        n_splits = ceil(
            greatest(
                count("*") / _BUNDLE_SETS, F.sum(F.size("shared")) / _BUNDLE_SHINGLES
            )
        )
        hot_anchors = MaterializedLookup(
            anchored.groupBy("anchor").agg(n_splits.alias("parts")).where("parts > 1")
        )

        members = hot_anchors.join_to(
            doc_metadata.join_to(anchored, ["doc_id"], "left"), ["anchor"], "left"
        )
        bundle_id = xxhash64(
            "anchor", pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
        )
        weight = zeroifnull("n_copies") + 1
        is_mixed = isnotnull("is_mixed")
        member = struct(
            "doc_id",
            "size",
            "shared",
            weight.alias("weight"),
            is_mixed.alias("is_mixed"),
        )
        return stage(
            members.groupBy(bundle_id.alias("bundle")).agg(
                collect_list(member).alias("sets")
            )
        )

    def _bundle_pairs(self, bundles: DataFrame) -> DataFrame:
        """Return the bundle pairs that share a prefix shingle at which some of their sets may pass the filters.

        The bundle with fewer sets comes first, because its sets are shuffled along with the pair.
        """
        sets = bundles.select("bundle", F.size("sets").alias("n_sets"), inline("sets"))
        bounds = (
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max("reach").alias("reach"),
        )
        postings = stage(
            self._prefix_shingles(sets)
            .groupBy("shingle", "bundle", "n_sets")
            .agg(*bounds)
        )
        others = postings.select(
            "shingle",
            struct("bundle", "n_sets", "least", "most", "reach").alias("other"),
        )
        matches = salted_join(postings, others, ["shingle"]).where(
            "(n_sets, bundle) < (other.n_sets, other.bundle)"
        )
        length_filter = 100 * least("most", "other.most") >= self._percent * greatest(
            "least", "other.least"
        )
        positional_filter = (col("other.least") <= col("reach")) & (
            col("least") <= col("other.reach")
        )
        candidates = matches.where(length_filter & positional_filter)
        return stage(
            candidates.select(
                "bundle", col("other.bundle").alias("other_bundle")
            ).distinct()
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        grouped = self._sizes.join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _postings(self) -> DataFrame:
        """Return the prefix shingles of all sets, with each document in its own ``component``."""
        return self._prefix_shingles(self._sets).withColumn("component", col("doc_id"))

    def _prefix_length(self) -> Column:
        return expr(f"int(size(shared) - ({self._percent} * size + 99) div 100 + 1)")

    def _prefix_shingles(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``shingle``, with the set's other columns and a ``reach`` bound.

        If the first match is at this shingle, only it and later shingles can overlap. ``reach`` is the
        maximum size of the other set for which that overlap can still meet the threshold.
        """
        percent = self._percent
        passthrough_cols = sets.drop("shared").columns
        prefix = F.slice("shared", 1, self._prefix_length())
        exploded = sets.select(
            *passthrough_cols, F.size("shared").alias("n"), posexplode(prefix)
        )
        max_other_size = expr(f"{100 + percent} * bigint(n - pos) div {percent} - size")
        return exploded.select(
            col("col").alias("shingle"),
            *passthrough_cols,
            max_other_size.alias("reach"),
        )

    def _filtered(self, matches: DataFrame) -> DataFrame:
        """Return the distinct cross-component pairs in ``matches`` that pass the length and positional filters."""
        size = col("size")
        other_size = col("other.size")
        length_filter = 100 * least(size, other_size) >= self._percent * greatest(
            size, other_size
        )
        positional_filter = (other_size <= col("reach")) & (size <= col("other.reach"))
        candidates = matches.where(
            length_filter
            & positional_filter
            & (col("component") != col("other.component"))
        )
        id_cols = ("doc_id", "other.doc_id")
        return candidates.select(
            least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute each candidate pair's ``similarity``, which is null below the threshold."""
        percent = self._percent

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sets = (
                    to_numpy_arrays(batch[name]) for name in ("shared", "other_shared")
                )
                sizes = (
                    batch["size"].to_numpy() + batch["other_size"].to_numpy()
                ).tolist()
                similarities = [
                    similarity(*pair, percent)
                    for pair in zip(*sets, sizes, strict=True)
                ]
                yield {
                    "doc_id": batch["doc_id"],
                    "other_id": batch["other_id"],
                    "similarity": similarities,
                }

        pairs = stage(pairs)
        candidate_ids = MaterializedLookup(
            pairs.select(
                explode(array("doc_id", "other_id")).alias("doc_id")
            ).distinct()
        )
        sets = candidate_ids.join_to(self._sets, ["doc_id"], "semi")
        left_sets = salted_join(pairs, sets, ["doc_id"])
        set_pairs = left_sets.join(
            sets.toDF("other_id", "other_size", "other_shared"), "other_id"
        )
        return stage(
            map_partitions(
                set_pairs, verify_pairs, "doc_id long, other_id long, similarity double"
            )
        )


def _with_id_key(df: DataFrame) -> DataFrame:
    """Add ``id_key``, a null-safe join key derived from ``doc_id``."""
    return df.withColumn("id_key", xxhash64("doc_id"))


def _as_other(postings: DataFrame) -> DataFrame:
    return postings.select(
        "shingle", struct("doc_id", "size", "reach", "component").alias("other")
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Join each posting to its shingle's leader (``other``) and posting count (``members``).

    The leader has the largest ``reach``, so it passes the filters with the most postings. The result
    excludes the leaders themselves and postings that cannot pass the positional filter with any member.
    """
    shingle_stats = (
        _as_other(postings)
        .groupBy("shingle")
        .agg(
            min_by("other", struct(-col("other.reach"), "other.doc_id")).alias("other"),
            F.min("other.size").alias("least_size"),
            count("*").alias("members"),
        )
    )
    base_postings = postings.select("shingle", "doc_id", "size", "reach", "component")
    leader_pairs = salted_join(
        base_postings, stage(shingle_stats.where("members > 1")), ["shingle"]
    )
    is_leader = struct("doc_id", "size", "reach", "component") == col("other")
    return stage(
        leader_pairs.where(~is_leader)
        .where("least_size <= reach AND size <= other.reach")
        .drop("least_size")
    )


def _filter_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep the postings of shingles whose documents span multiple components.

    ``is_outsider`` flags postings outside the shingle's largest component, and ``outsiders`` counts them.
    Every unresolved pair includes one, so the largest component never needs a self-join.
    """
    roots = components.toDF("doc_id", "root")
    with_roots = postings.select("shingle", "doc_id", "size", "reach").join(
        roots, "doc_id", "left"
    )
    labelled = stage(
        with_roots.withColumn("component", coalesce("root", "doc_id")).drop("root")
    )
    component_counts = labelled.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    cross_component = salted_join(
        labelled, stage(shingle_stats.where("outsiders > 0")), ["shingle"]
    )
    return stage(
        cross_component.withColumn(
            "is_outsider", col("component") != col("largest")
        ).drop("largest")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties between rows with that id are broken by text, in ascending code point order.
    """
    groups = JaccardJoin(docs, width, percent).groups().where(col("doc_id").isNotNull())
    id_counts = groups.groupBy(
        "doc_id", (col("doc_id") != col("component_id")).alias("goes")
    ).count()
    ids_to_dedup = MaterializedLookup(
        id_counts.where("goes OR count > 1").drop("count")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    unique = ids_to_dedup.join_to(rows, ["doc_id"], "anti")
    duplicate_ids = ids_to_dedup.rows.where("NOT goes")
    if duplicate_ids.isEmpty():
        return unique.select("document.*")
    duplicates = MaterializedLookup(duplicate_ids).join_to(rows, ["doc_id"], "semi")
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("document.text"), col("document").cast("string")
    )
    deduplicated = (
        duplicates.withColumn("place", row_number().over(window))
        .where("place = 1")
        .drop("place")
    )
    return unique.unionByName(deduplicated).select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count, group and link count at a 0.75 similarity threshold."""
    return JaccardJoin(
        datasets.read_documents(spark, data_dir)
    ).groups_with_link_counts()
