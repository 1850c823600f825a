"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated.
2. Each signature band maps to a bucket. Members are compared only with their bucket's centre,
   so a bucket of n documents costs n - 1 comparisons, each on the full shingle sets.
3. Star edges miss members that are similar to each other but not to the centre. Where a bucket still
   spans several groups, an exact prefix filter finds every remaining match among its members.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.frames import (
    join_findings,
    with_join_hint,
    select_texts,
    deduplicate_documents,
)
from ebbwatch.llm.minhash import OnePermutationHasher, shingle_sets
from ebbwatch.llm.slices import map_slices
from ebbwatch.sources.scratch import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no bucket is about two in a million at
    exactly the threshold, and less than one in a trillion at 85% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_rows: int = 5

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with `overlap` common shingles meet the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.min_percent * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Texts with no words never match. Rows with a null id never match either, and are kept with a null
    component. Rows that share an id count as one document, which matches if any of its texts does.
    Texts are never truncated.
    """
    texts = select_texts(docs)
    sketches = materialize(_compute_sketches(texts, settings))
    eligible = sketches.filter("size > 0 and doc_id is not null")
    exact_duplicates = _find_exact_duplicates(eligible)
    originals = eligible.join(exact_duplicates, ["doc_id", "set_key"], "anti")

    members = _find_shared_bucket_members(originals)
    candidate_texts = join_findings(
        texts, members.select("doc_id").distinct(), "doc_id", "semi"
    )
    doc_shingles = materialize(_compute_shingle_sets(candidate_texts, settings))

    star_edges = materialize(_build_star_edges(members))
    candidates = star_edges.filter(
        settings.links(
            F.least("centre.size", "size"), F.col("centre.size"), F.col("size")
        )
    )
    groups = connected_components(
        _verify_pairs(
            candidates.select("centre.doc_id", "doc_id"), doc_shingles, settings
        )
    )
    unresolved = doc_shingles.join(
        with_join_hint(_find_unresolved_members(star_edges, groups)), "doc_id"
    )
    missed_edges = _verify_pairs(
        _find_cross_group_candidates(unresolved, settings), doc_shingles, settings
    )
    groups = connected_components(
        groups.union(missed_edges).union(exact_duplicates.select("doc_id", "original"))
    )

    return sketches.join(with_join_hint(groups), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, settings).filter("not kept").select("doc_id")
    )
    return join_findings(
        deduplicate_documents(docs), duplicate_ids, "doc_id", "anti"
    ).to(docs.schema)


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    hasher = OnePermutationHasher(settings.n_bands * settings.band_rows)

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        doc_shingles = shingle_sets(batch["text"], settings.shingle_words)
        return (
            batch["doc_id"],
            [len(shingles) for shingles in doc_shingles],
            [blake2b(shingles, digest_size=16).digest() for shingles in doc_shingles],
            [hasher.buckets(shingles, settings.n_bands) for shingles in doc_shingles],
        )

    return map_slices(
        texts,
        sketch_batch,
        "doc_id long, size long, set_key binary, buckets array<long>",
    )


def _compute_shingle_sets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        doc_shingles = shingle_sets(batch["text"], settings.shingle_words)
        return batch["doc_id"], [shingles.view(np.int64) for shingles in doc_shingles]

    return map_slices(texts, shingle_batch, "doc_id long, shingles array<long>")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Find documents whose shingle set is identical to that of an `original` with a smaller id."""
    originals = sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_keys = with_join_hint(originals.filter("n > 1"), F.length("set_key"))
    duplicates = sketches.join(duplicate_keys, "set_key").filter("doc_id > original")
    return with_join_hint(
        duplicates.select("doc_id", "set_key", "original"), F.length("set_key")
    )


def _find_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets. `company` is the total size of a document's shared buckets."""
    members = sketches.select(F.explode("buckets").alias("bucket"), "doc_id", "size")
    shared_buckets = with_join_hint(
        members.groupBy("bucket").count().filter("count > 1")
    )
    total_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return materialize(
        members.join(shared_buckets, "bucket").select(
            "bucket", "doc_id", "size", total_size.alias("company")
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket's `centre`, its most representative member (highest `company`), with the others."""
    sort_key = F.struct((-F.col("company")).alias("rank"), "size", "doc_id")
    centres = with_join_hint(
        members.groupBy("bucket").agg(F.min(sort_key).alias("centre")), 32
    )
    return members.join(centres, "bucket").filter(sort_key != F.col("centre"))


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the id pairs whose full shingle sets meet the Jaccard threshold."""
    overlap = F.size(F.array_intersect("ones", "others"))
    return (
        pairs.toDF("one", "other")
        .distinct()
        .join(doc_shingles.toDF("one", "ones"), "one")
        .join(doc_shingles.toDF("other", "others"), "other")
        .filter(settings.links(overlap, F.size("ones").cast("long"), F.size("others")))
        .select("one", "other")
    )


def _find_unresolved_members(star_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `doc_id` and `group` for non-centre members of buckets where they span multiple groups."""
    members = star_edges.join(groups, "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("group")
    )
    multi_group_buckets = with_join_hint(
        members.groupBy("bucket").agg(_has_multiple_groups()).filter("spans_groups")
    )
    return (
        members.join(multi_group_buckets, "bucket", "semi")
        .select("doc_id", "group")
        .distinct()
    )


def _has_multiple_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("spans_groups")


def _find_cross_group_candidates(
    doc_shingles: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Generate candidate pairs that cover every match between documents in different groups.

    Matching documents join on their rarest common shingle. For each shingle, the smallest document's
    group is never joined to itself, and documents that cannot meet the threshold even against that
    document are pruned. This avoids quadratic blowup on large near-duplicate groups and widely
    quoted passages.
    """
    prefixes = materialize(_select_prefix_shingles(doc_shingles, settings))
    smallest = prefixes.groupBy("shingle").agg(
        F.min(F.struct("size", "group")).alias("smallest")
    )
    can_match_smallest = settings.links(
        F.col("left"), F.col("size"), F.col("smallest.size")
    )
    candidates = materialize(
        prefixes.join(with_join_hint(smallest, 24), "shingle").filter(
            can_match_smallest
        )
    )
    left_df = candidates.filter("group != smallest.group").alias("one")
    right_df = candidates.alias("other")
    return (
        left_df.join(right_df, "shingle")
        .filter("one.group != other.group")
        .filter(
            settings.links(
                F.least("one.left", "other.left"),
                F.col("one.size"),
                F.col("other.size"),
            )
        )
        .select(
            F.least("one.doc_id", "other.doc_id"),
            F.greatest("one.doc_id", "other.doc_id"),
        )
    )


def _select_prefix_shingles(
    doc_shingles: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Select each document's prefix from the shingles it shares with other groups, rarest first.

    The prefix ends when the remaining shingle count, `left`, is too small to meet the threshold.
    """
    postings = doc_shingles.select(
        "doc_id",
        "group",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n"), _has_multiple_groups())
        .filter("spans_groups")
    )
    ranked = (
        postings.join(materialize(shared_shingles).hint("merge"), "shingle")
        .groupBy("doc_id", "group", "size")
        .agg(
            F.sort_array(F.collect_set(F.struct("n", "shingle")))["shingle"].alias(
                "by_rarity"
            )
        )
    )
    return (
        ranked.withColumn("n_bridges", F.size("by_rarity"))
        .select(
            "doc_id",
            "group",
            "size",
            "n_bridges",
            F.posexplode("by_rarity").alias("rank", "shingle"),
        )
        .select(
            "doc_id",
            "group",
            "size",
            "shingle",
            (F.col("n_bridges") - F.col("rank")).alias("left"),
        )
        .filter(settings.links(F.col("left"), F.col("size"), F.col("left")))
    )
