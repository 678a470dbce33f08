"""Near-duplicate detection: circulant MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

The resulting groups match those of an all-pairs comparison within each LSH bucket, but no
bucket is ever expanded into its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot. This merges large clusters of near
   duplicates in linear time.
3. Only buckets that still contain multiple groups are processed further. In large buckets, a document
   is pruned if too few of its shingles occur in any other group. This eliminates, also in linear
   time, large numbers of documents that only share a passage.
4. The remaining documents are packed into blocks of bounded weight. Two blocks are compared in a tile
   if they share a bucket and are not already one group. A tile emits only links that merge groups.

No bucket is capped or skipped, and no tile contains more than two blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    offsets,
    concat_ranges,
    iter_text_slices,
    text_function,
)
from quotelake.llm.minhash import CirculantMinHash, shingle_sets
from quotelake.llm.selection import select_kept_rows, keyed_texts, join_texts
from quotelake.operators.components import contract_to_stars
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import get_first_per_key
from quotelake.session import materialize, materialize_with_metrics

_SKETCH_TYPE = "struct<n_shingles: bigint, set_digest: binary, buckets: array<bigint>>"
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})

# Fixed per-document weight added to the shingle count, so blocks of tiny documents are also bounded.
_DOCUMENT_WEIGHT = 100

# Pruning by shared shingles is only worthwhile in buckets larger than this. It never changes the result.
_LARGE_BUCKET_THRESHOLD = 32

# Bit flags for the side(s) of a tile a document is on. Only documents on opposite sides are compared.
_LEFT, _RIGHT = 1, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    `block_shingles` is the approximate number of shingles per block. It affects only the execution plan.
    """

    words: int = 5
    threshold: float = 0.75
    minhash: CirculantMinHash = CirculantMinHash()
    block_shingles: int = 250_000

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a ratio of small integers, so a similarity exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `id`, `n_shingles`, `component_id`, `kept` and `text_hash` for each row of `docs`.

    `component_id` is the smallest integer key in the connected component, and only that document is kept.
    Full texts are split on ASCII whitespace after lowercasing A-Z. A text with too few words forms a
    single shingle, and a null or blank text has none. Rows with no shingles or a null key are never
    linked and always kept. Rows that share a key count as one document, linked through any of its
    texts. Other columns are ignored.
    """
    texts = keyed_texts(docs, key, text)
    sketch = text_function(
        docs.sparkSession, _SimilarityVerifier(similarity).sketches, _SKETCH_TYPE
    )("text")
    sketches = materialize(
        texts.select("id", "text_hash", sketch.alias("s")).select(
            "id", "text_hash", "s.*"
        )
    )

    linkable = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = get_first_per_key(linkable, ["set_digest"], ["id", "text_hash"])
    sets = materialize(
        representatives.withColumn("set", F.monotonically_increasing_id())
    )
    id_bounds = linkable.groupBy("set_digest").agg(
        F.min("id").alias("parent"), F.max("id").alias("last")
    )
    duplicates = lookup(
        linkable,
        id_bounds.filter("parent < last").drop("last"),
        ["set_digest"],
        spread_by="id",
    )
    exact_links = duplicates.filter("id > parent").select(
        F.col("id").alias("node"), "parent"
    )

    roots = contract_to_stars(
        exact_links.union(_find_similarity_links(sets, texts, similarity))
    ).withColumnRenamed("node", "id")
    component = F.coalesce("parent", "id").alias("component_id")
    is_kept = F.col("parent").isNull().alias("kept")
    return sketches.join(roots, "id", "left").select(
        "id", "n_shingles", component, is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns. Repeated rows are deduplicated."""
    return select_kept_rows(
        keyed_texts(docs, key, text), find_near_duplicates(docs, similarity, key, text)
    )


def _find_similarity_links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified links between the ids of distinct shingle sets to connect each component."""
    entries = sets.select("set", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    members = materialize(lookup(entries, shared_buckets, ["bucket"], spread_by="set"))

    # The set with the most bucket collisions is the most likely original of its group.
    centrality = members.groupBy("set").agg(F.sum("crowd").alias("centrality"))
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    candidates = materialize(
        sets.join(centrality, "set").select(
            "set", "id", "text_hash", weight, "centrality"
        )
    )
    candidate_texts = materialize(
        join_texts(candidates.select("set", "id", "text_hash"), texts).drop("text_hash")
    )
    members = members.join(candidates.drop("text_hash"), "set")

    def verify_tiles(tiles: DataFrame, grouped_texts: DataFrame) -> DataFrame:
        tile_members = (
            tiles.groupBy("tile", "set")
            .agg(F.bit_or("side").alias("side"))
            .join(grouped_texts, "set")
        )
        find_links = _SimilarityVerifier(similarity).links
        return tile_members.groupBy("tile").applyInArrow(
            lambda tile: find_links(tile), "node bigint, parent bigint"
        )

    pivot_tiles = _build_pivot_tiles(members, similarity.block_shingles)
    roots = contract_to_stars(
        verify_tiles(pivot_tiles, candidate_texts.withColumnRenamed("id", "group"))
    )

    def with_group(rows: DataFrame) -> DataFrame:
        joined = rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
        return joined.withColumn("group", F.coalesce("parent", "id")).drop(
            "id", "parent"
        )

    groups = with_group(candidates.select("set", "id"))
    grouped_texts = candidate_texts.drop("id").join(groups, "set")
    unsettled, metrics = materialize_with_metrics(
        _filter_mixed_buckets(members.drop("id").join(groups, "set")),
        crowd=F.max("crowd"),
    )
    if not metrics["crowd"]:
        return roots
    if metrics["crowd"] > _LARGE_BUCKET_THRESHOLD:
        unsettled = materialize(_prune_candidates(unsettled, grouped_texts, similarity))
    return roots.union(
        verify_tiles(_block_tiles(unsettled, similarity.block_shingles), grouped_texts)
    )


def _assign_blocks(rows: DataFrame, family: list[str], limit: int) -> DataFrame:
    """Assign rows to a `block` of roughly `limit` total weight by their `family` key, splitting only oversized keys."""
    rows, metrics = materialize_with_metrics(rows, weight=F.sum("weight"))
    hot_keys = (
        rows.groupBy(*family)
        .agg(F.ceil(F.sum("weight") / limit).alias("parts"))
        .filter("parts > 1")
    )
    # Small keys share blocks. Each part of an oversized key gets a dedicated block.
    shared_block = F.pmod(F.xxhash64(*family), (metrics["weight"] or 0) // limit + 1)
    salted_block = F.xxhash64(*family, F.pmod(F.xxhash64("set"), "parts"))
    block = F.when(F.col("parts").isNull(), shared_block).otherwise(salted_block)
    return (
        lookup(rows, hot_keys, family, spread_by="set", how="left")
        .withColumn("block", block)
        .drop("parts")
    )


def _most_central(column: str) -> Column:
    return F.max_by(column, F.struct("centrality", "set"))


def _build_pivot_tiles(members: DataFrame, limit: int) -> DataFrame:
    """Build tiles that compare each member with the pivots of its buckets."""
    pivots = members.groupBy("bucket").agg(
        _most_central("set").alias("pivot"), _most_central("weight").alias("load")
    )
    non_pivots = lookup(members, pivots, ["bucket"], spread_by="set").filter(
        "set != pivot"
    )
    pairs = non_pivots.select(
        "pivot", "set", F.greatest("weight", "load").alias("weight")
    ).distinct()
    side_assignments = F.stack(
        F.lit(2), "pivot", F.lit(_LEFT), "set", F.lit(_RIGHT)
    ).alias("set", "side")
    return _assign_blocks(pairs, ["pivot"], limit).select(
        F.col("block").alias("tile"), side_assignments
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple groups, adding the most central member's group as `anchor`."""
    members = materialize(members)
    buckets = members.groupBy("bucket").agg(
        _most_central("group").alias("anchor"),
        _single_value_or_null("group").alias("only"),
    )
    return lookup(
        members,
        buckets.filter(F.col("only").isNull()).drop("only"),
        ["bucket"],
        spread_by="set",
    )


def _prune_candidates(
    unsettled: DataFrame, grouped_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large buckets that provably cannot link to another group in the bucket.

    Sets of sizes a and b reach threshold t only if they share at least t / (1 + t) * (a + b) shingles.
    Shingles exclusive to one group cannot contribute to that overlap, which bounds the size of a match.
    Each is counted only for the first and last set containing it, which avoids a join and is conservative.
    """
    is_large_bucket = F.col("crowd") > _LARGE_BUCKET_THRESHOLD
    shingles_udf = text_function(
        grouped_texts.sparkSession,
        _SimilarityVerifier(similarity).shingles,
        "array<bigint>",
    )
    large_bucket_texts = grouped_texts.join(
        unsettled.filter(is_large_bucket).select("set").distinct(), "set"
    )
    shingled = materialize(
        large_bucket_texts.select(
            "set", "group", shingles_udf("text").alias("shingles")
        )
    )
    min_max_sets = F.array_distinct(F.array(F.min("set"), F.max("set"))).alias(
        "holders"
    )
    exclusive_counts = (
        shingled.select("set", "group", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(_single_value_or_null("group").alias("only"), min_max_sets)
        .filter(F.col("only").isNotNull())
        .groupBy("holders")
        .count()
        .select(F.explode("holders").alias("set"), "count")
        .groupBy("set")
        .agg(F.sum("count").alias("private"))
    )

    numerator, denominator = similarity.ratio
    max_match_size = F.expr(
        f"(size - coalesce(private, 0)) * {numerator + denominator} DIV {numerator} - size"
    )
    sized = unsettled.filter(is_large_bucket).withColumn(
        "size", F.col("weight") - _DOCUMENT_WEIGHT
    )
    bounded = sized.join(exclusive_counts, "set", "left").withColumn(
        "reach", max_match_size
    )
    bounded = materialize(
        bounded.filter(f"{denominator} * reach >= {numerator} * size")
    )
    bucket_bounds = bounded.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    candidates = lookup(bounded, bucket_bounds, ["bucket"], spread_by="set").filter(
        "reach >= smallest AND size <= furthest"
    )
    return unsettled.filter(~is_large_bucket).unionByName(
        candidates.select(*unsettled.columns)
    )


def _block_tiles(unsettled: DataFrame, limit: int) -> DataFrame:
    """Build tiles that compare each bucket member with every block containing another group from that bucket."""
    # Pack sets by the anchor group of their largest bucket, separating that group's members from the rest.
    primary_anchor = F.max_by("anchor", F.struct("crowd", "bucket")).alias("home")
    anchors = (
        unsettled.groupBy("set", "group", "weight")
        .agg(primary_anchor)
        .withColumn("inside", F.expr("home = group"))
    )
    assigned = materialize(
        unsettled.join(
            _assign_blocks(anchors, ["home", "inside"], limit).select("set", "block"),
            "set",
        )
    )

    # Blocks containing only the bucket's anchor group are paired only with members of other groups.
    bucket_blocks = assigned.groupBy(
        "bucket", "anchor", F.col("block").alias("other")
    ).agg(_single_value_or_null("group").alias("only"))
    anchor_flags = F.when(
        F.col("only").eqNullSafe(F.col("anchor")), F.lit([False])
    ).otherwise(F.lit([False, True]))
    target_blocks = bucket_blocks.select(
        "bucket", "other", "only", F.explode(anchor_flags).alias("leads")
    )
    pairs = assigned.withColumn("leads", F.expr("group = anchor")).join(
        target_blocks, ["bucket", "leads"]
    )
    side = F.when(F.col("block") < F.col("other"), _LEFT).when(
        F.col("block") > F.col("other"), _RIGHT
    )
    return pairs.filter(~F.col("only").eqNullSafe(F.col("group"))).select(
        F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
            "tile"
        ),
        "set",
        side.otherwise(_LEFT | _RIGHT).alias("side"),
    )


def _single_value_or_null(column: str) -> Column:
    """Aggregate a column to its only distinct value, or null if it has several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Executor-side shingling, MinHash sketching and Jaccard verification."""

    similarity: SimilarityConfig

    def sketches(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.similarity.words)
        band_keys = self.similarity.minhash.band_keys(sets)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * band_keys.shape[1], band_keys.ravel()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def shingles(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [x.view(np.int64) for x in shingle_sets(texts, self.similarity.words)],
            pa.list_(pa.int64()),
        )

    def links(self, tile: pa.Table) -> pa.Table:
        batches = (
            batch for chunk in tile["text"].chunks for batch in iter_text_slices(chunk)
        )
        sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch, self.similarity.words)
        ]
        edges = self._joining_links(
            sets, tile["group"].to_numpy().copy(), tile["side"].to_numpy()
        )
        return pa.Table.from_pylist(
            [{"node": node, "parent": parent} for node, parent in edges], _LINK_SCHEMA
        )

    def _joining_links(
        self, sets: list[np.ndarray], groups: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple]:
        """Yield links that merge groups, comparing each left set with right sets in other groups that share a band."""
        band_keys = self.similarity.minhash.band_keys(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = offsets(sizes)
        in_left_set = np.zeros(len(shingles), bool)
        numerator, denominator = self.similarity.ratio
        is_right = sides & _RIGHT > 0
        for left in np.flatnonzero(sides & _LEFT):
            size_compatible = denominator * np.minimum(
                sizes, sizes[left]
            ) >= numerator * np.maximum(sizes, sizes[left])
            # Two sets that each appear on both sides only need to be compared once.
            already_compared = (sides == sides[left]) & (np.arange(len(sets)) < left)
            candidates = np.flatnonzero(
                is_right
                & size_compatible
                & ~already_compared
                & (groups != groups[left])
            )
            candidates = candidates[
                (band_keys[candidates] == band_keys[left]).any(axis=1)
            ]
            if not len(candidates):
                continue
            left_codes = codes[starts[left] : starts[left + 1]]
            in_left_set[left_codes] = True
            hits = in_left_set[
                codes[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            in_left_set[left_codes] = False
            overlap = np.add.reduceat(
                hits, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                denominator * overlap
                >= numerator * (sizes[left] + sizes[candidates] - overlap)
            ]
            parent, *nodes = sorted({int(groups[left]), *groups[matches].tolist()})
            if nodes:
                groups[np.isin(groups, nodes)] = parent
                yield from ((node, parent) for node in nodes)
