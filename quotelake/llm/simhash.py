"""SimHash fingerprints (Charikar, 2002) and the search for close ones (Manku et al., 2007).

Uses built-in functions only.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup
from quotelake.session import materialize

BITS = 64

# The votes for bits i and i + 32 share one sum. A text's weights add up to no more than its
# length, which is below 2 ** 31, so neither half can overflow.
_HALF_BITS = 32
_BOTH_HALVES = 1 << _HALF_BITS | 1
_LOW_HALF = (1 << _HALF_BITS) - 1


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    heaviest: int = 16,
) -> DataFrame:
    """The `keys` and the 64-bit `fingerprint` of each distinct pair of keys and text.

    The terms are a whole text's distinct lower-cased words. Each votes on every bit, for or against
    as its hash says, and with its length as weight, up to `heaviest`: longer words are rarer and
    say more. Nothing depends on the rest of the corpus, so fingerprints can be stored and compared
    later. A tied bit is 0, and so a null or blank text has fingerprint 0. Keys may be null, and
    other columns are ignored. Votes are summed before the shuffle, which carries one row per text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = {f"key_{place}": F.col(key) for place, key in enumerate(keys)} | {
        "text_hash": F.xxhash64(whole)
    }
    terms = F.array_distinct(
        F.split(F.regexp_replace(F.lower(whole), r"[\x09-\x0D]", " "), " ")
    )
    listed = docs.select(
        *(value.alias(name) for name, value in named.items()), terms.alias("terms")
    )
    voters = listed.select(*named, F.explode_outer("terms").alias("term")).select(
        *named,
        F.xxhash64("term").alias("hash"),
        F.least(F.length("term"), F.lit(heaviest)).alias("weight"),
    )
    votes = [
        F.expr(f"sum((hash >> {bit} & {_BOTH_HALVES}) * weight) AS for_{bit}")
        for bit in range(_HALF_BITS)
    ]
    counted = voters.groupBy(*named).agg(F.sum("weight").alias("total"), *votes)

    def carried(bit: int) -> Column:
        in_favour = (
            f"(for_{bit % _HALF_BITS} >> {bit - bit % _HALF_BITS} & {_LOW_HALF})"
        )
        return F.expr(f"IF(2 * {in_favour} > total, shiftleft(1L, {bit}), 0L)")

    restored = (F.col(f"key_{place}").alias(key) for place, key in enumerate(keys))
    return counted.select(
        *restored, reduce(add, map(carried, range(BITS))).alias("fingerprint")
    )


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / BITS


def find_neighbours(
    prints: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Rows of a `fingerprint` of the stored `prints` and a list of other fingerprints `near` it.

    Taken together, a fingerprint's lists name each one within `radius` exactly once; one without
    any has no row. Two such fingerprints agree on all but `radius` of their `blocks`, so there is
    one table for each choice of agreeing blocks, keyed by them. A crowded key is cut into tiles of
    about `tile_size`, and its tiles meet two at a time.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than bits"
        )
    key_masks, passed_over = _build_table_masks(radius, blocks)
    distinct = prints.select("fingerprint").dropna().distinct()
    entries = distinct.select(
        "fingerprint", F.posexplode(key_masks).alias("table", "mask")
    )
    entries = entries.select(
        "fingerprint", "table", F.expr("fingerprint & mask AS key")
    )
    bucket = ["table", "key"]
    shared = entries.groupBy(*bucket).count().filter("count > 1")
    shared = shared.select(*bucket, F.ceil(F.col("count") / tile_size).alias("tiles"))
    members = lookup(entries, shared, bucket, spread_by="fingerprint")
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    tiles = materialize(
        members.groupBy(*bucket, "tiles", tile).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    partners = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    opposite = partners.selectExpr(
        *bucket, "partner AS tile", "tile AS partner", "members AS others"
    )
    met = partners.join(opposite, [*bucket, "tile", "partner"])

    def near(one: Column) -> Column:
        def belongs_here(other: Column) -> Column:
            # A pair is reported by the first table that finds it: it differs in each block passed over.
            return F.forall(
                F.get(passed_over, "table"),
                lambda mask: one.bitwiseXOR(other).bitwiseAND(mask) != 0,
            )

        close = F.filter(
            "others",
            lambda other: hamming_distance(one, other).between(1, radius)
            & belongs_here(other),
        )
        return F.struct(one.alias("fingerprint"), close.alias("near"))

    return met.select(
        F.inline(
            F.filter(
                F.transform("members", near), lambda found: F.size(found["near"]) > 0
            )
        )
    )


def with_neighbour_count(
    prints: DataFrame, name: str = "n_near", **search
) -> DataFrame:
    """Add to each of the stored `prints` how many other rows have its fingerprint or one of its `neighbours`.

    Any column called `name` is replaced. A null fingerprint is near nothing.
    """
    copies = (
        prints.groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    lists = lookup(
        materialize(find_neighbours(prints, **search)),
        copies,
        ["fingerprint"],
        spread_by="near",
        how="left",
    )
    # Each neighbour counts once, and one that several rows share adds the rest to its own neighbours and itself.
    further = (F.col("copies") - 1).alias("others")
    counts = (
        lists.select("fingerprint", F.size("near").cast("bigint").alias("others"))
        .union(lists.filter("copies > 1").select(F.explode("near"), further))
        .union(copies.select("fingerprint", further))
    )
    totals = counts.groupBy("fingerprint").agg(F.sum("others").alias("others"))
    rows = prints.select("fingerprint", F.struct("*").alias("row")).withColumn(
        "content", F.to_json("row")
    )
    counted = lookup(rows, totals, ["fingerprint"], spread_by="content", how="left")
    return counted.select(
        F.col("row").withField(name, F.coalesce("others", F.lit(0))).alias("row")
    ).select("row.*")


def _build_table_masks(radius: int, blocks: int) -> tuple[Column, Column]:
    """For each table the mask of its key, and the masks of the lower blocks that the key leaves out."""

    def mask(chosen) -> int:
        bits = sum(1 << bit for bit in range(BITS) if bit * blocks // BITS in chosen)
        return int.from_bytes(bits.to_bytes(BITS // 8), signed=True)

    choices = list(combinations(range(blocks), blocks - radius))
    passed_over = [
        [mask([block]) for block in range(chosen[-1]) if block not in chosen]
        for chosen in choices
    ]
    return F.lit(list(map(mask, choices))).cast("array<bigint>"), F.lit(
        passed_over
    ).cast("array<array<bigint>>")
