"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Each round of a binomial tree merges the runs of
`fan_in` adjacent nodes and reduces equal entries to the smallest identifier. A plain tree would
end in a single task, so each round also splits the digest range into `fan_in` shards, as in a
reduce-scatter (Thakur et al., 2005). As a result, a task never holds much more than one partition's
digests, and a text takes one entry per run regardless of how many duplicates it has.
"""

import hashlib
import string
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import text_function
from quotelake.llm.selection import select_kept_rows, keyed_texts, join_texts
from quotelake.operators.joins import lookup
from quotelake.session import materialize, materialize_with_metrics

# A text's signature (the `proof` field) is its SHA-256, used as the sort key, followed by its length
# and an independent hash to confirm matches. Entries are combined only if all three are equal.
_SIGNATURE_STRUCT = struct.Struct(">32sQQ")
_ENTRY_DTYPE = np.dtype(
    [("proof", f"S{_SIGNATURE_STRUCT.size}"), ("rank", "i8"), ("rows", "i8")]
)

_RUN_SCHEMA = "node bigint, shard bigint, entries binary"
_GROUP_SCHEMA = "proof binary, rank bigint, group_size bigint"


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 4,
    compare_texts: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for each row of `docs`.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    Each group keeps its smallest integer key, or its largest with `keep_largest`. Duplicate rows
    each count toward the group size and get the same result. A row with a null key cannot be
    referenced, so it is always kept as a singleton group. Other columns are ignored.

    With `compare_texts`, the lowercased texts in each group are also compared byte for byte. This
    costs a second scan, but a hash collision raises an error instead of silently dropping a text.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = keyed_texts(docs, key, text)
    signature = text_function(docs.sparkSession, _compute_signatures, "binary")("text")
    hashed_docs = texts.select(
        "id",
        "text_hash",
        signature.alias("proof"),
        F.spark_partition_id().alias("node"),
    )
    hashed_docs, metrics = materialize_with_metrics(
        hashed_docs, last_node=F.max("node")
    )

    # Bitwise NOT reverses the order of ids without overflow.
    sort_key = F.bitwise_not if keep_largest else F.col
    leaves = hashed_docs.filter("id IS NOT NULL").select(
        "node", "proof", sort_key("id").alias("rank")
    )
    duplicate_groups = _tree_merge(leaves, (metrics["last_node"] or 0) + 1, fan_in)
    in_group = F.col("id").isNotNull() & F.col("rank").isNotNull()
    keep_id = F.when(in_group, sort_key("rank")).otherwise(F.col("id"))
    results = lookup(
        hashed_docs, duplicate_groups, ["proof"], spread_by="id", how="left"
    ).select(
        "id",
        keep_id.alias("keep_id"),
        F.when(in_group, F.col("group_size")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lower(F.hex(F.substring("proof", 1, hashlib.sha256().digest_size))).alias(
            "text_sha256"
        ),
        "text_hash",
    )
    if compare_texts:
        results = materialize(results)
        _check_hash_collisions(results, texts)
    return results


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. Duplicate rows are reduced to one."""
    return select_kept_rows(
        keyed_texts(docs, key, text),
        find_exact_duplicates(docs, key=key, text=text, **options),
    )


def _tree_merge(leaves: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Return the minimum rank and row count for each signature that occurs more than once."""

    def group_by_parent(runs: DataFrame):
        return runs.withColumn("node", F.floor(F.col("node") / fan_in)).groupBy(
            "node", "shard"
        )

    shards = fan_in
    runs = leaves.mapInArrow(partial(_build_leaf_runs, shards), _RUN_SCHEMA)
    while shards < n_nodes:
        shards *= fan_in
        runs = group_by_parent(runs).applyInArrow(
            _make_merge_round(shards), _RUN_SCHEMA
        )
    return group_by_parent(runs).applyInArrow(_find_duplicate_entries, _GROUP_SCHEMA)


def _check_hash_collisions(results: DataFrame, texts: DataFrame) -> None:
    duplicates = join_texts(
        results.filter("group_size > 1")
        .select("id", "text_hash", "keep_id")
        .distinct(),
        texts,
    )
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    collision = (
        duplicates.select("keep_id", lowercased)
        .distinct()
        .groupBy("keep_id")
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise RuntimeError(
            f"different texts share all digests with document {collision.keep_id}"
        )


def _compute_signatures(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    signatures = [
        _SIGNATURE_STRUCT.pack(
            hashlib.sha256(text).digest(), len(text), xxhash.xxh3_64_intdigest(text)
        )
        for text in lowercased
    ]
    return pa.array(signatures, pa.binary())


def _merged(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with one entry per signature. NumPy's stable sort exploits presorted runs."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["proof"], kind="stable")]
    group_starts = np.flatnonzero(
        np.r_[True, entries["proof"][1:] != entries["proof"][:-1]]
    )
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["rows"] = np.add.reduceat(entries["rows"], group_starts)
    return merged


def _shard_run(run: np.ndarray, node: int, shards: int) -> pa.Table:
    """Partition a run into `shards` equal digest ranges and return the non-empty slices."""
    prefixes = run["proof"].astype("S4").view(">u4").astype(np.int64)
    shard_ids, shard_starts = np.unique(prefixes * shards >> 32, return_index=True)
    entries = [part.tobytes() for part in np.split(run, shard_starts[1:])]
    return pa.table(
        {"node": [node] * len(shard_ids), "shard": shard_ids, "entries": entries}
    )


def _build_leaf_runs(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs, node = [], None
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["proof"], entries["rank"] = (
            batch["proof"].to_pylist(),
            batch["rank"].to_numpy(),
        )
        runs.append(_merged([entries]))
        node = batch["node"][0].as_py()
    if runs:
        yield from _shard_run(_merged(runs), node, shards).to_batches()


def _merge_slices(slices: pa.Table) -> np.ndarray:
    return _merged(
        [
            np.frombuffer(entries, _ENTRY_DTYPE)
            for entries in slices["entries"].to_pylist()
        ]
    )


def _make_merge_round(shards: int):
    def merge_and_reshard(slices: pa.Table) -> pa.Table:
        return _shard_run(_merge_slices(slices), slices["node"][0].as_py(), shards)

    return merge_and_reshard


def _find_duplicate_entries(slices: pa.Table) -> pa.Table:
    run = _merge_slices(slices)
    run = run[run["rows"] > 1]
    signatures = pa.array(
        [
            signature.ljust(_SIGNATURE_STRUCT.size, b"\0")
            for signature in run["proof"].tolist()
        ],
        pa.binary(),
    )
    return pa.table(
        {"proof": signatures, "rank": run["rank"], "group_size": run["rows"]}
    )
