"""Mix sources to target weights by upsampling or downsampling documents. Uses built-in functions only.

Sizes are summed per source, the budget is allocated by weight, and each source's sampling rate is
its target divided by its size. A document gets floor(rate) copies, plus one if its hash falls below
the rate's fractional part. Documents are never grouped, so sources can be arbitrarily skewed.

Sampling variance can leave a small source, or one with a few huge documents, far from its target.
To reduce this error, sampling is tried with several seeds and each source uses the one closest to
its target, similar to rejective sampling (Fuller, 2009).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup
from quotelake.operators.ranking import add_row_numbers
from quotelake.session import materialize, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"

# Number of hash bits that a double can represent exactly.
_DRAW_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` maps each source to its weight; unlisted sources are dropped. If it is a sequence, the
    weights are assigned cyclically to sources in code point order, with the null source last.
    The target size is `scale` times the corpus size. Each document appears at most `most_repeats`
    times, and any source's shortfall is redistributed to the others by weight. Each source uses the
    best of `attempts` samples. With a single attempt, each document is sampled independently.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    most_repeats: int = 3
    seed: int = 0
    attempts: int = 32

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.most_repeats < 1:
            raise ValueError(
                "a recipe needs weights and a scale that are not negative, and at least one repeat"
            )
        if self.attempts < 1:
            raise ValueError("a recipe needs at least one attempt at the draw")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row of `docs` as a `doc` struct with its `size`, `source_size`, `target` and `copies`.

    Sizes are word counts of the full text; null text counts as zero. Null is treated as its own
    source. A source with no words has target 0 and is not sampled. Sampling hashes the seed and the
    key (or the text if the key is null), so it is deterministic and duplicate rows get the same result.
    """
    sampling_key = F.coalesce(F.col(key).cast("string"), F.col(text))
    sized_docs = docs.select(
        F.struct("*").alias("doc"),
        _source_key(F.col(source)).alias("source_key"),
        F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), sampling_key).alias("ticket"),
    )
    doc_sizes = materialize(sized_docs.drop("doc"))
    sources = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    source_rates = _allocate_targets(sources, config).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    plan = lookup(
        sized_docs,
        _with_best_attempt(source_rates, doc_sizes, config.attempts),
        ["source_key"],
        spread_by="ticket",
    )
    copies = F.floor("rate") + _draw_extra_copy(F.col("attempt")).cast("int")
    return plan.select(
        "doc", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns. Empty input returns no rows."""
    plan = plan_mix(docs, config, key, text, source)
    return plan.select("doc", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "doc.*"
    )


def _draw_extra_copy(attempt: Column) -> Column:
    """Run a Bernoulli trial seeded by the document hash (`ticket`), using the fractional part of `rate` as its probability."""
    uniform = F.shiftrightunsigned(
        F.xxhash64("ticket", attempt.cast("int")), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    return uniform < F.col("rate") % 1


def _with_best_attempt(
    sources: DataFrame, doc_sizes: DataFrame, attempts: int
) -> DataFrame:
    """Add the `attempt` closest to each source's target, taking the first on ties. All attempts are summed map-side."""
    extra_sizes = (
        F.sum(F.col("size") * _draw_extra_copy(F.lit(attempt)).cast("int"))
        for attempt in range(1, attempts + 1)
    )
    with_rate = lookup(doc_sizes, sources, ["source_key"], spread_by="ticket")
    attempt_totals = with_rate.groupBy(*sources.columns).agg(
        F.array(*extra_sizes).alias("won")
    )
    errors = F.transform(
        "won", lambda n_words: F.abs(n_words - F.col("rate") % 1 * F.col("source_size"))
    )
    return attempt_totals.select(
        *sources.columns, F.array_position(errors, F.array_min(errors)).alias("attempt")
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves source order and sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("~"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(name)) for name in weights))
        weight = F.map_from_arrays(
            keys, F.lit([float(value) for value in weights.values()])
        )[F.col("source_key")]
    else:
        sources = add_row_numbers(sources, ["source_key"], "place", start=0)
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
    return sources.select(
        "source_key", "source_size", F.coalesce(weight, F.lit(0.0)).alias("weight")
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling, redistributing the shortfall of capped sources."""
    sources, totals = materialize_with_metrics(
        _with_weights(sources, config.weights),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget = config.scale * (totals["size"] or 0)
    capacity = (F.col("source_size") * config.most_repeats).cast("double")
    words_per_weight = 0.0
    prev_n_capped = 0
    capped_size = 0.0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_size) / uncapped_weight
        )
        is_capped = capacity < F.col("weight") * words_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped:
            break
        prev_n_capped = n_capped
    return sources.select(
        "source_key",
        "source_size",
        F.least(capacity, F.col("weight") * words_per_weight).alias("target"),
    )
