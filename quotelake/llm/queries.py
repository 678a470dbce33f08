"""Predefined corpus jobs. Each takes a Spark session and a data directory, and processes full tables and texts."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.bpe import BytePairCodec, with_decoded_text, with_token_ids
from quotelake.llm.chat import build_chat_windows
from quotelake.llm.exact_dedup import find_exact_duplicates
from quotelake.llm.inputs import read_corpus, resolve_tokenizer_file
from quotelake.llm.mixing import MixConfig, plan_mix
from quotelake.llm.near_dedup import find_near_duplicates
from quotelake.llm.secret_scan import RULES, scan_secrets
from quotelake.llm.simhash import compute_fingerprints, with_neighbour_count
from quotelake.llm.token_counts import PieceCounter, with_token_count
from quotelake.llm.toxicity import Scorer, fit_toxicity, with_toxicity
from quotelake.llm.warc import build_page_index, read_archives, write_archives
from quotelake.session import materialize, repartition_if_small
from quotelake.sources.files import fresh_location

TRAINING_MIX = MixConfig(weights=(5, 2, 1), scale=1.0, most_repeats=3)
TOXICITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_scorer(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Scorer:
    """Train a toxicity scorer on the `docs` that have labels in `data_dir`, excluding the holdout set."""
    return fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, then read back and index the archives."""
    archive_dir = fresh_location(spark).path
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir, payloads=False)).drop(
        "path", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and whether it meets the rejection threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs, train_toxicity_scorer(spark, docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    dedup_results = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return dedup_results.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "kept"
    )


def close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the number of other documents within Hamming distance 3."""
    return with_neighbour_count(
        materialize(compute_fingerprints(read_corpus(spark, data_dir, "documents")))
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations into windows of at most 2,048 tokens, with the spans to train on."""
    return build_chat_windows(
        read_corpus(spark, data_dir, "conversations"),
        BytePairCodec.from_file(resolve_tokenizer_file()).count,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix_plan = plan_mix(read_corpus(spark, data_dir, "documents"), TRAINING_MIX)
    return mix_plan.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    codec = BytePairCodec.from_file(resolve_tokenizer_file())
    encoded = with_token_ids(
        repartition_if_small(read_corpus(spark, data_dir, "documents")), codec
    )
    return with_decoded_text(encoded, codec, name="decoded").select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case."""
    dedup_results = find_exact_duplicates(
        read_corpus(spark, data_dir, "documents"), keep_largest=True
    )
    return dedup_results.selectExpr(
        "id AS doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus the spans of all its findings.

    A strong finding spans its full match, so the span of an assignment starts at the key name.
    """
    scanned = scan_secrets(read_corpus(spark, data_dir, "documents"))
    kinds = F.lit([rule.kind for rule in RULES])

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def to_span(finding: Column) -> Column:
        start = (
            F.when(finding["weak"], finding["start"])
            .otherwise(finding["match_start"])
            .alias("start")
        )
        rule_position = F.array_position(kinds, finding["kind"]).alias("place")
        return F.struct(
            start,
            rule_position,
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        spans = F.array_sort(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy longest-match against the byte-level vocabulary."""
    counter = PieceCounter.from_byte_level_file(resolve_tokenizer_file())
    return with_token_count(
        repartition_if_small(read_corpus(spark, data_dir, "documents")), counter
    ).select("doc_id", "n_tokens")


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<u4")
    bounds = pairwise(lists.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds],
        pa.string(),
    )
