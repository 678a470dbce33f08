"""Tests for secret scanning against a Python regex reference. All credentials and hosts here are fake."""

import hashlib
import random
import re

import pytest

from quotelake.llm.queries import secret_report
from quotelake.llm.secret_scan import RULES, SECRET, scan_secrets
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents_table, sort_rows

ACCESS = "AKIA" + "MADEUP" * 3
BARE_KEY = "MadeUp+/" * 5
FRAGMENTS = [
    *(
        ACCESS,
        BARE_KEY,
        "AKIA",
        "SHORT",
        "0123abcd",
        "0123456789abcdef",
        "token",
        "PassWord",
        "api_key",
        "ſecret",
    ),
    *(
        "=",
        ": ",
        "'",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[part]",
        "😀",
        "user=ann",
        "host=db.invalid",
        "s://x.invalid",
    ),
    *("token=abcd", "secret = 'made-up-and-long'", "." * 15),
]


def reference_secret_scan(text: str | None, max_distance: int) -> list[tuple]:
    text = text or ""
    candidates = sorted(
        (*match.span(rule.group), rule_index)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.shortest <= len(match[rule.group]) <= rule.longest
    )

    def are_linked(left: tuple, right: tuple) -> bool:
        (_, end, _), (start, _, _) = sorted([left, right])
        in_scope = 0 <= start - end <= max_distance and not re.search(
            r"\n[ \t\r]*[\n\[]", text[end:start]
        )
        return in_scope and (RULES[left[2]].role == SECRET) != (
            RULES[right[2]].role == SECRET
        )

    annotated = [
        (candidate, any(are_linked(candidate, other) for other in candidates))
        for candidate in candidates
    ]
    findings = sorted(
        (start, rule_index, end, linked)
        for (start, end, rule_index), linked in annotated
    )
    return [
        (RULES[i].kind, start, end, linked)
        for start, i, end, linked in findings
        if linked or not RULES[i].weak
    ]


def collect_findings(spark, rows, **options) -> list[tuple]:
    scanned_rows = scan_secrets(documents_table(spark, rows), **options).collect()
    return sort_rows(
        (doc_id, [(x.kind, x.start, x.end, x.linked) for x in findings])
        for doc_id, findings in scanned_rows
    )


def test_weak_matches_require_a_complementary_match_in_scope(spark):
    expected = {
        "password=abcd": [],
        "user=ann host=db.invalid": [],
        "user=ann\npassword=abcd": ["ann", "abcd"],
        "user=ann\n \npassword=abcd": [],
        "user=ann\n[other]\npassword=abcd": [],
        f"user=ann{' ' * 191}password=abcd": ["ann", "abcd"],
        f"user=ann{' ' * 192}password=abcd": [],
        BARE_KEY: [],
        f"😀 {ACCESS} {BARE_KEY} endpoint=https://store.invalid/x": [
            ACCESS,
            BARE_KEY,
            "store.invalid",
        ],
        f"{ACCESS}\n\n{BARE_KEY}": [ACCESS],
        "user=0123456789abcdef": ["0123456789abcdef"],
    }
    findings = collect_findings(spark, enumerate(expected))
    assert {
        text: [text[x[1] : x[2]] for x in spans]
        for text, (_, spans) in zip(expected, findings)
    } == expected


@pytest.mark.parametrize("reach", [0, 30])
def test_scan_matches_reference_on_random_edge_case_and_duplicate_rows(
    large_scale, reach
):
    rng = random.Random(reach)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS[:-1], f"{LONG_TEXT} login=bob passwd=abcd"]
    texts += ["f" * 5_000 + " user=x", f"{ACCESS} token=abcd " * 200]
    rows = [*enumerate(texts), (None, ACCESS), (None, ACCESS), (0, texts[1])]
    expected = sort_rows(
        (doc_id, reference_secret_scan(text, reach)) for doc_id, text in rows
    )
    assert collect_findings(large_scale, rows, reach=reach) == expected


def test_scan_handles_empty_input_and_uses_no_python_udfs(spark):
    scanned_df = scan_secrets(documents_table(spark, []))
    assert scanned_df.collect() == [] and "Python" not in get_physical_plan(scanned_df)


def test_job_counts_and_hashes_strong_findings(spark, corpus_dir, sample_texts):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules_by_kind = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }

    def build_expected_report(text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules_by_kind.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(sum(span[0] == kind for span in spans) for kind in rules_by_kind),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = sorted(
        (doc_id, *build_expected_report(text)) for doc_id, text in sample_texts.items()
    )
    assert (
        any(row[1] for row in expected)
        and collect_sorted_rows(secret_report(spark, corpus_dir).drop("spans"))
        == expected
    )


def test_report_spans_include_assignment_name_and_are_sorted_by_start(spark, tmp_path):
    expected = {
        "😀 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        f"secret:{ACCESS}": "assign:0:29,access:7:29",
        f"{ACCESS}TOKEN=made-up-and-long": "access:0:27,assign:22:44",
    }
    documents_table(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        secret_report(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected.values())
    ]
