"""Finding secrets in texts, including credentials that come in several parts. Uses built-in functions only.

Strong rules are reported wherever they match. Weak ones, such as a short password, a user name
or a host, would flood a report. They count only where a complementary part stands near them in
the same scope: an identifier or endpoint for a secret, and a secret for either of those.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A kind of finding. Matches are leftmost, do not overlap, and stay within a line.

    The finding is the `group` of the match, which must reach the match's end. One whose length is
    not from `shortest` to `longest` is dropped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    shortest: int = 1
    longest: int = (1 << 31) - 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNED_SECRET = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"

RULES = (
    Rule("assign", SECRET, _ASSIGNED_SECRET, group=2, shortest=12),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", SECRET, r"[0-9a-f]{16,}"),
    Rule(
        "short_secret",
        SECRET,
        _ASSIGNED_SECRET,
        group=2,
        shortest=4,
        longest=11,
        weak=True,
    ),
    Rule("bare_key", SECRET, r"[A-Za-z0-9+/]{40,}", longest=40, weak=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(user(?:_?name)?|login|client_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        group=2,
        weak=True,
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(://|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://))(\w[\w.:@-]*)",
        group=2,
        weak=True,
    ),
)

# A scope is a paragraph or a section of a settings file.
_SCOPE_BREAK = r"\n[\x20\t\r]*[\n\[]"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = 200,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of `docs`: its key and its `findings`, ordered by start and then as in `rules`.

    A finding has `start` and `end` (code points from 0, end exclusive), `kind`, `role`, `weak`, and
    whether it is `linked` to a complementary part at most `reach` code points away. Parts that
    overlap do not vouch for each other. Whole texts are scanned, once, and only lengths leave the
    scan, so no secret is stored or shuffled. A null or empty text has no findings. Rows with equal
    or null keys are scanned each on its own, and other columns are ignored.

    `match_start` is where the finding's whole match begins: for an assigned value, at its name.
    """
    matches = F.array(
        *(_extract_matches(F.coalesce(F.col(text), F.lit("")), rule) for rule in rules)
    )
    row = F.monotonically_increasing_id().alias("row")
    scanned = materialize(
        docs.select(row, F.col(key).alias("key"), matches.alias("matches"))
    )
    reported = _with_links(_locate_findings(scanned, rules), reach).filter(
        ~F.col("weak") | F.col("linked")
    )

    fields = ["start", "end", "kind", "role", "weak", "linked", "match_start"]
    in_order = F.array_sort(
        F.collect_list(F.struct("start", "rule", F.struct(*fields).alias("finding")))
    )
    found = reported.groupBy("row").agg(in_order["finding"].alias("findings"))
    findings = F.coalesce("findings", F.array()).alias("findings")
    return scanned.join(found, "row", "left").select(F.col("key").alias(key), findings)


def _extract_matches(text: Column, rule: Rule) -> Column:
    """For each match: how far it ends after the last, its own and its finding's length, and scopes begun between."""
    pattern = F.lit(rule.pattern)
    matched = F.regexp_extract_all(text, pattern, 0).alias("match")
    finding = F.regexp_extract_all(text, pattern, rule.group).alias("finding")
    pieces = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), matched, finding)

    def measure(piece: Column) -> Column:
        return F.struct(
            (F.length(piece["gap"]) + F.length(piece["match"])).alias("step"),
            F.length(piece["match"]).alias("match_length"),
            F.length(piece["finding"]).alias("length"),
            F.regexp_count(piece["gap"], F.lit(_SCOPE_BREAK)).alias("breaks"),
        )

    return F.when(text.rlike(rule.pattern), F.transform(pieces, measure))


def _locate_findings(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per finding of the right length, placed by running sums over the matches of its text."""
    by_rule = scanned.select("row", F.posexplode("matches").alias("rule", "matches"))
    steps = by_rule.select(
        "row", "rule", F.posexplode("matches").alias("place", "match")
    ).repartition("row")
    so_far = (
        Window.partitionBy("row", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    traits = ("kind", "role", "weak", "shortest", "longest")
    placed = steps.select(
        "row",
        "rule",
        "match.length",
        F.sum("match.step").over(so_far).alias("end"),
        (F.sum("match.step").over(so_far) - F.col("match.match_length")).alias(
            "match_start"
        ),
        F.sum("match.breaks").over(so_far).alias("scope"),
        *(
            F.get(F.lit([getattr(rule, name) for rule in rules]), "rule").alias(name)
            for name in traits
        ),
    )
    return placed.filter("length BETWEEN shortest AND longest").withColumn(
        "start", F.col("end") - F.col("length")
    )


def _with_links(parts: DataFrame, reach: int) -> DataFrame:
    """Add `linked` by an interval join. Parts meet in cells of the text, each of which has room for only a few."""

    def cells(margin: int) -> Column:
        first = F.col("start") - margin
        last = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(first / (reach + 1)), F.floor(last / (reach + 1)))
        ).alias("cell")

    own = parts.select("row", "scope", "rule", "role", "start", "end", cells(0))
    others = parts.select(
        "row", "scope", F.struct("role", "start", "end").alias("other"), cells(reach)
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    met = own.join(others, ["row", "scope", "cell"]).filter(
        complementary & distance.between(0, reach)
    )
    linked = met.select("row", "rule", "start", F.lit(True).alias("linked")).distinct()
    return parts.join(linked, ["row", "rule", "start"], "left").fillna(
        {"linked": False}
    )
