"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong patterns are specific enough to be reported wherever they occur. Weak ones, such as a username, a host or a
random-looking token, are common in harmless text. Those are reported only if an interval join finds a complementary
part nearby in the same paragraph. Paragraphs never span documents, so the join runs on each row's sorted intervals,
and the corpus is read once with no shuffle. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

from shelfledger.functions.columns import null_to_zero

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """Detects one kind of credential part. Its spans are the leftmost, non-overlapping matches of a Java regex.

    If `condition` is set, matches that don't contain that regex are dropped. A `weak` rule's matches are reported
    only when linked to a complementary part.
    """

    kind: str
    role: str
    pattern: str
    condition: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        condition=r"""^[^:=]*+[:=] *+["']?+.{6}""",
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{24,}"),
    CredentialRule(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        weak=True,
    ),
    CredentialRule(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])p(?:wd|ass(?:word|wd|phrase|code)?){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
        weak=True,
    ),
    CredentialRule("userinfo", SECRET, r"//[^\s/:@]++:[^\s/@]++@", weak=True),
    CredentialRule(
        "opaque",
        SECRET,
        r"(?<![\w+/.-])[A-Za-z0-9][\w+/-]{23,}+={0,2}",
        condition=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z0-9])(?:[a-z][a-z0-9]*+://(?:[^\s/@]++@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://))"
        r"\w(?:[\w.-]*\w)?(?::[0-9]+)?",
        weak=True,
    ),
)

_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"


def scan_secrets(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 200
) -> DataFrame:
    """Add `secrets`, an array of (start, end, kind, linked) ordered by start and then by rule.

    Offsets are 0-based in code points, and ends are exclusive. A secret is linked to an identifier or endpoint if
    they start in the same paragraph and are at most `reach` characters apart; `linked` lists the kinds linked to a
    span. A weak span that exactly duplicates a strong one is dropped.

    Null or empty text has no spans. Rows are scanned independently, so `docs` may be a streaming DataFrame, and
    duplicate rows each get their spans. Other columns are unchanged.
    """
    if not rules or reach < 0:
        raise ValueError(
            "a scan needs at least one rule, and the reach can't be negative"
        )
    text = coalesce(col("text").cast("string"), lit(""))

    def to_sortable_span(part: Column) -> Column:
        span = struct(
            *(part[name].alias(name) for name in ("start", "end", "kind", "linked"))
        )
        return struct(part["start"], part["rule"], span.alias("span"))

    def build_findings(matches: Column) -> Column:
        linked = _link_parts(
            _build_credential_parts(
                matches, _find_spans(text, _PARAGRAPH_BREAK), rules
            ),
            reach,
        )
        reportable = F.filter(
            linked, lambda part: ~part["weak"] | (size(part["linked"]) > 0)
        )
        return when(
            size(matches) > 0,
            sort_array(transform(reportable, to_sortable_span))["span"],
        ).otherwise(array())

    # Spark would inline a plain projection into every downstream filter, but it evaluates a generator only once.
    return docs.drop("secrets").select(
        "*",
        explode(
            array(_evaluate_once(build_findings, _find_rule_matches(text, rules)))
        ).alias("secrets"),
    )


def redacted(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping or adjacent spans with a single mask. Null text stays null."""

    def mask_spans(running_max_ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def get_preceding_text(span: Column, index: Column) -> Column:
            prev_end = null_to_zero(get(running_max_ends, index - 1))
            return when(
                (index == 0) | (span["start"] > prev_end),
                slice_text(prev_end, span["start"]),
            )

        trailing_text = slice_text(element_at(running_max_ends, -1), size(characters))
        return array_join(
            array_append(transform(secrets, get_preceding_text), trailing_text), mask
        )

    # Slice a character array so that the cost doesn't grow with the offset into a long text.
    masked = _evaluate_once(
        mask_spans, _prefix_scan(secrets["end"], greatest), split(text, "")
    )
    return when(size(secrets) > 0, masked).otherwise(text)


def _find_rule_matches(text: Column, rules: Sequence[CredentialRule]) -> Column:
    """Return the spans of all rules. Weak identifier and endpoint rules run only if the text contains a secret."""
    primary_spans, dependent_spans = [], []
    for rule_index, rule in enumerate(rules):
        needs_secret = rule.weak and rule.role != SECRET
        (dependent_spans if needs_secret else primary_spans).append(
            _find_spans(text, rule.pattern, rule_index, rule.condition)
        )
    is_secret = lit([rule.role == SECRET for rule in rules])

    def add_dependent_spans(spans: Column) -> Column:
        has_secret = exists(spans, lambda span: is_secret[span["rule"]])
        return when(has_secret, concat(spans, *dependent_spans)).otherwise(spans)

    return _evaluate_once(
        add_dependent_spans, concat(*(primary_spans or dependent_spans))
    )


def _build_credential_parts(
    matches: Column, breaks: Column, rules: Sequence[CredentialRule]
) -> Column:
    """Sort matches by start, adding their rule's attributes and `scope`, the index of the paragraph they start in.

    Matches are deduplicated on span and role, preferring strong rules.
    """

    def annotate_matches(breaks: Column) -> Column:
        def build_part(match: Column) -> Column:
            role, weak, kind = (
                lit([getattr(rule, name) for rule in rules])[match["rule"]].alias(name)
                for name in ("role", "weak", "kind")
            )
            start, end, rule = (
                match[name].alias(name) for name in ("start", "end", "rule")
            )
            scope = _partition_point(
                breaks,
                lambda paragraph_break: paragraph_break["start"] < match["start"],
            )
            return struct(start, end, role, weak, rule, kind, scope.alias("scope"))

        return sort_array(transform(matches, build_part))

    def deduplicate(parts: Column) -> Column:
        def dedup_key(part: Column) -> Column:
            return struct(
                *(part[name].alias(name) for name in ("start", "end", "role"))
            )

        return F.filter(
            parts,
            lambda part, index: (index == 0)
            | (dedup_key(part) != dedup_key(get(parts, index - 1))),
        )

    return _evaluate_once(deduplicate, _evaluate_once(annotate_matches, breaks))


def _link_parts(parts: Column, reach: int) -> Column:
    """Add `linked` to every part using an interval join.

    Matches of one rule don't overlap, so they are sorted by start, end and scope alike. A binary search finds the
    first one that isn't before a part's range; if that one is past the range, so are the rest. Pairs are never
    materialized, even for a text made up entirely of credentials.
    """

    def with_links(part: Column, parts_by_rule: Column) -> Column:
        def is_before_range(other: Column) -> Column:
            return (other["scope"] < part["scope"]) | (
                part["start"] - other["end"] > reach
            )

        def is_complementary(other: Column) -> Column:
            is_near = (other["scope"] == part["scope"]) & (
                other["start"] - part["end"] <= reach
            )
            return is_near & ((part["role"] == SECRET) != (other["role"] == SECRET))

        candidates = transform(
            parts_by_rule,
            lambda rule_parts: get(
                rule_parts, _partition_point(rule_parts, is_before_range)
            ),
        )
        return part.withField(
            "linked",
            sort_array(array_distinct(F.filter(candidates, is_complementary)["kind"])),
        )

    def join_parts(parts: Column) -> Column:
        def filter_by_rule(rule: Column) -> Column:
            return F.filter(parts, lambda part: part["rule"] == rule)

        def probe(parts_by_rule: Column) -> Column:
            return transform(parts, lambda part: with_links(part, parts_by_rule))

        return _evaluate_once(
            probe, transform(array_distinct(parts["rule"]), filter_by_rule)
        )

    return _evaluate_once(join_parts, parts)


def _find_spans(
    text: Column, pattern: str, rule_index: int = -1, condition: str = ""
) -> Column:
    """Return (start, end, rule) for each regex match. Offsets are cumulative sums of the match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match)).alias("start"),
            end.alias("end"),
            lit(rule_index).alias("rule"),
        )
        return when(match.rlike(condition), struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            try_add,
        )
        return array_compact(zip_with(matches, ends, build_span))

    return _evaluate_once(locate_matches, regexp_extract_all(text, lit(pattern), 0))


def _partition_point(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy `predicate` by binary search. They must form a prefix of the array."""

    def step(count: Column, exponent: Column) -> Column:
        candidate_count = count + F.pow(lit(2), exponent).cast("int")
        return when(
            predicate(get(values, candidate_count - 1)), candidate_count
        ).otherwise(count)

    return aggregate(sequence(log2(size(values) + 1).cast("int"), lit(0)), lit(0), step)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative numbers, doubling the lookback at each step."""

    def step(acc: Column, exponent: Column) -> Column:
        distance = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, index: combine(
                value, null_to_zero(get(acc, index - distance))
            ),
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound_values) + 1).cast("int")),
            bound_values,
            step,
        )

    return _evaluate_once(scan, values)


def _evaluate_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply `func` to the values, evaluating each only once however often the lambdas in `func` reference it."""
    names = [f"value{index}" for index in range(len(values))]
    bindings = array(struct(*(value.alias(name) for name, value in zip(names, values))))
    return transform(bindings, lambda row: func(*(row[name] for name in names)))[0]
