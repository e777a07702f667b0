"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import random
import re

import pytest
from pyspark.sql.functions import col, size

from shelfledger.llm.credentials import RULES, SECRET, redacted, scan_secrets
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_dicts,
    has_python_step,
    with_conflicting_columns,
)

_ACCESS = "AKIA" + "MADEUP00" * 2
_HEX = "0123456789abcdef" * 2
_OPAQUE = "MadeUp0" * 5
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_standalone_spans(text: str) -> list[tuple[str, int, int]]:
    """Use Python regexes to find the spans that are reported without a complementary match."""
    spans = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def _link_spans_brute_force(text: str, max_distance: int) -> list[tuple]:
    """Compute the expected spans and their linked kinds by comparing all pairs of matches."""
    candidates = {}
    for rule in sorted(RULES, key=lambda rule: rule.weak):
        for match in re.finditer(rule.pattern, text, re.A):
            if re.search(rule.condition, match[0]):
                paragraph = len(re.findall(r"\n[ \t\r]*\n", text[: match.start()]))
                candidates.setdefault(
                    (*match.span(), rule.role), (*match.span(), paragraph, rule)
                )
    spans = []
    for start, end, paragraph, rule in sorted(
        candidates.values(),
        key=lambda candidate: (candidate[0], RULES.index(candidate[3])),
    ):
        nearby_rules = (
            other
            for other_start, other_end, other_paragraph, other in candidates.values()
            if other_paragraph == paragraph
            and max(other_start - end, start - other_end) <= max_distance
        )
        linked_kinds = sorted(
            {
                other.kind
                for other in nearby_rules
                if (other.role == SECRET) != (rule.role == SECRET)
            }
        )
        if linked_kinds or not rule.weak:
            spans.append((start, end, rule.kind, linked_kinds))
    return spans


def _collect_secrets(spark, texts) -> dict[str, list[tuple]]:
    rows = collect_dicts(scan_secrets(make_documents_df(spark, enumerate(texts))))
    return {
        r["text"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]]
        for r in rows
    }


def test_strong_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["token", "API_Key", "ſecret", "passwd", *"==:\"' \n😀é"]
    fragments += ["abc", "abcdef", "AKIA", _ACCESS, _HEX[:12]]
    fuzzed_rows = [
        (index % 500 or None, "".join(rng.choices(fragments, k=index % 40)))
        for index in range(1500)
    ]
    input_rows = [
        *EDGE_CASE_ROWS,
        *fuzzed_rows,
        *fuzzed_rows[:50],
        (0, "token=token =abcdefg"),
        (0, f"{LONG_TEXT} {_ACCESS}"),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(
            make_documents_df(spark, input_rows), "secrets start kind text_hash spans"
        )
    )
    rows = collect_dicts(scanned_df)
    assert len(rows) == len(input_rows) and not has_python_step(scanned_df)
    for row in rows:
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if s["kind"] in ("assign", "access", "hex")
        ]
        assert (spans, row["spans"]) == (
            find_standalone_spans(row["text"] or ""),
            "spans",
        )


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        "user=ann": [],
        f"see {_OPAQUE}": [],
        "user=ann host=db.example.org": [],
        f"read https://example.org/{_OPAQUE}": [],
        "user=ann\n \npwd=abc": [],
        "user=ann\npwd=abc": [("login", "user=ann"), ("passphrase", "pwd=abc")],
        f"{_OPAQUE} {_ACCESS}": [("opaque", _OPAQUE), ("access", _ACCESS)],
        "password=abcdefg host: example.org.": [
            ("assign", "password=abcdefg"),
            ("endpoint", "host: example.org"),
        ],
        "db://ann:pw@example.org:1/x": [
            ("endpoint", "db://ann:pw@example.org:1"),
            ("userinfo", "//ann:pw@"),
        ],
        f"{_HEX}{' ' * 200}login=ann": [("hex", _HEX), ("login", "login=ann")],
        f"{_HEX}{' ' * 201}login=ann": [("hex", _HEX)],
    }
    assert _collect_secrets(spark, expected) == expected


def test_spans_list_linked_kinds(spark):
    [row] = collect_dicts(
        scan_secrets(
            make_documents_df(spark, [(1, f"{_ACCESS} {_OPAQUE} https://example.org")])
        )
    )
    assert [span["linked"] for span in row["secrets"]] == [
        ["opaque"],
        ["access", "endpoint"],
        ["opaque"],
    ]


@pytest.mark.parametrize("reach", [0, 25, 2**31 - 1])
def test_span_links_match_brute_force(spark, reach):
    rng = random.Random(reach)
    fragments = [
        _ACCESS,
        _HEX,
        _OPAQUE,
        "user=ann",
        "pwd=abc",
        "password=abcdefg",
        "host=a.example",
    ]
    fragments += [
        "db://ann:pw@b.example",
        *"      ,😀\n",
        "\n\n",
        "\n \r\n",
        "some filler words between them",
    ]
    texts = ["".join(rng.choices(fragments, k=index % 90)) for index in range(900)]
    for row in scan_secrets(
        make_documents_df(spark, enumerate(texts)), reach=reach
    ).collect():
        assert [tuple(span) for span in row.secrets] == _link_spans_brute_force(
            row.text, reach
        )


def test_reports_only_strong_spans_without_complementary_rules(spark):
    docs_df = make_documents_df(spark, [(1, f"user=ann pwd=abc {_HEX}")])
    for kinds, expected in {("login",): [], ("hex", "passphrase"): ["hex"]}.items():
        scanned_df = scan_secrets(
            docs_df, [rule for rule in RULES if rule.kind in kinds]
        )
        assert [span.kind for span in scanned_df.first().secrets] == expected


def test_filtered_scan_reads_and_matches_once_without_shuffle(spark, tmp_path, capsys):
    make_documents_df(spark, [(1, _HEX)]).write.parquet(f"{tmp_path}/docs")
    scan_secrets(spark.read.parquet(f"{tmp_path}/docs")).filter(
        size("secrets") > 0
    ).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("FileScan", "Generate", "Exchange")
    ] == [1, 1, 0]
    assert sum("regexp_extract_all" in line for line in plan.splitlines()) == 1


def test_scan_supports_structured_streaming(spark, tmp_path):
    make_documents_df(spark, [(1, "user=ann pwd=abc"), (2, None)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    scanned_df = scan_secrets(
        spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(f"{tmp_path}/inbox")
    )
    writer = scanned_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/scanned").awaitTermination()
    kinds_df = spark.read.parquet(f"{tmp_path}/scanned").select(
        "doc_id", "secrets.kind"
    )
    assert dict(kinds_df.collect()) == {1: ["login", "passphrase"], 2: []}


def test_redaction_masks_overlapping_spans_once(spark):
    expected = {
        None: None,
        "": "",
        "plain": "plain",
        f'😀 token = "{_HEX}" é {_ACCESS}': '😀 [REDACTED]" é [REDACTED]',
        f"{_HEX}{_ACCESS} end": "[REDACTED] end",
        f"secret={_HEX}-{_HEX}-x, then": "[REDACTED], then",
        f"é {_ACCESS} pwd=abc\n" * 10_000: "é [REDACTED] [REDACTED]\n" * 10_000,
    }
    scanned_df = scan_secrets(make_documents_df(spark, enumerate(expected)))
    assert (
        dict(scanned_df.select("text", redacted(col("text"), col("secrets"))).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
