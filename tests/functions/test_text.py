"""Tests for text normalization, folder name sanitization and raw file parsing."""

import re

import pytest
from pyspark.sql.functions import concat, lit, transform

from shelfledger.functions import raw_files, text
from tests.builders import evaluate_expression


def test_case_conversion_affects_only_ascii_letters(spark):
    assert evaluate_expression(spark, text.ascii_upper("text"), ["s01i", "aßé"]) == {
        "s01i": "S01I",
        "aßé": "Aßé",
    }
    assert evaluate_expression(spark, text.ascii_lower("text"), ["S01I", "AİÉ"]) == {
        "S01I": "s01i",
        "AİÉ": "aİÉ",
    }


@pytest.mark.parametrize("ascii_only", [False, True])
def test_folder_names_are_safe_and_unique_per_key(spark, ascii_only):
    keys = [
        None,
        "null",
        "",
        " ",
        "007",
        "7",
        "a/b",
        "a_b",
        "A_B",
        "华东",
        "华北",
        "..",
        "𠀀" * 999,
        "𠀀" * 1000,
    ]
    names = evaluate_expression(spark, text.safe_folder_name("text", ascii_only), keys)
    assert len({name.lower() for name in names.values()}) == len(keys)
    assert all(
        re.fullmatch(r"[\w-]+", name) and len(name.encode()) < 200
        for name in names.values()
    )
    assert names["华东"].startswith("__-" if ascii_only else "华东-")


def test_parses_quoted_escaped_and_empty_fields(spark):
    expected = {
        "a,,b,": ["a", None, "b", None],
        '"a,b","",c': ["a,b", None, "c"],
        r'"say \"hi\", then go", x ': ['say "hi", then go', " x "],
        r'"a\b",c\d': [r"a\b", r"c\d"],
    }
    values = transform(raw_files.split_fields("text"), raw_files.field_value)
    assert evaluate_expression(spark, values, expected) == expected


def test_header_is_first_non_blank_line(spark):
    body = raw_files.strip_byte_order_mark("text")
    header = concat(
        raw_files.header_line_no(body), lit(":"), raw_files.header_line(body)
    )
    expected = {"a\nb": "1:a", "\ufeff \r\n\r a \rb": "3: a ", " \n ": None, "": None}
    assert evaluate_expression(spark, header, expected) == expected
