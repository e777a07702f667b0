"""Test that date and timestamp parsers accept only valid dates in the expected format."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from shelfledger.functions import dates
from shelfledger.session import session_settings
from tests.builders import evaluate_expression, make_df


def date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


_YEARS = (0, 1, 999, 1000, 1582, 1900, 2000, 2019, 2020, 9999)
_CALENDAR = {
    (y, m, d): date_or_none(y, m, d)
    for y in _YEARS
    for m in (*range(14), 99)
    for d in (*range(33), 99)
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "spelling"),
    [(dates.compact_date, "{:04}{:02}{:02}"), (dates.iso_date, "{:04}-{:02}-{:02}")],
)
def test_parsers_accept_only_valid_calendar_dates(spark, reader, spelling, ansi):
    expected = {
        spelling.format(*date_parts): expected_date
        for date_parts, expected_date in _CALENDAR.items()
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, reader("text"), expected) == expected


def test_compact_date_rejects_malformed_input(spark):
    texts = [
        None,
        "",
        "2010111",
        "2010111 ",
        " 2010111",
        "+2010111",
        "-2010111",
        "\x7f2010111",
        "20190101\n",
    ]
    texts += [
        " 20190101",
        "020190101",
        "2019-1-1",
        "201011.0",
        "２０１９０１０１",
        "20190101 10:00",
    ]
    assert set(
        evaluate_expression(spark, dates.compact_date("text"), texts).values()
    ) == {None}


def test_filtering_on_invalid_dates_does_not_raise(spark):
    df = make_df(
        spark,
        "text string",
        [("20190230",), ("20191301",), ("20190100",), ("20190228",)],
    ).repartition(2)
    parsed_date = dates.compact_date("text")
    assert (
        df.checkpoint()
        .filter(parsed_date.isNotNull() & (F.year(parsed_date) == 2019))
        .count()
        == 1
    )


def test_parse_lenient_date_accepts_till_formats(spark):
    date_strings = [
        "2019-01-05",
        "20190105",
        "2019/1/5",
        "2019/01/05",
        "2019-01-05 00:00:00",
    ]
    valid = dict.fromkeys(date_strings, date(2019, 1, 5))
    invalid = dict.fromkeys(
        [
            "2019-1-5",
            "2019/2/30",
            "2019-01-05 00:00:01",
            "05.01.2019",
            "2019-01-05T",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, dates.parse_lenient_date("text"), valid | invalid)
        == valid | invalid
    )


def test_parse_iso_timestamp_is_strict_and_timezone_naive(spark):
    expected = {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-03-08 24:00:00": None,
        "2020-03-08 23:59:60": None,
        "2020-03-08 2:30:00": None,
        "2020-03-08 02:30:00Z": None,
    }
    assert (
        evaluate_expression(spark, dates.parse_iso_timestamp("text"), expected)
        == expected
    )


def test_seconds_between_ignores_daylight_saving(spark):
    elapsed_seconds = dates.seconds_between(
        dates.parse_iso_timestamp(lit("2020-03-08 00:00:00")),
        dates.parse_iso_timestamp("text"),
    )
    assert evaluate_expression(spark, elapsed_seconds, ["2020-03-09 00:00:01"]) == {
        "2020-03-09 00:00:01": 86_401
    }


def test_week_start_and_iso_year_at_year_boundary(spark):
    parsed_date = dates.iso_date("text")
    week_label = concat_ws(
        " ", dates.week_start(parsed_date), dates.iso_year(parsed_date)
    )
    expected = {
        "2019-12-29": "2019-12-23 2019",
        "2019-12-30": "2019-12-30 2020",
        "2021-01-03": "2020-12-28 2020",
    }
    assert evaluate_expression(spark, week_label, expected) == expected
