"""Tests for column functions on dirty text. The malformed values are synthetic."""

from datetime import date

import pytest

from reelmill.functions import dates, text
from reelmill.functions.records import parse_records
from tests.support import evaluate, session_settings

pytestmark = pytest.mark.usefixtures("either_sql_mode")


def assert_outputs(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases), strict=True)) == cases


def test_split_list_preserves_items_verbatim(spark):
    cases = {
        "p, q,": ["p", "q,"],
        ", p": ["", "p"],
        "p,  p, ": ["p", " p", ""],
        "": [""],
        None: None,
    }
    assert_outputs(spark, text.split_list, cases)
    assert_outputs(
        spark,
        text.list_size,
        {value: len(items or []) for value, items in cases.items()},
    )


def test_split_list_does_not_treat_separator_as_regex(spark):
    assert_outputs(
        spark, lambda column: text.split_list(column, "|."), {"a|.b|c": ["a", "b|c"]}
    )


def test_extract_quantity_returns_first_number_when_unit_is_present(spark):
    cases = {
        "90 min": 90,
        "1h 30min": 1,
        "2 Seasons, 45 min": 2,
        "000000000000090 min": 90,
        "-5 min": 5,
        "2147483647 min": 2147483647,
        "2147483648 min": None,
        "９０ min": None,
        "90 MIN": None,
        "min": None,
        None: None,
    }
    assert_outputs(spark, lambda column: text.extract_quantity(column, "min"), cases)


def test_unsigned_number_accepts_only_digits(spark):
    invalid_cases = dict.fromkeys(["-1", "2019.0", " 2019", "2019\n", "1e3", "", None])
    assert_outputs(
        spark,
        text.unsigned_number,
        {"012": 12.0, "99999999999": 99999999999.0, **invalid_cases},
    )


def test_count_occurrences_matches_substrings(spark):
    cases = {"name Tournament é": 2, "nnameame": 1, "NAME": 0, None: None}
    assert_outputs(spark, lambda column: text.count_occurrences(column, "name"), cases)


def test_comparison_key_normalizes_case_whitespace_and_unicode(spark):
    cases = {" L'ÉTÉ \t\r\n à ": "l'été à", "a b": "a b", "\n": "", None: None}
    assert_outputs(spark, text.comparison_key, cases)


def test_written_date_accepts_one_format(spark):
    valid_cases = dict.fromkeys(["May 3, 2011", "  mAY 03, 2011 "], date(2011, 5, 3))
    invalid_cases = dict.fromkeys(
        [
            "Sep 3, 2011",
            "February 29, 2011",
            "May 0, 2011",
            "May 3 2011",
            "May  3, 2011",
            "May 003, 2011",
            "May 3, 11",
            "May 3, 0000",
            "\tMay 3, 2011",
            "May 3, 2011\n",
            "2011-06-15",
            "",
            None,
        ]
    )
    assert_outputs(
        spark,
        dates.written_date,
        {**valid_cases, **invalid_cases, "February 29, 2012": date(2012, 2, 29)},
    )


def test_written_date_rejects_padding_when_trim_is_disabled(spark):
    cases = {"May 3, 2011": date(2011, 5, 3), " May 3, 2011": None}
    assert_outputs(spark, lambda column: dates.written_date(column, trim=False), cases)


def test_written_date_parses_date_skipped_by_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert_outputs(
            spark, dates.written_date, {"December 30, 2011": date(2011, 12, 30)}
        )


def test_leading_year(spark):
    no_year_cases = dict.fromkeys([" 1995", "30/10/1995", "199"], "")
    cases = {
        "1995-13-40": "1995",
        "19951030": "1995",
        "0000": "0000",
        **no_year_cases,
        None: None,
    }
    assert_outputs(spark, dates.leading_year_text, cases)
    assert_outputs(
        spark,
        dates.leading_year,
        {value: int(year) if year else None for value, year in cases.items()},
    )


def test_parse_records(spark):
    valid_cases = {
        '[{\'id\': 1, \'name\': "Kid\'s"}, {"id": 1, "name": "a, b"}]': [
            (1, "Kid's"),
            (1, "a, b"),
        ],
        " {'name': 'Drama', 'extra': [1]} ": [(None, "Drama")],
        "[{'ID': 1, 'Name': 'Drama'}]": [(None, None)],
        "[]": [],
    }
    invalid_cases = dict.fromkeys(
        [
            "[{'id': 1, 'name': 'a'}, {'id': 2, 'name': None}]",
            "[{'id': 1, 'name': 'a', 'extra': None}]",
            "[{'id': 1, 'name': 'a'}, None]",
            "[{'id': 1, 'name': 'a'}] None",
            "[{'id': 1, 'name': 'a'}]}",
            "[{'id': 1, 'name': 'a'}, {'id': ",
            "[{'id': 1, 'name': 'a'}",
            "{'id': 1, 'name': 'a'",
            "{'id': 1}, {'id': 2}",
            "[{'id': 1, 'name': 'Drama'}], 'x': 1",
            "{'id': 1}, 'name': 'Drama'",
            "[{'id': 1}], [{'id': 2}]",
            "[{'id': 1}], [{'_end_of_text': '1'}]]",
            "{'id': 1}], [{'id': 2}",
            "junk",
            "",
            None,
        ]
    )
    assert_outputs(
        spark,
        lambda column: parse_records(column, "struct<id:int,name:string>"),
        {**valid_cases, **invalid_cases},
    )
