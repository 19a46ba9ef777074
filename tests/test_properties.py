"""Property-based tests against plain Python references. Inputs are batched because each example runs a Spark job."""

import json
import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelmill.functions.csv import split_fields, split_records
from reelmill.functions.dates import written_date
from reelmill.functions.records import parse_records
from reelmill.functions.text import list_size, extract_quantity, split_list
from reelmill.plans.triplets import merge, merge_entries
from tests.support import as_multiset, csv_text, evaluate, frame

batch_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=60)


def texts_of(*tokens):
    return st.lists(st.sampled_from(tokens), max_size=8).map("".join)


@batch_settings
@given(texts=batches_of(texts_of(",", " ", ", ", "a", "é", "\n", "🎬")))
def test_list_splitting_matches_python_split(spark, texts):
    assert evaluate(spark, split_list, texts) == [text.split(", ") for text in texts]
    assert evaluate(spark, list_size, texts) == [
        len(text.split(", ")) for text in texts
    ]


@batch_settings
@given(texts=batches_of(texts_of("min", "Min", " ", "0", "7", "99999", "-", ".", "٣")))
def test_extract_quantity_returns_first_number_if_within_int_range(spark, texts):
    def parse_minutes(text):
        digits = re.search("[0-9]+", text)
        return (
            int(digits[0])
            if digits and "min" in text and int(digits[0]) < 2**31
            else None
        )

    assert evaluate(
        spark, lambda column: extract_quantity(column, "min"), texts
    ) == list(map(parse_minutes, texts))


@batch_settings
@given(
    days=batches_of(st.dates(date.min, date.max)),
    case=st.sampled_from([str, str.upper, str.lower]),
)
def test_long_format_dates_round_trip(spark, days, case):
    assert (
        evaluate(
            spark,
            written_date,
            [case(f"{day:%B} {day.day}, {day.year:04}") for day in days],
        )
        == days
    )


@batch_settings
@given(
    lists=batches_of(
        st.lists(
            st.tuples(st.integers(0, 999), texts_of("'", '"', "\\", "]", "}", "None")),
            max_size=3,
        )
    ),
    write=st.sampled_from([repr, json.dumps]),
)
def test_records_round_trip_through_repr_and_json(spark, lists, write):
    texts = [
        write([{"id": record_id, "name": name} for record_id, name in records])
        for records in lists
    ]
    assert (
        evaluate(
            spark,
            lambda column: parse_records(column, "struct<id:int,name:string>"),
            texts,
        )
        == lists
    )


@batch_settings
@given(
    records=batches_of(
        st.lists(texts_of("a", ",", '"', "\n", "\r", " ", "\\"), min_size=1, max_size=4)
    )
)
def test_csv_text_splits_into_original_records_and_fields(spark, records):
    (raw_records,) = evaluate(spark, split_records, [csv_text(records, "\r\n")])
    assert evaluate(spark, split_fields, raw_records) == [
        [field or None for field in fields] for fields in records
    ]


small_or_null = st.none() | st.integers(-3, 3)


@batch_settings
@given(
    entries=st.lists(
        st.tuples(small_or_null, small_or_null, small_or_null), min_size=5
    ),
    table=st.lists(
        st.tuples(st.integers(-5, 5), small_or_null, small_or_null),
        unique_by=lambda row: row[0],
    ),
)
def test_merge_entries_matches_merge_when_one_side_has_unique_ids(
    spark, entries, table
):
    left_df = frame(spark, "triplets_a", entries)
    right_df = frame(spark, "triplets_a", table)
    assert as_multiset(merge_entries(left_df, right_df)) == as_multiset(
        merge(left_df, right_df)
    )
