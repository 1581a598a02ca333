"""Tests for strict JSON and CSV parsing. The malformed records are synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators.records import (
    string_schema,
    with_csv_fields,
    with_json_object,
    with_json_validity,
)
from tests.builders import frame
from tests.support import collect_records

MALFORMED_JSON = [
    '{"a":"x"} y',
    '{"a":"x"}{"a":"x"}',
    '{"a":"x"},{"a":"x"}',
    '{"a":"x"}]',
    '{"a":"x"',
    '{"a":"x",}',
    "",
]
MALFORMED_JSON += [
    "{'a':'x'}",
    '{"a":"x","b":NaN}',
    '{"a":"x","b":"cut',
    "upload failed",
    "1 2",
]
MALFORMED_JSON += [
    '{"a":"x"},null] junk',
    '{"a":"x"},{}] junk',
    '{"a":"x"},{"a":0}],[1',
]
NON_OBJECT_JSON = ["null", "7", '"x"', '[{"a":"x"}]', "[]"]
VALID_JSON_OBJECTS = [
    '{"a":"x"}',
    ' {"b":[{}],"a":"x"}\t',
    '{"a":"y","a":"x"}',
    '{"A":"y","a":"x"}',
]


def test_valid_json_requires_exactly_one_complete_value(spark):
    df = frame(
        spark,
        "text string",
        [(text,) for text in MALFORMED_JSON + NON_OBJECT_JSON + VALID_JSON_OBJECTS],
    )
    valid_json = [
        row["text"]
        for row in collect_records(with_json_validity(df, "text", "valid"))
        if row["valid"]
    ]
    assert sorted(valid_json) == sorted(NON_OBJECT_JSON + VALID_JSON_OBJECTS)


def test_fields_are_parsed_only_from_complete_json_objects(spark):
    df = frame(
        spark,
        "text string",
        [
            (text,)
            for text in [None, *MALFORMED_JSON, *NON_OBJECT_JSON, *VALID_JSON_OBJECTS]
        ],
    )
    for row in collect_records(
        with_json_object(df, "text", string_schema(["a"]), "fields")
    ):
        assert row["fields"] == (
            {"a": "x"} if row["text"] in VALID_JSON_OBJECTS else None
        )


def test_truncated_json_parses_to_null(spark):
    record = json.dumps({"a": 'x"},null]', "nested": {"list": [1, None]}, "n": 12})
    truncated = [record[:length] for length in range(len(record))] + [
        record[start:] for start in range(1, len(record))
    ]
    parsed_df = with_json_object(
        frame(spark, "text string", zip(truncated)),
        "text",
        string_schema(["a"]),
        "fields",
    )
    assert parsed_df.filter("fields IS NOT NULL").isEmpty()


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\#é\t', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_quoted_fields_and_validates_field_count(
    spark, rows, quoting
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines_df = frame(
        spark, "number int, line string", enumerate(buffer.getvalue().splitlines())
    )
    for parsed_row in collect_records(
        with_csv_fields(lines_df, "line", ["x", "y", "z"], "fields")
    ):
        input_fields = rows[parsed_row["number"]]
        parsed_fields = parsed_row["fields"] and [
            value or "" for value in list(parsed_row["fields"].values())[:3]
        ]
        assert parsed_fields == (input_fields if len(input_fields) == 3 else None)


def test_very_wide_csv_line_parses_to_null_without_raising(spark):
    lines_df = frame(spark, "line string", [("," * 30_000,), ("a,b,c",)])
    assert (
        with_csv_fields(lines_df, "line", ["x", "y", "z"], "fields")
        .filter("fields IS NULL")
        .count()
        == 1
    )
