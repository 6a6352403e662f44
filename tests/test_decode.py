"""The line decoder gives exactly what Spark's JSON file reader gives for the same lines."""

import datetime as dt
import os

from streamlake.functions.json_decode import decode_lines

UTC = dt.timezone.utc


def decode(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    return [tuple(r) for r in decode_lines(df).orderBy("line_no", "elem_no").collect()]


def test_arrays_blank_and_malformed_lines(spark):
    rows = decode(
        spark,
        [
            '[{"id":"a","value":1},{"id":"b","value":2}]',
            '[{"id":"a","value":1},{"id":"b","value":"x"},{"id":"c","value":3}]',
            "[]",
            "",
            "   ",
            "{}",
            '{"id":"a","value":',
            "{",
            '{"id":"a"}{"id":"b"}',
        ],
    )
    assert rows == [
        (0, 1, "a", None, 1, None),
        (0, 2, "b", None, 2, None),
        (1, 1, "a", None, 1, None),
        (1, 2, "b", None, None, None),
        (1, 3, "c", None, 3, None),
        (5, 1, None, None, None, None),
        (6, 1, None, None, None, None),
        (7, 1, None, None, None, None),
        (8, 1, "a", None, None, None),
    ]


def test_bad_values_and_text_fields(spark):
    rows = decode(
        spark,
        [
            '{"id":"a","value":"7"}',
            '{"id":"a","value":1.5}',
            '{"id":"a","value":2147483648}',
            '{"id":12,"name":{"x":1}}',
            '{"ID":"a","value":1,"extra":9}',
        ],
    )
    assert [r[2:5] for r in rows] == [
        ("a", None, None),
        ("a", None, None),
        ("a", None, None),
        ("12", '{"x":1}', None),
        (None, None, 1),
    ]


def test_timestamp_forms(spark):
    rows = decode(
        spark,
        [
            '{"timestamp":"2024-01-02T03:04:05Z"}',
            '{"timestamp":"2024-01-02 03:04:05"}',
            '{"timestamp":1704164645}',
            '{"timestamp":"2023-12-31T23:30:00-05:00"}',
            '{"timestamp":"2024-02-29"}',
            '{"timestamp":"soon"}',
            '{"timestamp":"12:30"}',
            '{"timestamp":"2024-01-02T03:04:05 Europe/Paris"}',
        ],
    )
    got = [r[5].astimezone(UTC).replace(tzinfo=None) if r[5] else None for r in rows]
    assert got == [
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 1, 4, 30),
        dt.datetime(2024, 2, 29),
        None,
        None,
        None,
    ]
