"""Test label parsing and TIMESTAMP_NTZ arithmetic. The malformed labels are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col

from scanwise.functions.labels import is_json_object, format_labels, parse_labels
from scanwise.functions.times import HOUR, floor_time, micros_between, add_micros
from tests.support import make_df, collect_rows

LABEL_CASES = {
    '{"b": "1", "a": "x,y", "B": " z "}': "B= z ,a=x,y,b=1",
    '{"a": "first", "a": "last", "b": "kept?", "b": null}': "a=last",
    '{"n": 3, "t": true, "o": {"k": [1, "x"]}}': 'n=3,o={"k":[1,"x"]},t=true',
    r'{"kü": "a\"b\n"}': 'kü=a"b\n',
    '{"a": "1", "a=": "2", "a!": "3"}': "a=1,a!=3,a==2",
    " {} ": "",
    '{"a": null}': "",
    '{"a": "cut': None,
    '{"a": 1} trailing': None,
    '{"a": 1}, {"checksum": 1}]': None,
    "{'a': 1}": None,
    '[{"a": 1}]': None,
    "null": None,
    "": None,
    None: None,
}


def test_parses_and_formats_labels(spark):
    labels_df = make_df(spark, [(text,) for text in LABEL_CASES], "text string")
    result = labels_df.withColumn("labels", parse_labels("text")).select(
        "text", format_labels("labels"), is_json_object("text")
    )
    assert {
        text: (formatted, is_valid) for text, formatted, is_valid in result.collect()
    } == {
        text: (formatted, formatted is not None)
        for text, formatted in LABEL_CASES.items()
    }


def test_time_arithmetic_ignores_session_time_zone(at_scale):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    timestamps_df = make_df(
        at_scale, [(in_dst_gap,), (before_epoch,)], "ts timestamp_ntz"
    )
    hour = floor_time(col("ts"), HOUR)
    result = timestamps_df.select(
        hour.alias("hour"),
        add_micros(hour, HOUR).alias("next_hour"),
        micros_between(hour, col("ts")).alias("offset"),
    )
    assert collect_rows(result) == [
        (datetime(1969, 12, 31, 23), datetime(1970, 1, 1), 3_540_000_000),
        (datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3), 1_800_000_001),
    ]
