from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import struct

from chatdigest.functions import times
from tests.support import evaluate


def test_local_iso_time_handles_dst_transitions(spark):
    cases = {
        0.0: "1970-01-01T01:00:00.000+01",
        1724781829.987: "2024-08-27T20:03:49.000+02",
        1711846799.0: "2024-03-31T01:59:59.000+01",
        1711846800.0: "2024-03-31T03:00:00.000+02",
        1729989000.0: "2024-10-27T02:30:00.000+02",
        1729992600.0: "2024-10-27T02:30:00.000+01",
        # This local time doesn't exist in the session time zone (DST gap).
        1710034200.0: "2024-03-10T02:30:00.000+01",
    }
    assert evaluate(spark, times.local_iso_time, list(cases), "double") == list(
        cases.values()
    )


def test_invalid_epochs_return_null(spark):
    epochs = [
        None,
        -0.5,
        253402300800.0,
        1.7e12,
        1e300,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    assert evaluate(spark, times.local_iso_time, epochs, "double") == [None] * len(
        epochs
    )


@pytest.mark.parametrize(
    "zone, expected",
    [
        ("UTC", "2024-01-01T00:00:07.000Z"),
        ("Asia/Kolkata", "2024-01-01T05:30:07.000+0530"),
        ("America/St_Johns", "2023-12-31T20:30:07.000-0330"),
        ("Europe/Rome", "2024-01-01T01:00:07.000+01"),
    ],
)
def test_formatted_timestamp_round_trips_to_epoch_millis(spark, zone, expected):
    epochs = [1704067207.0, 0.0, 1729989000.0, 1729992600.0, 253402300799.0]
    iso_timestamps = evaluate(
        spark, lambda epoch: times.local_iso_time(epoch, zone), epochs, "double"
    )
    assert iso_timestamps[0] == expected
    assert evaluate(spark, times.index_millis, iso_timestamps) == [
        1000 * epoch for epoch in epochs
    ]


def test_unparseable_timestamps_return_null(spark):
    invalid_timestamps = [
        None,
        "",
        "now",
        "2024-03-01",
        "2024-03-01T10:00:00.000",
        "2024-02-30T10:00:00.000+01",
    ]
    assert evaluate(spark, times.index_millis, invalid_timestamps) == [None] * len(
        invalid_timestamps
    )


def test_local_date_hour_and_week_match_python_datetime(spark):
    millis = [
        start + 1_800_000 * step - 1
        for start in (0, 1711846800000, 1729990800000)
        for step in range(-99, 99)
    ]
    local_datetimes = [
        (times.UNIX_EPOCH + timedelta(milliseconds=ms)).astimezone(
            ZoneInfo("Europe/Rome")
        )
        for ms in millis
    ]
    actual = evaluate(
        spark,
        lambda ms: struct(
            times.local_date(ms), times.local_hour(ms), times.local_week(ms)
        ),
        millis,
        "int64",
    )
    expected = [
        (dt.date(), dt.hour, dt.date() - timedelta(dt.weekday()))
        for dt in local_datetimes
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_to_millis_treats_naive_timestamps_as_utc():
    assert (
        times.to_millis("1970-01-02")
        == times.to_millis(datetime(1970, 1, 2))
        == 86_400_000
    )
    assert times.to_millis("1970-01-01T01:00:00.250+01:00") == 250
