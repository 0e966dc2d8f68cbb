from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillhouse.days import NO_DAYS, Span, run_date
from tillhouse.functions.clock import from_event_time, seconds_between, to_event_time
from tillhouse.functions.measures import ratio
from tillhouse.functions.parsing import parse_value


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"7": 7, "-7": -7, "+07": 7},
            ["", " 7", "7.0", "1e3", "9" * 19, "٧", "7\n"],
        ),
        ("tinyint", {"127": 127, "-128": -128}, ["128", "x"]),
        (
            "decimal(10,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.50"),
                "2": Decimal(2),
            },
            ["99999999.995", "1,000", "¥1", "1.2.3", "NaN", "."],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "0001-01-01 00:00:00": datetime.min,
            },
            [
                "2024",
                "2024-03-10",
                "2023-02-29 00:00:00",
                "2024-03-10 25:00:00",
                "0000-01-01 00:00:00",
                "1705311000",
            ],
        ),
    ],
)
def test_parse_value_returns_null_for_invalid_input(spark, data_type, good, bad):
    texts_df = create_df(
        spark, "text string", [(text,) for text in [*good, *bad, None]]
    )
    parsed = dict(
        collect_sorted_rows(
            texts_df.withColumn("value", parse_value(F.col("text"), data_type))
        )
    )
    assert parsed == good | dict.fromkeys([*bad, None])


def test_ratio_rounds_half_up_and_is_null_for_zero_or_null_denominator(spark):
    operands_df = create_df(
        spark, "top bigint, bottom bigint", [(1, 32), (2, 3), (3, 0), (4, None)]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            operands_df.withColumn("rate", ratio("top", "bottom"))
        )
    ] == [
        Decimal("0.0313"),
        Decimal("0.6667"),
        None,
        None,
    ]


def test_timestamp_functions_ignore_daylight_saving_time(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 4)
    times_df = create_df(
        spark, "start timestamp_ntz, end timestamp_ntz", [(start, end)]
    )
    result_df = times_df.select(
        seconds_between(times_df.start, times_df.end),
        from_event_time(to_event_time(times_df.start)),
    )
    assert collect_sorted_rows(result_df) == [(5400, start)]


def test_run_date_defaults_to_yesterday():
    assert run_date() == str(date.today() - timedelta(days=1))
    assert run_date(date(2024, 2, 29)) == run_date("2024-02-29") == "2024-02-29"


@pytest.mark.parametrize(
    "day", ["all", "", "2024-02-30", "20240301", "2024-3-1", "2024-03-01 00:00:00"]
)
def test_run_date_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        run_date(day)


def test_date_range_includes_both_endpoints(spark):
    date_range = Span("2024-02-28", "2024-03-01")
    assert collect_sorted_rows(date_range.calendar(spark)) == [
        ("2024-02-28",),
        ("2024-02-29",),
        ("2024-03-01",),
    ]
    assert Span.of(create_df(spark, "dt string", [])) == NO_DAYS
    assert collect_sorted_rows(NO_DAYS.calendar(spark)) == []
