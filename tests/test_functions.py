"""Test column expressions. The malformed values are synthetic."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import DecimalType

from fundstrata.functions import dates, numbers, parsing
from fundstrata.operators.frames import local_frame
from tests.support import day, make_timestamp, collect_tuples

MARCH_7 = dt.date(2024, 3, 7)

CASES = {
    "tolerant_id": (
        parsing.tolerant_id,
        "string",
        {
            "007": 7,
            " 7 ": 7,
            "+7": 7,
            "-7": -7,
            "7.0": None,
            "#N/A": None,
            "": None,
            "7\n": None,
            "9" * 20: None,
        },
    ),
    "plain_id": (
        parsing.plain_id,
        "string",
        {"007": 7, " 7": None, "-7": None, "1" * 19: None, "٧": None},
    ),
    "plain_amount": (
        parsing.plain_amount,
        "string",
        {
            "1.5": Decimal("1.50"),
            "1.": None,
            "1.555": None,
            "-1": None,
            "1,250.00": None,
            "1" * 13: None,
        },
    ),
    "plain_date": (
        parsing.plain_date,
        "string",
        {
            "2024-03-07": MARCH_7,
            "03/7/2024": MARCH_7,
            "2024-3-7": None,
            "2024-02-30": None,
            "2024-03-07 ": None,
        },
    ),
    "mixed_date": (
        parsing.parse_mixed_date,
        "string",
        dict.fromkeys(
            [
                "2024-03-07",
                " 2024-3-7 ",
                "2024-03-07 23:59",
                "2024-03-07T01",
                "3/7/2024",
            ],
            MARCH_7,
        )
        | {"2024": dt.date(2024, 1, 1), "2024-3": dt.date(2024, 3, 1)}
        | dict.fromkeys(
            [
                "3/7/24",
                "13/7/2024",
                "2/30/2024",
                "45123",
                "0000-01-01",
                "3/7/2024 9:00",
                "Q2",
                "",
            ]
        ),
    ),
    "decimal": (
        partial(parsing.parse_as, data_type=DecimalType(19, 2)),
        "string",
        {
            " 1.005 ": Decimal("1.01"),
            "-.125": Decimal("-0.13"),
            "1.5E2": Decimal(150),
            "1e30": None,
            "1,2": None,
        },
    ),
    "file_date": (
        parsing.snapshot_date_from_path,
        "string",
        {
            "a/t_9_20240307.csv": MARCH_7,
            "t.csv": None,
            "t_20241307.csv": None,
            "t_20240307.csv.bak": None,
        },
    ),
    "key_list": (
        parsing.parse_key_list,
        "string",
        {"A ID, B ,,A ID": ["A ID", "B", "", "A ID"], "": [""]},
    ),
    "address": (
        parsing.mail_address,
        "string",
        {" Ann@Mail.Example ": "ann@mail.example", "none": None},
    ),
    "money": (numbers.round_money, "double", {1.005: 1.01, -2.675: -2.68, 0.004: 0.0}),
    "utc_day": (
        dates.utc_day,
        "timestamp",
        {
            make_timestamp(1): day(1),
            make_timestamp(1, 23.99): day(1),
            make_timestamp(-30000, 1): day(-30000),
        },
    ),
    "utc_midnight": (
        dates.utc_midnight,
        "date",
        {day(1): make_timestamp(1), day(9000): make_timestamp(9000)},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, input_type, expected = CASES[name]
    expected = expected | {None: None}
    input_df = local_frame(
        spark, [(value,) for value in expected], f"`odd. name` {input_type}"
    )
    assert (
        dict(collect_tuples(input_df.withColumn("result", expression("odd. name"))))
        == expected
    )


def test_month_ends_handles_year_boundaries_and_leap_days():
    month_ends = dates.month_ends(dt.date(2023, 12, 15), 3)
    assert month_ends == [
        dt.date(2023, 12, 31),
        dt.date(2024, 1, 31),
        dt.date(2024, 2, 29),
    ]
