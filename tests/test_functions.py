"""Unit tests for column expressions."""

import csv
import io
import itertools
import math
import random
import string
from datetime import date, datetime

from pyspark.sql import functions as F

from fleettally.functions.csv_text import (
    clean_cell,
    column_letters,
    csv_cells,
    split_csv_lines,
)
from fleettally.functions.dates import (
    format_report_date,
    parse_date_argument,
    parse_report_date,
)
from fleettally.functions.numbers import parse_sample_value
from fleettally.functions.packages import (
    package_name,
    package_version,
    version_sort_key,
)
from fleettally.functions.periods import day_end, hour_end, utc_date, week_end
from fleettally.functions.steps import step_slot
from tests.builders import END, ago, aware
from tests.compare import assert_rows_equal, rows


def values(spark, inputs, data_type="string"):
    return spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")


def assert_expression_results(spark, expression, expected, data_type="string"):
    assert_rows_equal(
        values(spark, expected, data_type).select("x", expression), expected.items()
    )


def test_periods_include_end_and_exclude_start(spark):
    timestamps = [
        END,
        ago(microseconds=-1),
        ago(minutes=5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    periods_df = values(spark, map(aware, timestamps), "timestamp").select(
        step_slot("x"), hour_end("x"), day_end("x"), week_end("x"), utc_date("x")
    )
    epoch = datetime(1970, 1, 1)
    assert rows(periods_df) == [
        (11, END, END, END, date(2024, 1, 31)),
        (0, ago(hours=-1), ago(days=-1), ago(days=-7), date(2024, 1, 31)),
        (10, END, END, END, date(2024, 1, 30)),
        (11, epoch, epoch, datetime(1970, 1, 7), date(1969, 12, 31)),
    ]


def test_date_parsing_and_formatting(spark):
    invalid = ["02292023", "01010000", "1312024", "01312024\n", "", None]
    expected = {
        "02292024": "2/29/2024",
        "10050001": "10/5/0001",
        **dict.fromkeys(invalid),
    }
    assert_expression_results(
        spark, format_report_date(parse_date_argument(F.col("x"))), expected
    )

    invalid = [
        "2/30/2024",
        "13/1/2024",
        "0/1/2024",
        "1/1/24",
        "2024-01-01",
        "1/1/2024 ",
    ]
    expected = {"1/4/2023": date(2023, 1, 4), "01/04/2023": date(2023, 1, 4)}
    assert_expression_results(
        spark, parse_report_date(F.col("x")), {**expected, **dict.fromkeys(invalid)}
    )


def test_parse_sample_value(spark):
    valid = {"4.5": 4.5, "-1e2": -100.0, ".5": 0.5, "NaN": math.nan, "-Inf": -math.inf}
    invalid = dict.fromkeys(["", "n/a", "1d", "0x1p3", " 1", "infinity", None])
    assert_expression_results(
        spark, parse_sample_value(F.col("x")), {**valid, **invalid}
    )


def test_package_name_and_version_split_on_first_dot(spark):
    names_df = values(spark, ["etcd.v0.9.0", "plain", "open.", ".v1"])
    parsed_df = names_df.select(package_name("x"), package_version("x"))
    assert rows(parsed_df) == [
        ("etcd", "v0.9.0"),
        ("plain", None),
        ("open", ""),
        ("", "v1"),
    ]


def test_versions_sort_numerically(spark):
    expected = [
        "",
        "nightly",
        "v0",
        "v0.9.0",
        "0.10.0",
        "v0.010.0",
        "v0.10.0",
        "v0.10.0-rc1",
    ]
    expected += ["v2", "v2.1", "v10", "9" * 30, "1" + "0" * 30]
    sorted_df = values(spark, expected[::-1]).orderBy(version_sort_key("x"))
    assert [version for (version,) in rows(sorted_df)] == expected


def test_clean_cell_unwraps_legacy_values_once(spark):
    cleaned = {" [3] ": "3", "['1/4/2023']": "1/4/2023", "[[3]]": "[3]", "'[3]'": "[3]"}
    cleaned["[']"] = "'"
    unchanged = {text: text for text in ["[3", "'", "NaN", "\t3"]}
    missing = dict.fromkeys(["", " ", "[]", "['']", "[nan]", "nan", None])
    assert_expression_results(
        spark, clean_cell(F.col("x")), {**cleaned, **unchanged, **missing}
    )


def test_column_letters(spark):
    names = (
        itertools.product(string.ascii_uppercase, repeat=length) for length in (1, 2, 3)
    )
    expected = dict(enumerate([*map("".join, itertools.chain(*names)), "AAAA"], 1))
    assert_expression_results(spark, column_letters(F.col("x")), expected, "int")


def test_csv_parsing_matches_standard_library(spark):
    # Fuzz the parser with synthetic, deliberately malformed CSV text.
    rng = random.Random(11)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    texts.append('"' + 'long ""cell"",\n' * 5000 + '",' + "x" * 100_000)
    parsed_df = values(spark, texts).select(
        "x", F.transform(split_csv_lines(F.col("x")), csv_cells)
    )
    for text, lines in rows(parsed_df):
        assert lines == [
            line for line in csv.reader(io.StringIO(text, newline="")) if line
        ], text
