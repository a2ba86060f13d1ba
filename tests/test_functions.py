"""Test column expressions against literal cases and plain Python. Malformed inputs are synthetic."""

import csv
import io
import math
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillworks.functions import csv_text, dates, emails, labels, missing, money, numbers
from tillworks.plans.cleaning import convert_dates
from tillworks.plans.date_recovery import recover_dates, with_lenient_dates
from tillworks.session import configured


def evaluate(spark, function, values, data_type="string") -> dict:
    """Apply a column function to the values and return a mapping of input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(map(tuple, df.select("value", function("value")).collect()))


def create_dates_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "row_no bigint, date string")


def random_texts(tokens, max_tokens: int, count: int) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_functions_accept_columns_and_column_names(spark):
    df = spark.createDataFrame([(" 12.5", "x15-01-2024")], ["unit price", "it's"])
    date_col = dates.parse_date(F.substring("it's", 2, 10))
    converted = df.select(numbers.to_number("unit price"), date_col).first()
    assert tuple(converted) == (12.5, date(2024, 1, 15))


def test_null_if_missing_matches_only_exact_tokens(spark):
    non_missing = ["none", " NA", "NA ", " ", "Null", "0"]
    actual = evaluate(
        spark,
        missing.null_if_missing,
        [None, "", *missing.MISSING_TOKENS, *non_missing],
    )
    assert [value for value in actual.values() if value is not None] == non_missing


def test_email_validation(spark):
    valid = [
        "user@example.co.uk",
        "user+tag@example.com",
        "a..b@example.com",
        "A@EXAMPLE.COM\n",
    ]
    invalid = [
        None,
        "",
        "user@example",
        "user@example.c",
        " a@example.com",
        "é@example.com",
    ]
    invalid += [
        "a@example.com\r",
        "a@example.com\n\n",
        "x\na@example.com",
        *emails.DENIED_EMAILS,
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate(spark, emails.is_valid_email, expected) == expected


def test_email_domain(spark):
    expected = {None: "", "plain": "", "a@": ""}
    expected |= {"a@b@ Example.COM\n": "example.com", "a@É.x": "É.x"}
    assert evaluate(spark, emails.email_domain, expected) == expected


def test_label_standardization_and_capitalization(spark):
    expected = {
        "bOOks": "Books",
        "HOME": "Home",
        "home ": "home ",
        "garden": "garden",
        None: None,
    }
    assert evaluate(spark, labels.standard_spelling, expected) == expected
    words = ["lamp", "LAMP", "desk lamp", "é", ""]
    assert evaluate(spark, labels.capitalized, words) == {
        word: word.capitalize() for word in words
    }


def test_number_parsing_matches_exact_arithmetic(spark, either_ansi_mode):
    texts = random_texts([*"0000179..eE+- \t", "00000000", "9" * 9], 7, 6000)
    texts = {text for text in texts if not re.search(r"[eE][-+]?\d{4}", text)}
    texts |= {
        "1d",
        "1f",
        "0x1p3",
        "1,000",
        "1_000",
        "$5",
        "NaN",
        "Infinity",
        "４２",
        "\x0b7\x0c",
    }
    texts |= {
        f"{2**63 - 1}",
        f"{2**63}",
        f"{-(2**63)}.0",
        f"{-(2**63) - 1}.0",
        f"{2**63 - 1}0e-1",
    }
    texts |= {
        "7." + "0" * 60,
        "7." + "0" * 60 + "1",
        "0" * 2000 + "7",
        "7" + "0" * 50 + "e-50",
    }
    texts |= {"0." + "0" * 50 + "7e51", "\x0b7.0\x0c", "7\x00", "\x1c7", "7\u00a0"}
    pattern = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)

    def parse_float(text):
        return (
            float(text)
            if pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )

    def parse_int64(text):
        value = Fraction(Decimal(text)) if pattern.fullmatch(text) else Fraction(1, 2)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    assert evaluate(spark, numbers.to_number, texts) == {
        text: parse_float(text) for text in texts
    }
    assert evaluate(spark, numbers.to_whole_number, texts) == {
        text: parse_int64(text) for text in texts
    }


def test_extreme_exponents_do_not_hang_or_raise(spark):
    expected = {"1e-999999999": None, "1e999999999": None, "1e" + "9" * 30: None}
    expected["0e" + "9" * 30] = 0
    assert evaluate(spark, numbers.to_whole_number, expected) == expected


def test_convert_dates_parses_supported_formats_and_flags_failures(
    spark, either_ansi_mode
):
    valid_by_date = {
        date(2024, 1, 15): [
            *(
                "2024-01-15",
                "2024/01/15",
                "15-01-2024",
                "01-15-2024",
                "2024.01.15",
                "2024 01 15",
            ),
            *("20240115", "15 jan 2024", "15 JANUARY 2024", "Jan 15, 2024", "1/15/24"),
            *(
                "  2024-1-15 ",
                "2024-01-15T23:59",
                "2024 01 15 00:00:59",
                "January 15, 2024 08:00",
            ),
        ],
        date(2024, 1, 2): ["01-02-2024"],
        date(2024, 2, 29): ["2024-02-29"],
        date(2024, 5, 1): ["May 1, 2024"],
        date(2015, 1, 24): ["24-01-15"],
        date(2005, 1, 24): ["24-1-5"],
        date(2076, 1, 5): ["76-1-5"],
        date(1977, 1, 5): ["77-1-5"],
        date(2000, 12, 31): ["31.12.0"],
        date(1900, 1, 1): ["1900-01-01"],
        date(2100, 12, 31): ["2100-12-31"],
    }
    invalid_by_status = {
        "missing": [None, "", "N/A"],
        "out_of_range": [
            "1899-12-31",
            "2101-01-01",
            "1/2/0024",
            "1582/10/10",
            "9999-12-31",
        ],
        "invalid": [
            *(
                "2024-13-01",
                "2023-02-29",
                "1900/2/29",
                "2024-00-15",
                "2024-01-32",
                "0000-00-00",
            ),
            *(
                "2024-01/15",
                "124-01-15",
                "1-1-124",
                "2024-001-15",
                "013-1-2024",
                "2024011",
                " ",
            ),
            *(
                "2024-01-15 24:00",
                "2024-01-15 1:00",
                "2024-01-15t10:00",
                "2024-01-15  10:00",
            ),
            *(
                "15 Jan 24",
                "15 Sept 2024",
                "Jan 15 2024",
                "2024-01-15\n",
                "\t2024-01-15",
                " NA",
            ),
            *(
                "２０２４-01-15",
                "x\n2024-01-15",
                "2024",
                "2024-01",
                "invalid_date",
                "9" * 5000,
            ),
        ],
    }
    expected = {
        text: ("ok", day) for day, texts in valid_by_date.items() for text in texts
    }
    expected |= {
        text: (status, None)
        for status, texts in invalid_by_status.items()
        for text in texts
    }
    actual = convert_dates(create_dates_df(spark, expected)).collect()
    assert {
        row.date: (row.date_status, row.transaction_date) for row in actual
    } == expected


def test_recover_dates_parses_free_form_dates(spark):
    recoverable = {
        (date(2024, 3, 1), "day"): [
            *("Friday, March 1st, 2024", "Fri, 01 Mar 2024 23:30:00 -0500"),
            *(
                "2024-03-01T23:30:00.250+02:00",
                "2024-03-01T23:30:00Z",
                "01-Mar-24",
                "1mar2024",
            ),
            *("Mar. 1 2024 3:05 p.m.", "2024/March/1", "Fri Mar  1 08:00:00 UTC 2024"),
            *("20240301T233000Z", "01/Mar/2024:10:00:00 +0000", "3/1/2024 at 5pm"),
            *("the 1st of March 2024", "2024-03/01", "\t2024-03-01\n", "030124"),
        ],
        (date(2024, 9, 22), "day"): ["Sept 22nd 2024"],
        (date(2024, 3, 1), "month"): ["March 2024", "2024-03", "3/2024", "2024 mar"],
        (date(2024, 7, 1), "quarter"): ["Q3 2024", "2024Q3"],
        (date(2024, 1, 1), "year"): ["2024"],
    }
    unrecoverable = [
        "Friday",
        "March 1st",
        "30th February 2024",
        "2024-13",
        "1850",
        "see receipt",
    ]
    unrecoverable += ["2024-13-01", "2024-03-01 25:00", "12:30", "1 Marsh 2024"]
    expected = {
        text: ("guessed", *parsed)
        for parsed, texts in recoverable.items()
        for text in texts
    }
    expected |= {text: ("invalid", None, None) for text in unrecoverable}
    expected |= {
        "24-01-15": ("ok", date(2015, 1, 24), "day"),
        None: ("missing", None, None),
    }
    actual = recover_dates(create_dates_df(spark, expected)).collect()
    assert {row.date: tuple(row)[2:] for row in actual} == expected


def test_recover_dates_round_trips_formatted_dates(spark):
    formats = [
        "EEEE, MMMM d'th', yyyy",
        "EEE, dd MMM yyyy '23:30:00 -0500'",
        "yyyy-MM-dd'T08:15:30.250+02:00'",
        "dd-MMM-yyyy",
        "'the' d'th of' MMMM yyyy",
        "MMM. d yyyy '3:05 PM'",
    ]
    dates_df = spark.range(800).selectExpr("date_add('2023-01-01', int(id)) AS row_no")
    formatted_col = F.explode(
        F.array(*(F.date_format("row_no", fmt) for fmt in formats))
    )
    recovered_df = recover_dates(dates_df.withColumn("date", formatted_col))
    assert (
        recovered_df.filter("status = 'guessed' AND transaction_date = row_no").count()
        == 4800
    )


def test_lenient_dates_accept_only_supported_formats(spark):
    texts_by_date = {
        date(2024, 1, 15): [
            *(
                "2024-01-15",
                " 2024-01-15T23:59:59.125Z ",
                "2024/01/15 0:05 -0800",
                "15-jan-2024",
            ),
            *(
                "Friday, JANUARY 15TH, 2024 8:08 pm",
                "tue 15th January 2024",
                "Jan 15 2024",
            ),
            *(
                "Mon, 15 Jan 2024 20:32:21 GMT",
                "1/15/24 12:00AM UTC",
                "20240115T01:00+13:00",
            ),
        ],
        date(2024, 1, 1): ["2024-01", "January 2024"],
        None: [
            *(
                "2024",
                "Q1 2024",
                "the 15th of January 2024",
                "January 2024th",
                "2024-01st-15",
            ),
            *(
                "2024-02-30T10:00Z",
                "2024-13",
                "May 1850",
                "Tues 15 Jan 2024",
                "Jan. 15 2024",
            ),
            *(
                "2024-01-15 13:00 PM",
                "2024-01-15 24:00Z",
                "2024-01-15 10:00 EST",
                "2024-01-15Z",
            ),
            *("2024-01-15 10:00 10:00Z", "N/A", None),
        ],
    }
    expected = {text: day for day, texts in texts_by_date.items() for text in texts}
    rows = (
        convert_dates(with_lenient_dates(create_dates_df(spark, expected)))
        .sort("row_no")
        .collect()
    )
    assert dict(zip(expected, (row.transaction_date for row in rows))) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2025)
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = evaluate(spark, dates.utc_date, timestamps, "timestamp")
    assert list(actual.values()) == [date(1969, 12, 31), date(2025, 12, 31)]


def test_csv_parsing_matches_standard_library(spark):
    def parse_csv(text):
        return [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]

    texts = random_texts(
        ['"', '"', ",", ",", "\n", "\r", "\r\n", "a", " ", "\\", "é"], 12, 4000
    )
    is_unclosed = {text: parse_csv(text + "\nend")[-1] != ["end"] for text in texts}
    assert evaluate(spark, csv_text.has_unclosed_quote, texts) == is_unclosed
    valid_texts = [text for text in texts if not is_unclosed[text]]
    assert evaluate(spark, csv_text.csv_records, valid_texts) == {
        text: parse_csv(text) for text in valid_texts
    }


def test_csv_parsing_handles_large_input_and_strips_only_leading_bom(spark):
    long_field = '"' + '""a\n' * 200_000 + '"'
    many_records = 'a,"b"\n' * 200_000
    actual = evaluate(
        spark, csv_text.csv_records, [long_field, many_records, '\ufeff"a"\n\ufeffb']
    )
    expected = [[['"a\n' * 200_000]], [["a", "b"]] * 200_000, [["a"], ["\ufeffb"]]]
    assert list(actual.values()) == expected
    assert not any(evaluate(spark, csv_text.has_unclosed_quote, actual).values())


def test_money_sums_are_exact_for_any_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(1, 10**13)).scaleb(-9) for _ in range(3000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts], "amount double"
    )
    for num_partitions in (1, 7):
        (total,) = df.repartition(num_partitions).agg(money.exact_sum("amount")).first()
        assert total == sum(amounts)


def test_money_range_and_currency_formatting(spark):
    in_range = {
        None: False,
        -5.0: False,
        0.0: False,
        0.001: True,
        10000.0: True,
        10000.01: False,
    }
    assert evaluate(spark, money.in_money_range, in_range, "double") == in_range
    formatted = {
        0.0: "$0.00",
        2.675: "$2.68",
        1.0049999999: "$1.01",
        12345678.5: "$12345678.50",
    }
    formatted |= {1.0049996: "$1.00", 1.004999999: "$1.00"}
    assert evaluate(spark, money.currency_text, formatted, "double") == formatted
