"""Test type conversions and exact ratios. The malformed inputs are synthetic."""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest

from tallyhouse.functions.arithmetic import exact_ratio
from tallyhouse.functions.conversions import (
    parse_day_first_date,
    parse_integer,
    parse_iso_date,
    parse_money,
)
from tallyhouse.functions.csv_fields import parse_csv_fields
from tallyhouse.functions.rows import fingerprint
from tests.builders import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper asserting that the `text` column converts to the expected values, or to null if invalid."""
    configure("spark.sql.ansi.enabled", request.param)
    configure("spark.sql.session.timeZone", "Pacific/Apia")

    def assert_conversion(conversion, expected_by_input, invalid_inputs):
        expected = {**expected_by_input, **dict.fromkeys([None, *invalid_inputs])}
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(collect_rows(input_df, "text", conversion)) == expected

    return assert_conversion


def test_parse_money(check):
    amounts = {
        "$1,234.50": "1234.50",
        "$1,234.565": "1234.57",
        "-$5.005": "-5.01",
        "$-5.004999": "-5.00",
        " $ 5 ": "5.00",
        "+.5": "0.50",
        "7.": "7.00",
        "1,2$3": "123.00",
        "9999999999.994": "9999999999.99",
        "0" * 50 + "1." + "4" * 50: "1.44",
    }
    malformed = [
        "",
        " ",
        "$",
        ".",
        "-",
        "n/a",
        "($5.00)",
        "NaN",
        "1e2",
        "1.2.3",
        "- 5",
        "5-",
        "+-5",
        "1 000",
    ]
    malformed += ["5\t", "5\n", "\uff15"]
    out_of_range = ["9999999999.995", "9" * 60]
    check(
        parse_money("text"),
        {text: Decimal(amount) for text, amount in amounts.items()},
        malformed + out_of_range,
    )


def test_parse_iso_date(check):
    valid_dates = {
        "2016-03-04": date(2016, 3, 4),
        " 2016-3-4 ": date(2016, 3, 4),
        "2016-02-29": date(2016, 2, 29),
        "2011-12-30": date(2011, 12, 30),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_dates = [
        "2015-02-29",
        "1500-02-29",
        "2016-13-01",
        "2016-00-10",
        "0000-01-01",
    ]
    malformed = [
        "",
        "2016",
        "2016-03",
        "16-03-04",
        "04/03/2016",
        "2016-03-04 00:00:00",
        "2016-03-04T",
        "2016-03-04\n",
        "+2016-03-04",
    ]
    check(parse_iso_date("text"), valid_dates, invalid_dates + malformed)


def test_parse_day_first_date(check):
    valid_dates = {
        "03/01/2015": date(2015, 1, 3),
        " 3/1/2015 ": date(2015, 1, 3),
        "29/2/2016": date(2016, 2, 29),
    }
    invalid_dates = [
        "",
        "31/02/2015",
        "1/13/2015",
        "1/1/15",
        "1/1/0000",
        "2015-01-03",
        "3/1/2015 09:30",
        "3/ 1/2015",
        "\t3/1/2015",
    ]
    check(parse_day_first_date("text"), valid_dates, invalid_dates)


def test_parse_integer(check):
    valid_integers = {"7": 7, "+007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    check(
        parse_integer("text"),
        valid_integers,
        ["", "-", " 7", "7 ", "7.0", "1e3", "seven", "2147483648"],
    )


def test_parse_csv_fields(check):
    valid_records = {
        "a,,b,": ["a", None, "b", None],
        ' a ,"","x, ""y"""': [" a ", None, 'x, "y"'],
        '"""",",",\\': ['"', ",", "\\"],
        '"' + 'é""' * 20_000 + '"': ['é"' * 20_000],
    }
    check(
        parse_csv_fields("text"), valid_records, ['a"b', '"a"b', ' "a"', '"a', 'a,"b""']
    )


def random_texts(fragments, max_fragments):
    rng = random.Random(2)
    return {
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(20_000)
    }


def test_parse_money_matches_python_on_random_text(check):
    def reference_amount(text):
        cleaned = text.replace("$", "").replace(",", "").strip(" ")
        digits = (cleaned[1:] if cleaned.startswith(("+", "-")) else cleaned).replace(
            ".", "", 1
        )
        if digits.isdecimal():
            rounded = Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return rounded if abs(rounded) < 10**10 else None

    check(
        parse_money("text"),
        {
            text: reference_amount(text)
            for text in random_texts([*"$,.+- e\t045", "99999"], 5)
        },
        [],
    )


def test_date_parsers_match_python_on_all_component_combinations(check):
    def reference_date(year, month, day_of_month):
        try:
            parts = (year, month, day_of_month)
            is_well_formed = (
                len(year) == 4
                and len(month) <= 2
                and len(day_of_month) <= 2
                and "".join(parts).isdecimal()
            )
            return date(*map(int, parts)) if is_well_formed else None
        except ValueError:
            return None

    month_day_values = [
        "",
        "0",
        "00",
        "1",
        "02",
        "2",
        "002",
        "+2",
        "10",
        "12",
        "13",
        "28",
        "29",
        "30",
        "31",
        "32",
    ]
    expected = {
        parts: reference_date(*parts)
        for parts in product(
            ["0000", "0004", "1582", "1900", "2000", "16", "20160"],
            month_day_values,
            month_day_values,
        )
    }
    check(
        parse_iso_date("text"),
        {"-".join(parts): value for parts, value in expected.items()},
        [],
    )
    check(
        parse_day_first_date("text"),
        {"/".join(reversed(parts)): value for parts, value in expected.items()},
        [],
    )


def test_parse_csv_fields_matches_python_on_random_lines(check):
    def reference_fields(line):
        """Parse a CSV line and require the fields to round-trip, since csv.reader accepts stray quotes."""
        parsed = next(csv.reader([line]))
        remaining = f"{line},"
        for field in parsed:
            serialized = (
                '"' + field.replace('"', '""') + '"'
                if remaining.startswith('"') or '"' in field
                else field
            )
            if not remaining.startswith(f"{serialized},"):
                return None
            remaining = remaining[len(serialized) + 1 :]
        return [field or None for field in parsed]

    check(
        parse_csv_fields("text"),
        {line: reference_fields(line) for line in random_texts('"",,a \\', 8)},
        [],
    )


def test_exact_ratio_matches_fraction_arithmetic(spark):
    rng = random.Random(1)
    cases = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (-1, -8),
        (0, -3),
        (1, 1000),
        (5, 0),
        (2**62 + 1, 2**40),
    ]
    cases += [
        (rng.randint(-(10**6), 10**6), rng.randint(-400, 400)) for _ in range(300)
    ]

    def reference_ratio(numerator, denominator, multiplier):
        if not denominator:
            return None
        quotient = Fraction(100 * numerator * multiplier, denominator)
        return Decimal(int(quotient + Fraction(1 if quotient > 0 else -1, 2))) / 100

    input_df = spark.createDataFrame(cases, "top long, bottom long")
    actual = collect_rows(
        input_df,
        exact_ratio("top", "bottom"),
        exact_ratio("top", "bottom", times="365"),
    )
    assert actual == [
        (reference_ratio(*case, 1), reference_ratio(*case, 365)) for case in cases
    ]


def test_fingerprint_depends_on_column_position(spark):
    input_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")],
        "x string, y string",
    )
    assert len(set(collect_rows(input_df, fingerprint(dict(input_df.dtypes))))) == 6
