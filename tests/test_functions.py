"""Compare column expressions with plain Python. Edge-case and malformed strings are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from haulsight.functions import csv_fields
from haulsight.functions.categories import match_category_sql
from haulsight.functions.numeric import percent_sql, rounded_sql
from haulsight.functions.scores import (
    category_score_sql,
    clamp_score_sql,
    invert_score_sql,
)
from haulsight.functions.sql_text import literal, quote_identifier
from haulsight.sources.tables import create_local_dataframe
from tests.support import INFINITY, settings


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_rounding_matches_numpy(spark):
    values = [
        0.125,
        0.545,
        0.575,
        1.015,
        -2.675,
        *(n / 1000 for n in range(5, 3000, 10)),
    ]
    rounded = evaluate(spark, rounded_sql("x", 2), values, "double")
    assert rounded[:4] == [0.12, 0.55, 0.57, 1.01]
    assert rounded == np.round(values, 2).tolist()


def test_percentage_is_null_for_zero_or_null_denominator(spark, either_ansi_mode):
    assert evaluate(spark, percent_sql("1", "x", 1), [16, 0, None], "int") == [
        6.2,
        None,
        None,
    ]


def test_clamping_and_inverting_preserve_nulls(spark):
    values = [-3.0, 2.345, 11.0, INFINITY, None]
    assert evaluate(
        spark, invert_score_sql(clamp_score_sql("x")), values, "double"
    ) == [10, 7.65, 0, 0, None]


def test_category_score_requires_exact_match(spark):
    score_sql = category_score_sql("x", {"Clear": 1, "it's": 2})
    assert evaluate(spark, score_sql, ["Clear", "clear", "Clear ", "it's", None]) == [
        1,
        5,
        5,
        2,
        5,
    ]


def test_category_matching_ignores_only_spaces_and_ascii_case(spark):
    values = ["  dARK ", "Dark\t", "DarK", "", None]
    assert evaluate(spark, match_category_sql("x", ["Dark"]), values) == [
        "Dark",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "text", ["it's", "a\\'b\\", "${java.home}", "`x`.y", "line\nbreak"]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"select {literal(text)}").first()[0] == text


def test_quote_identifier_handles_special_characters(spark):
    assert spark.sql(f"select 1 as {quote_identifier('a`b.c d')}").columns == [
        "a`b.c d"
    ]


def strict_fields(line):
    """Parse a CSV line into fields, or return None if no valid quoting reproduces the line."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"'] + [field] * (not set(field) & set('",'))
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_split_fields_matches_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a", ', repeat=length)
    ]
    assert evaluate(spark, csv_fields.split_fields("x"), lines) == list(
        map(strict_fields, lines)
    )


def test_split_fields_handles_very_long_lines(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",b" * 50_000
    fields, malformed_result = evaluate(
        spark, csv_fields.split_fields("x"), [line, line + '"']
    )
    assert fields == ['a"' * 100_000] + ["b"] * 50_000
    assert malformed_result is None


def test_bigint_cast_is_exact(spark, either_ansi_mode):
    mantissas = ["25", "25.", "25.0", "2.5", ".5", "0", "0.000", "1200", "007"]
    mantissas += ["92233720368547758.07"]
    mantissas += ["9223372036854775807", "9223372036854775808", "9007199254740993.0"]
    mantissas += ["25." + "0" * 40, "25." + "0" * 40 + "1", "0." + "0" * 40 + "1"]
    exponents = ["", "e0", "E1", "e+2", "e-2", "e-3", "e41", "e400", "e-400"]
    inputs = ["".join(parts) for parts in product(["", "-", "+"], mantissas, exponents)]
    expected = [
        int(number) if -(2**63) <= number < 2**63 and number == int(number) else None
        for number in map(Decimal, inputs)
    ]
    assert evaluate(spark, csv_fields.cast_field("x", "bigint"), inputs) == expected


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {"1": 1},
            [" 1", "1 ", "1L", "0x1", "1_0", "٣", "-", ".", "1e", "1\n"],
        ),
        (
            "double",
            {"-1.5e3": -1500, ".5": 0.5, "+2.": 2},
            ["1,5", "1d", "1f", "inf", " 1", "e1"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-01", "2024-01-01T00"],
        ),
        (
            "boolean",
            {"1": True, "0": False, "TRUE": True, "fAlse": False},
            ["yes", "t", "1.0"],
        ),
    ],
)
def test_cast_field_accepts_only_strict_formats(
    spark, either_ansi_mode, kind, readable, unreadable
):
    values = evaluate(spark, csv_fields.cast_field("x", kind), [*readable, *unreadable])
    assert values == [*readable.values(), *[None] * len(unreadable)]
