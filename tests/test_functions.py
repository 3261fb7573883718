"""Edge-case tests for the column expression helpers."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fleetledger.functions.amounts import decode_overpunch, encode_overpunch
from fleetledger.functions.dates import parse_compact_date, parse_leading_date
from fleetledger.functions.expressions import batch_number_expr, literal, null_safe_isin
from fleetledger.functions.text import (
    ascii_upper,
    clean_identifier,
    extract_fixed_width_field,
)


def assert_expression_results(
    spark, expression: str, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert dict(df.selectExpr("x", expression).collect()) == cases


def test_overpunch_encoding(spark):
    encodings = {
        "0": "0000000000{",
        "5": "50{",
        "0.5": "5{",
        "0.05": "0E",
        "1.25": "12E",
        "100.09": "1000I",
        "-12": "120}",
        "-0.01": "0J",
        "-10.19": "101R",
        "1.005": None,
        "-0.001": None,
        "9999999999999999999999999.99": "9" * 26 + "I",
    }
    cases = {Decimal(amount): encoded for amount, encoded in encodings.items()} | {
        None: "0000000000{"
    }
    assert_expression_results(spark, encode_overpunch("x"), cases, "decimal(28,3)")


def test_overpunch_round_trip(spark):
    amounts = spark.range(-20_000, 20_000).selectExpr(
        "CAST(id * 0.01 AS decimal(18,3)) AS x"
    )
    encoded = amounts.selectExpr("x", f"{encode_overpunch('x')} AS text")
    assert encoded.filter(f"x IS DISTINCT FROM {decode_overpunch('text')}").isEmpty()


def test_malformed_overpunch_decodes_to_null(spark):
    assert_expression_results(
        spark,
        decode_overpunch("x"),
        dict.fromkeys(["", "{", "12", "1A2{", "-12{", "12{\n", "12Z", None]),
    )


def test_parse_compact_date(spark):
    valid_cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
    }
    invalid_inputs = [
        "20230229",
        "00000101",
        "00000000",
        "2024011",
        "２０２４０１０１",
        "+2024011",
        "20240101\n",
        None,
    ]
    assert_expression_results(
        spark, parse_compact_date("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_leading_date(spark):
    valid_cases = dict.fromkeys(
        ["2024-04-02", "2024-04-02T10:00:00", "2024-04-029"], date(2024, 4, 2)
    )
    assert_expression_results(
        spark,
        parse_leading_date("x"),
        valid_cases
        | dict.fromkeys(["2024-02-30", "2024-4-2", " 2024-04-02", "0000-01-01"]),
    )


def test_fixed_width_fields_count_characters_and_trim_only_spaces(spark):
    assert_expression_results(
        spark,
        extract_fixed_width_field("x", 2, 3),
        {"🚗é b c": "é b", "x\ta ": "\ta", "x   y": None, "x": None, None: None},
    )


def test_text_helpers_use_ascii_only_rules(spark):
    assert_expression_results(spark, ascii_upper("x"), {"arıba ß": "ARıBA ß"})
    assert_expression_results(
        spark, clean_identifier("x"), {" inv-00é1 ": "INV001", "--": ""}
    )


def test_null_safe_isin_never_returns_null(spark):
    assert_expression_results(
        spark, null_safe_isin("x", ["a"]), {"a": True, "A": False, None: False}
    )
    assert_expression_results(
        spark, null_safe_isin("x", ["a", None]), {"a": True, "b": False, None: True}
    )
    assert_expression_results(
        spark, null_safe_isin("x", [None]), {"a": False, None: True}
    )
    assert_expression_results(spark, null_safe_isin("x", []), {"a": False, None: False})


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "') OR ('1",
        "${spark.master}",
        "a\nb",
        date(1, 1, 1),
        datetime(2024, 7, 1, 2),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_batch_number_expr(spark):
    assert_expression_results(
        spark, batch_number_expr("x", 100), {1: 1, 100: 1, 101: 2}, "bigint"
    )
    with pytest.raises(ValueError, match="positive"):
        batch_number_expr("x", 0)
