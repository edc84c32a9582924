import ast
import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.functions import arrays, dates, numeric, text
from tallyforge.functions.literals import literal, quote, recode

CASES = [
    (recode("'b'", {"a": 1}), None),
    (numeric.finite("double('nan')"), None),
    (numeric.parse_decimal("'-.5E+1'"), -5.0),
    (numeric.parse_decimal("'1f'"), None),
    (numeric.parse_id("'+1'"), None),
    (numeric.bin_index("3", [0, 1, 3]), 2),
    (numeric.bin_index("4", [0, 1, 3]), 3),
    (dates.parse_date("'2024-02-29'"), datetime.date(2024, 2, 29)),
    (dates.parse_date("'2023-02-29'"), None),
    (dates.month_label("9"), "SEPT"),
    (arrays.arg_max("array(1, 3, 3)"), 1),
    (arrays.top_k_indices("array(1D, 3D, 3.0000000001D, 2D)", 3), [1, 2, 3]),
    (arrays.value_counts("array('C', NULL, 'H', 'C')"), {"C": 2, "H": 1}),
    (arrays.one_hot("int(NULL)", [1, 2]), [0, 0]),
    (arrays.linear("array(1D, 2D)", [3, -4], 0.5), -4.5),
    (text.name_title("'Doe, Mrs. Ann'"), "Mrs"),
    (text.name_title("'Doe'"), None),
    (text.path_leaf("'a.b.refCode'"), "REFCODE"),
    (text.path_leaf("'plain'"), None),
    (text.find_ignore_case("'Call Bob now'", "'bob'"), 5),
    (text.contains_ignore_case("'anything'", "''"), False),
    (
        text.sentences(literal(" One. Two!\n\nv1.2 three?")),
        ["One.", "Two!", "v1.2 three?"],
    ),
    (text.words("'Éa_b-12'"), ["éa", "b", "12"]),
]


@pytest.mark.parametrize(("expression", "expected"), CASES, ids=range(len(CASES)))
def test_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.sampled_from(["${env:HOME}", "\\u0041", "'", '"', "\\", "\n"])
    ).map("".join)
)
def test_strings_round_trip_as_sql_and_python_literals(spark, value):
    sql_value, python_literal = spark.sql(
        f"SELECT {literal(value)}, {text.python_string(literal(value))}"
    ).first()
    assert sql_value == ast.literal_eval(python_literal) == value


@settings(max_examples=40, deadline=None, database=None)
@given(st.floats())
def test_doubles_round_trip_as_sql_literals(spark, value):
    (actual,) = spark.sql(f"SELECT {literal(value)}").first()
    assert actual == value or (math.isnan(actual) and math.isnan(value))


def test_quote_escapes_special_characters_in_identifiers(spark):
    assert spark.sql(f"SELECT 1 AS {quote('a.`b` c')}").columns == ["a.`b` c"]
