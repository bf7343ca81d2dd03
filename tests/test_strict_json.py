"""Check that strict JSON parsing matches Python's parser. Malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.functions import strict_json
from funnelmill.operators.feed import parse_records
from tests.support import evaluate_expression, line, values

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}

text_strategy = st.text(alphabet='ab "\\[]{},:\n\té', max_size=6)
documents = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | text_strategy,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(text_strategy, children, max_size=3),
    max_leaves=6,
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True)


def get_json_type(value):
    return "null" if value is None else JSON_TYPE_NAMES[type(value)]


def reference_json_type(text):
    try:
        return get_json_type(json.loads(text))
    except ValueError:
        return None


def parse_json_lines(spark, *lines):
    return parse_records(
        spark.createDataFrame([(text,) for text in lines], "line string")
    )


@fast_settings
@given(st.lists(documents, min_size=15, max_size=15))
def test_json_type_matches_reference_for_valid_and_corrupted_input(spark, samples):
    valid_texts = [json.dumps(sample) for sample in samples]
    corrupted_texts = [
        variant
        for text in valid_texts
        for variant in (text[:-1], text[1:], f"{text} x", f"{text},{text}", f"{text}]")
    ]
    expected = {
        text: reference_json_type(text) for text in valid_texts + corrupted_texts
    }
    assert evaluate_expression(spark, strict_json.json_type, expected) == expected


@fast_settings
@given(st.lists(documents, min_size=15, max_size=15))
def test_array_elements_round_trip_as_single_line_json(spark, elements):
    body = json.dumps(elements, indent=1)
    lines = evaluate_expression(spark, strict_json.element_texts, [body])[body]
    assert [json.loads(text) for text in lines] == elements
    assert not any("\n" in text for text in lines)
    assert evaluate_expression(spark, strict_json.element_types, [body])[body] == [
        get_json_type(element) for element in elements
    ]


def test_rejects_non_standard_json(spark):
    expected = dict.fromkeys(
        ["{'a': 1}", "NaN", "[1,]", "{a: 1}", "01", "/* note */ 1", "", " "]
    )
    assert evaluate_expression(spark, strict_json.json_type, expected) == expected


def test_quoted_number_has_string_type(spark):
    expected = {
        '{"a": 12, "b": "12", "a": null, "c": "{"}': [
            "number",
            "string",
            "null",
            "string",
        ],
        "[1]": None,
    }
    assert evaluate_expression(spark, strict_json.field_types, expected) == expected


def test_only_well_formed_objects_are_parsed_as_records(spark):
    invalid_lines = [
        "null",
        "",
        f"[{line()}]",
        json.dumps(line()),
        line()[:-1],
        f"{line()} x",
        line() * 2,
    ]
    assert values(parse_json_lines(spark, line(), "{}", *invalid_lines), "ad_id") == [
        "a1",
        None,
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records_df = parse_json_lines(
        spark,
        line(ad_id=2**40, clicks="10", spend=12.5),
        line(clicks=10.0, extra={"clicks": 3}),
    )
    assert values(records_df, "ad_id", "clicks", "spend", "conversions") == [
        ("1099511627776", None, "12.5", 1),
        ("a1", None, "5", 1),
    ]
