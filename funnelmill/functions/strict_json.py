"""Strict JSON parsing on top of ``from_json``.

Spark's parser stops after the first value, so it accepts ``{"a": 1} junk``, and it parses ``12`` and
``"12"`` to the same string. Two small rewrites of the input work around this:

* The text is parsed as the first element of an array whose second element is a sentinel. Getting back
  exactly those two elements confirms that the text was a single well-formed value.
* Where types matter, a space is inserted after every quote. JSON ignores it outside strings, and it makes
  strings the only values that start with a space.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_text__"


def inline_json_object(text: Column, schema: StructType) -> Column:
    """Expand the fields of ``text`` into columns, dropping rows where it is not a single well-formed JSON object.

    Fields with a type mismatch are null. An internal sentinel column follows the columns of ``schema``.
    """
    schema_with_sentinel = StructType(
        [*schema, StructField(_END_SENTINEL, StringType())]
    )
    return F.inline(
        _parse_strict(
            text,
            schema_with_sentinel,
            {_END_SENTINEL: _END_SENTINEL},
            lambda record: F.when(record.isNotNull(), F.array(record)),
        )
    )


def json_type(text: Column) -> Column:
    """Return the JSON type of ``text``, or null if it is malformed.

    The type is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    return _parse_strict(
        _mark_json_strings(text), StringType(), _END_SENTINEL, _infer_json_type
    )


def element_types(text: Column) -> Column:
    """Return the JSON type of each element, or null if ``text`` is not a single well-formed array."""
    return F.transform(
        _parse_strict(
            _mark_json_strings(text), ArrayType(StringType()), [_END_SENTINEL]
        ),
        _infer_json_type,
    )


def element_texts(text: Column) -> Column:
    """Return each element as single-line JSON, or null if ``text`` is not a single well-formed array."""

    def serialize_element(element_type: Column, value: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        return (
            F.when(element_type == "null", "null")
            .when(element_type == "string", quoted)
            .otherwise(value)
        )

    values = F.from_json(text, ArrayType(StringType()), _STRICT_JSON_OPTIONS)
    return F.zip_with(element_types(text), values, serialize_element)


def field_types(text: Column) -> Column:
    """Return the JSON type of each top-level value in source order, or null if ``text`` is not a single object.

    Duplicate keys are preserved, consistent with ``json_object_keys``.
    """
    values = _parse_strict(
        _mark_json_strings(text),
        MapType(StringType(), StringType()),
        {_END_SENTINEL: _END_SENTINEL},
        F.map_values,
    )
    return F.transform(values, _infer_json_type)


def _parse_strict(
    text: Column,
    data_type: DataType,
    sentinel: str | list | dict,
    transform_fn: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse ``text`` as a single JSON value and apply ``transform_fn``, or return null if it is malformed.

    ``sentinel`` is the end sentinel expressed as a value of ``data_type``.
    """

    def extract_if_valid(values: Column) -> Column:
        parsed_sentinel = F.get(values, 1)
        if not isinstance(sentinel, str):
            parsed_sentinel = (
                F.get(parsed_sentinel, 0)
                if isinstance(sentinel, list)
                else parsed_sentinel[_END_SENTINEL]
            )
        return F.when(
            (F.size(values) == 2) & (parsed_sentinel == _END_SENTINEL),
            transform_fn(values[0]),
        )

    wrapped_json = F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel)}]"))
    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped_json, ArrayType(data_type), _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def _mark_json_strings(text: Column) -> Column:
    return F.replace(text, F.lit('"'), F.lit('" '))


def _infer_json_type(marked: Column) -> Column:
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )
