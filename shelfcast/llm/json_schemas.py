"""Compile JSON Schemas into Spark predicates on variant columns."""

import json
import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    substring,
    to_json,
    try_element_at,
    try_variant_get,
)

# Possible first characters of each JSON type when serialized.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
# Keywords that bound a number, a string's length or an array's size.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "anyOf",
    *_BOUND_KEYWORDS,
    *_OBJECT_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return a predicate that checks whether a non-null variant conforms to ``schema``.

    Raises ``ValueError`` if the schema uses a keyword outside ``SUPPORTED_KEYWORDS``.
    """
    if isinstance(schema, bool):
        return lit(schema)
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    return _all_of(_schema_conditions(value, schema))


def _schema_conditions(value: Column, schema: Mapping) -> Iterator[Column]:
    text = _try_cast_variant(value, "string")
    items = _try_cast_variant(value, "array<variant>")
    bound_operands = {
        "number": _try_cast_variant(value, "double"),
        "string": length(text),
        "array": size(items),
    }
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield _any_of(_is_json_type(value, json_type) for json_type in json_types)
    if "enum" in schema:
        choices = (
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        )
        yield to_json(value).isin(*choices)
    if "anyOf" in schema:
        yield _any_of(
            conforms_to_schema(value, subschema) for subschema in schema["anyOf"]
        )
    for keyword, (json_type, compare) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield ~_is_json_type(value, json_type) | compare(
                bound_operands[json_type], schema[keyword]
            )
    if "pattern" in schema:
        yield ~_is_json_type(value, "string") | text.rlike(schema["pattern"])
    if "items" in schema:
        yield ~_is_json_type(value, "array") | forall(
            items, lambda item: conforms_to_schema(item, schema["items"])
        )
    if schema.keys() & _OBJECT_KEYWORDS:
        # Wrap the map in a single-element array so Spark evaluates the cast once for all conditions.
        wrapped_map = array(_try_cast_variant(value, "map<string, variant>"))
        yield ~_is_json_type(value, "object") | forall(
            wrapped_map, lambda fields: _all_of(_property_conditions(fields, schema))
        )


def _property_conditions(fields: Column, schema: Mapping) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield map_contains_key(fields, name)
    for name, field_schema in properties.items():
        field = try_element_at(fields, lit(name))
        yield field.isNull() | conforms_to_schema(field, field_schema)
    if "additionalProperties" in schema:
        extra_fields = map_values(
            map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        yield forall(
            extra_fields,
            lambda field: conforms_to_schema(field, schema["additionalProperties"]),
        )


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (
            _try_cast_variant(value, "double") % 1 == 0
        )
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _try_cast_variant(value: Column, target_type: str) -> Column:
    return try_variant_get(value, "$", target_type)


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
