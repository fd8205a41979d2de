"""Strict JSON parsing with built-in expressions, independent of the session configuration.

This works around two limitations of Spark's JSON parser. First, it stops after the first value, so it
parses ``404 Not Found`` as a number. The input is therefore wrapped in an envelope that must be parsed to
the end. Second, it parses ``5`` and ``"5"`` to the same string. Every JSON string is therefore prefixed
with a quote marker before parsing, which also prevents the input from spoofing the envelope.

In this module, a *value* is a string column. A JSON string is encoded as the quote marker followed by its
decoded content, JSON null and missing fields as SQL null, and anything else as JSON text. If an object has
duplicate keys, the last occurrence is used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from feedmill.functions.text import to_integer, to_number

_QUOTE = '"'
_STRING_TAIL_PATTERN = r'((?s:[^"\\]++|\\.)*+"?)'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def parse_json(text: Column) -> Column:
    """Parse text as exactly one JSON value, or return null. JSON null is returned as the string ``null``."""
    parsed = _parse_single_value(text, StringType())
    return get(transform(parsed, lambda value: coalesce(value, lit("null"))), 0)


def try_parse(text: Column, schema: str) -> Column:
    """Parse JSON text in a single pass, or return null if it does not directly match ``schema``.

    Missing, null and extra fields are allowed. The ``string`` type accepts any value.
    """
    data_type = DataType.fromDDL(schema)
    return get(_parse_single_value(text, _with_quoted_names(data_type)), 0).cast(
        data_type
    )


def parse_as(text: Column, schema: str) -> Column:
    """Parse like ``try_parse``, but accept quoted numbers and return ``struct<value, conforms>``.

    If the single pass fails, the text is parsed recursively, so ``value`` holds a partial result even
    when the document does not conform to the schema.
    """
    fast_path = _let(
        try_parse(text, schema),
        lambda value: when(value.isNotNull(), _make_parse_result(value, lit(True))),
    )
    root = coalesce(parse_json(text), lit("null"))
    return coalesce(
        fast_path,
        _let(root, lambda value: _parse_value(value, DataType.fromDDL(schema))),
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return get(_parse_single_value(text, StructType()), 0).isNotNull()


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Objects are validated without extracting their fields."""
    return is_object(text) | parse_json(text).isNotNull()


def is_nonempty_object(text: Column) -> Column:
    """Check whether the text is an object with at least one field. Assumes valid JSON."""
    return text.rlike(r'\A\s*\{\s*"')


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def get_fields(value: Column, *names: str) -> Column:
    """Extract the named fields of an object into a struct of values. Returns null for non-objects."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return from_json(
        _null_unless_starts_with("{", value), _with_quoted_names(schema), _JSON_OPTIONS
    ).cast(schema)


def get_field(value: Column, name: Column) -> Column:
    """Extract the value of an object field whose name varies by row."""
    field_map = from_json(
        _null_unless_starts_with("{", value), "map<string, string>", _JSON_OPTIONS
    )
    matches = F.filter(
        map_entries(field_map), lambda entry: entry["key"] == concat(lit(_QUOTE), name)
    )
    return try_element_at(matches, lit(-1))["value"]


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as values, or null for non-arrays."""
    return from_json(
        _null_unless_starts_with("[", value), "array<string>", _JSON_OPTIONS
    )


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    return when(value.startswith(_QUOTE), substr(value, lit(2)))


def as_plain_text(value: Column) -> Column:
    """Return the content of a JSON string, or the JSON text of any other non-null value."""
    return coalesce(as_text(value), _unquote(value))


def as_boolean(value: Column) -> Column:
    """Convert JSON ``true`` or ``false`` to a boolean. Returns null for other values."""
    return when(value.isin("true", "false"), value == "true")


def as_integer(value: Column, sql_type: str = "int") -> Column:
    """Convert a quoted or unquoted integer to ``sql_type``. Returns null if invalid or out of range."""
    return to_integer(coalesce(as_text(value), value), sql_type)


def as_number(value: Column) -> Column:
    """Convert a quoted or unquoted number to a double. Returns null if invalid."""
    return to_number(coalesce(as_text(value), value))


def as_type(value: Column, sql_type: str) -> Column:
    """Convert a JSON scalar to ``sql_type``. Returns null if it cannot be converted."""
    if sql_type in ("int", "bigint"):
        return as_integer(value, sql_type)
    return {"string": as_text, "boolean": as_boolean, "double": as_number}[sql_type](
        value
    )


def as_json(value: Column) -> Column:
    """Serialize a value to JSON text. A missing value becomes the string ``null``."""
    json_string = btrim(to_json(array(as_text(value))), lit("[]"))
    return when(value.startswith(_QUOTE), json_string).otherwise(
        coalesce(_unquote(value), lit("null"))
    )


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse text into a single-element array, or return null unless it is exactly one ``data_type`` value."""
    marked_text = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', r'"\\"$1')
    envelope = from_json(
        concat(lit('{"parts":{"text":['), marked_text, lit('],"end":[]}}')),
        StructType()
        .add("parts", MapType(StringType(), ArrayType(data_type)))
        .add("corrupt", StringType()),
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            map_keys(parsed["parts"]) == lit(["text", "end"])
        )
        return when(
            is_valid & (array_size(parsed["parts"]["text"]) == 1),
            parsed["parts"]["text"],
        )

    return _let(envelope, unwrap)


def _null_unless_starts_with(prefix: str, value: Column) -> Column:
    return _let(value, lambda text: when(text.startswith(prefix), text))


def _unquote(value: Column) -> Column:
    return regexp_replace(value, rf'"\\"{_STRING_TAIL_PATTERN}', '"$1')


def _with_quoted_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(_QUOTE + field.name, _with_quoted_names(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_quoted_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _parse_value(value: Column, data_type: DataType) -> Column:
    """Recursively parse a nullable value as ``data_type``, returning ``struct<value, conforms>``."""
    if isinstance(data_type, StructType):
        return _let(
            get_fields(value, *data_type.names),
            lambda raw_fields: _parse_object(value, raw_fields, data_type),
        )
    if isinstance(data_type, ArrayType):
        parsed_elements = transform(
            get_array_elements(value),
            lambda element: _parse_value(element, data_type.elementType),
        )

        def combine(results: Column) -> Column:
            return _make_parse_result(
                results["value"],
                value.isNull() | is_true(~array_contains(results["conforms"], False)),
            )

        return _let(parsed_elements, combine)
    typed_value = (
        value
        if isinstance(data_type, StringType)
        else as_type(value, data_type.simpleString())
    )
    return _make_parse_result(typed_value, value.isNull() | typed_value.isNotNull())


def _parse_object(value: Column, raw_fields: Column, schema: StructType) -> Column:
    parsed_fields = {
        field.name: _parse_value(raw_fields[field.name], field.dataType)
        for field in schema
        if field.dataType != StringType()
    }

    def combine(results: Column) -> Column:
        fields = (
            (
                results[name]["value"] if name in parsed_fields else raw_fields[name]
            ).alias(name)
            for name in schema.names
        )
        conforms = raw_fields.isNotNull()
        for name in parsed_fields:
            conforms &= results[name]["conforms"]
        return _make_parse_result(
            when(raw_fields.isNotNull(), struct(*fields)), value.isNull() | conforms
        )

    return _let(
        struct(*(result.alias(name) for name, result in parsed_fields.items())), combine
    )


def _make_parse_result(value: Column, conforms: Column) -> Column:
    return struct(value.alias("value"), conforms.alias("conforms"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), func)[0]
