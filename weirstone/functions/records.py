"""Strict parsing of CSV lines, JSON documents and their values.

Spark's file readers repair or skip malformed input. These expressions return null instead, so that a job can count
rejected lines and report the reason for each.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# All quantifiers are possessive, so matching is linear in the line length and needs no backtracking stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MARKED_STRING = r'"s((?:[^"\\]++|\\.)*+)"'
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"

_TYPE_PATTERNS = {
    IntegralType: r"[+-]?[0-9]++",
    FractionalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity",
    BooleanType: r"(?i:true|false)",
    DateType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TimestampType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].++)?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Anchoring with '$' would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, with empty fields as null. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1
    )
    is_valid = is_full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return transform(
        when(~line.contains('"'), split(line, ",")).when(is_valid, quoted_fields),
        unquote,
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse text as ``data_type``, returning null if it is invalid.

    A plain cast would also accept ' 7', 'y' or '2024'. Timestamps without a time zone are interpreted as UTC.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, TimestampType):
        utc_candidates = [
            concat(text, lit(suffix)).try_cast(data_type)
            for suffix in ("Z", "T00:00:00Z")
        ]
        value = coalesce(*utc_candidates, value)
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(is_full_match(text, pattern), value)
    return value


def parse_lossless(text: Column, data_type: DataType) -> Column:
    """Parse like ``parse_as``, but return null if formatting or precision is lost, e.g. '007', '1E5' or 17 digits."""
    value = parse_as(text, data_type)
    if not isinstance(data_type, NumericType | BooleanType):
        return value
    is_lossless = value.cast("string") == text
    if isinstance(data_type, FractionalType):
        significant_digits = regexp_replace(replace(text, lit(".")), r"\A-?0*+", "")
        is_lossless |= is_full_match(text, _PLAIN_NUMBER) & (
            length(significant_digits) <= 15
        )
    return when(is_lossless, value)


def convert_type(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value to the target type, or null if incompatible. Struct fields are matched by name, recursively."""
    if source == target:
        return value
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        return transform(
            value,
            lambda item: convert_type(item, source.elementType, target.elementType),
        )
    if isinstance(target, StructType) and isinstance(source, StructType):
        return when(value.isNotNull(), struct(*convert_fields(value, source, target)))
    if isinstance(target, ArrayType | StructType):
        return lit(None).cast(target)
    if isinstance(source, StringType):
        return parse_as(value, target)
    if isinstance(source, FractionalType) and isinstance(target, IntegralType):
        return when(value % 1 == 0, value.try_cast(target))
    return value.try_cast(target)


def convert_fields(
    record: Column, source: StructType, target: StructType
) -> list[Column]:
    """Return one column per ``target`` field, converted from the record's matching field, or null if it is missing.

    If there is no exact name match, case and underscores are ignored, so 'playerId' maps to 'player_id'.
    """

    def normalise_name(name: str) -> str:
        return name.replace("_", "").lower()

    def convert_field(field: StructField) -> Column:
        matching_names = [
            name
            for name in source.names
            if normalise_name(name) == normalise_name(field.name)
        ]
        if not matching_names:
            return lit(None).cast(field.dataType)
        name = field.name if field.name in matching_names else matching_names[0]
        return convert_type(record[name], source[name].dataType, field.dataType)

    return [convert_field(field).alias(field.name) for field in target]


def json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse JSON text, returning null unless it is exactly one complete object that conforms to ``schema``."""
    # ``from_json`` stops after the first value. Wrapping the text in an envelope makes trailing content a syntax error.
    lists_type = ArrayType(ArrayType(schema))
    envelope_schema = (
        StructType()
        .add("lists", lists_type)
        .add("end", "boolean")
        .add("damage", "string")
    )
    options = {
        "columnNameOfCorruptRecord": "damage",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    parsed = from_json(
        concat(lit('{"lists":[['), text, lit(']],"end":true}')),
        envelope_schema,
        options,
    )

    def extract_single_value(envelope: Column) -> Column:
        values = get(envelope["lists"], 0)
        is_single = (array_size(envelope["lists"]) == 1) & (array_size(values) == 1)
        return when(
            envelope["end"] & envelope["damage"].isNull() & is_single, get(values, 0)
        )

    return _evaluate_once(parsed, extract_single_value)


def json_members(text: Column) -> Column:
    """Return the non-null top-level members of a JSON object as a map from key to ``struct<kind, text>``.

    ``kind`` is 'string', 'integer', 'float', 'boolean' or 'nested'. Duplicate keys keep their last value. The
    map is null if the text is not a JSON object.
    """

    def to_typed_value(value: Column) -> Column:
        is_string = value.startswith("s")
        kind = (
            when(is_string, "string")
            .when(value.startswith("{") | value.startswith("["), "nested")
            .when(value.isin("true", "false"), "boolean")
            .when(is_full_match(value, "-?[0-9]++"), "integer")
            .otherwise("float")
        )
        unmarked = when(is_string, substr(value, lit(2))).otherwise(
            regexp_replace(value, _MARKED_STRING, '"$1"')
        )
        return when(
            value.isNotNull(), struct(kind.alias("kind"), unmarked.alias("text"))
        )

    def extract_members(marked_map: Column) -> Column:
        keys = transform(map_keys(marked_map), lambda key: substr(key, lit(2)))
        return _map_keeping_last(
            keys, transform(map_values(marked_map), to_typed_value)
        )

    # A string map cannot distinguish "7" from 7, so first mark every JSON string, including keys, with an 's' prefix.
    map_type = MapType(StringType(), StringType())
    return _evaluate_once(
        json_object(regexp_replace(text, _JSON_STRING, '"s$1"'), map_type),
        extract_members,
    )


def csv_members(header: Column, fields: Column) -> Column:
    """Map header names to CSV fields in the ``json_members`` format. Return null if the field counts differ."""

    def to_typed_value(field: Column) -> Column:
        return when(
            field.isNotNull(),
            struct(infer_csv_value_type(field).alias("kind"), field.alias("text")),
        )

    return when(
        array_size(header) == array_size(fields),
        _map_keeping_last(header, transform(fields, to_typed_value)),
    )


def _map_keeping_last(keys: Column, values: Column) -> Column:
    """Map each key to its last value, then drop nulls. Spark's built-in map functions fail on duplicate keys."""

    def build_map(entries: Column) -> Column:
        def deduplicate(entry_keys: Column) -> Column:
            is_unique = array_size(array_distinct(entry_keys)) == array_size(entry_keys)
            first_per_key = F.filter(
                entries,
                lambda entry, i: array_position(entry_keys, entry["name"]) == i + 1,
            )
            return when(is_unique, entries).otherwise(first_per_key)

        deduped = _evaluate_once(entries["name"], deduplicate)
        return map_from_entries(
            F.filter(
                deduped,
                lambda entry: entry["name"].isNotNull() & entry["value"].isNotNull(),
            )
        )

    pairs = zip_with(
        keys, values, lambda key, value: struct(key.alias("name"), value.alias("value"))
    )
    return _evaluate_once(reverse(pairs), build_map)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping the value in an array so it is evaluated once however often it is used."""
    return get(transform(array(value), func), 0)


def infer_csv_value_type(value: Column) -> Column:
    """Infer a CSV field's type as 'integer', 'float', 'boolean' or 'string'. Return null for a null field."""
    return (
        when(is_full_match(value, "-?[0-9]++"), "integer")
        .when(is_full_match(value, r"-?[0-9]++\.[0-9]++"), "float")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "string")
    )
