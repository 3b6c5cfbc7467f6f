"""Parse JSON objects with ``from_json``, distinguishing malformed JSON from type mismatches.

On its own, ``from_json`` flags both as corrupt records, ignores anything after the first value and
returns unpredictable partial results for malformed input. Single quotes are accepted throughout.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from millrace.schemas import TEXT, make_struct_type

_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_MEMBER_MAP_TYPE = MapType(TEXT, TEXT)

# Matches a string after its opening quote, up to and including the matching closing quote.
_STRING_TAIL_PATTERN = r"""(?:(?<=")(?:[^"\\]++|\\.)*+"|(?<=')(?:[^'\\]++|\\.)*+')"""
_STRING_TAG = "s"

# Matches a string value without escapes, any other string, or digits; captured groups are kept.
_SHAPE_TOKEN_PATTERN = (
    rf"""(")[^"\\\x00-\x1f]*+(")(?!\s*+:)|(["']{_STRING_TAIL_PATTERN})|([1-9])[0-9]*+"""
)

_UP_TO_BARE_LITERAL_PATTERN = (
    rf"""\G((?:["']{_STRING_TAIL_PATTERN}|[^"'NTF]++)*+)(?:None|True|False)"""
)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one valid JSON object.

    A field of the wrong type is null and does not affect the others. Clean input is parsed once.
    """

    def extract_object(envelope: Column) -> Column:
        parsed = _unwrap_envelope(envelope, text)
        reparsed = F.when(
            _may_have_duplicate_keys(text, schema),
            _reparse_fields(parsed, text, schema),
        )
        return F.when(envelope["fault"].isNull(), parsed).when(
            _parse_strict(text, make_struct_type()).isNotNull(),
            reparsed.otherwise(parsed),
        )

    return _bind(_parse_in_envelope(text, schema), extract_object)


def member_kinds(text: Column) -> Column:
    """Return the ``field_name`` and ``value_kind`` of each top-level member of a valid JSON object.

    For duplicate keys, the last value is used.
    """

    def describe_members(members: Column) -> Column:
        keys = F.map_keys(members)
        entries = F.map_entries(members)
        deduplicated_entries = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.transform(
            F.when(F.array_distinct(keys) == keys, entries).otherwise(
                deduplicated_entries
            ),
            lambda entry: F.struct(
                F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1)).alias("field_name"),
                _infer_json_type(entry["value"]).alias("value_kind"),
            ),
        )

    return _bind(_parse_strict(_tag_strings(text), _MEMBER_MAP_TYPE), describe_members)


def shape(text: Column) -> Column:
    """Truncate the values in JSON text, preserving keys, value types and any syntax errors."""
    return F.regexp_replace(text, _SHAPE_TOKEN_PATTERN, "$1$2$3$4")


def replace_bare_literals(text: Column, placeholder: str = "[0]") -> Column:
    """Replace each unquoted ``None``, ``True`` and ``False`` with a valid JSON placeholder."""
    replaced = F.regexp_replace(text, _UP_TO_BARE_LITERAL_PATTERN, f"$1{placeholder}")
    return F.when(_may_contain_bare_literal(text), replaced).otherwise(text)


def members_from_first_literal(text: Column) -> Column:
    """Return the top-level keys from the first member that contains a bare literal onward.

    That member is the first to differ when the text is parsed with two different placeholders.
    """

    def get_keys_from_first_diff(parsed_maps: Column) -> Column:
        left, right = (F.map_values(parsed_maps[i]) for i in (0, 1))
        first_diff = F.array_position(
            F.zip_with(left, right, lambda a, b: a != b), True
        ).cast("int")
        return F.when(
            first_diff > 0,
            F.slice(F.map_keys(parsed_maps[0]), first_diff, F.size(left)),
        )

    parsed_maps = [
        _parse_strict(replace_bare_literals(text, f"[{n}]"), _MEMBER_MAP_TYPE)
        for n in (0, 1)
    ]
    keys = F.when(
        _may_contain_bare_literal(text),
        _bind(F.array(*parsed_maps), get_keys_from_first_diff),
    )
    return F.coalesce(keys, F.array())


def _may_contain_bare_literal(text: Column) -> Column:
    return text.contains("None") | text.contains("True") | text.contains("False")


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_in_envelope(text: Column, data_type: DataType) -> Column:
    """Parse the text inside a wrapper document, so that trailing text is a syntax error."""
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    envelope_schema = make_struct_type(
        values=ArrayType(data_type), closed=BooleanType(), fault=TEXT
    )
    return F.from_json(wrapped, envelope_schema, _JSON_OPTIONS)


def _unwrap_envelope(envelope: Column, text: Column) -> Column:
    """Return the envelope's single value, or null if the text itself closed the enclosing array.

    That requires an unmatched ``]``, which is detected by parsing the text as a member value,
    where it is a syntax error.
    """
    member_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    parsed_member = F.from_json(
        member_json, make_struct_type(value=TEXT, fault=TEXT), _JSON_OPTIONS
    )
    is_balanced = ~text.contains("]") | _bind(
        parsed_member, lambda member: member["fault"].isNull()
    )
    values = envelope["values"]
    return F.when(
        envelope["closed"] & (F.size(values) == 1) & is_balanced, F.get(values, 0)
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse the text, returning null on any syntax error or type mismatch."""
    return _bind(
        _parse_in_envelope(text, data_type),
        lambda envelope: F.when(
            envelope["fault"].isNull(), _unwrap_envelope(envelope, text)
        ),
    )


def _tag_strings(text: Column) -> Column:
    """Prefix every string, including keys, so ``"7"`` and ``7`` differ when parsed as strings."""
    return F.regexp_replace(
        text, f"""(["'])({_STRING_TAIL_PATTERN})""", f"$1{_STRING_TAG}$2"
    )


def _infer_json_type(tagged_value: Column) -> Column:
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )


def _may_have_duplicate_keys(text: Column, schema: StructType) -> Column:
    def iter_escaped_names(fields: StructType) -> Iterator[str]:
        for field in fields:
            yield re.escape(field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_escaped_names(field.dataType)

    key_pattern = "|".join(iter_escaped_names(schema))
    matched_keys = F.regexp_extract_all(text, F.lit(f"""["']({key_pattern})["']"""), 1)
    has_duplicates = _bind(
        matched_keys, lambda keys: F.size(F.array_distinct(keys)) < F.size(keys)
    )
    return text.contains("\\u00") | has_duplicates


def _reparse_fields(parsed: Column, text: Column, schema: StructType) -> Column:
    """Reparse the fields as strings to get numeric values and check which members are objects.

    ``from_json`` keeps the earlier value of a duplicate key when the later one has the wrong type.
    """

    def rebuild_struct(
        typed_struct: Column, tagged_text: Column, fields: StructType
    ) -> Column:
        def resolve_field(field: StructField, members: Column) -> Column:
            member = members[_STRING_TAG + field.name]
            if field.dataType == TEXT:
                return typed_struct[field.name]
            if isinstance(field.dataType, StructType):
                return rebuild_struct(typed_struct[field.name], member, field.dataType)
            return member.try_cast(field.dataType.simpleString())

        string_schema = make_struct_type(
            **{_STRING_TAG + field.name: TEXT for field in fields}
        )
        rebuilt = _bind(
            F.from_json(tagged_text, string_schema),
            lambda members: F.struct(
                *(resolve_field(f, members).alias(f.name) for f in fields)
            ),
        )
        return F.when(typed_struct.isNotNull() & tagged_text.rlike(r"^\s*\{"), rebuilt)

    return rebuild_struct(parsed, _tag_strings(text), schema)
