"""Strict JSON parsing.

Spark's JSON functions accept single quotes, ignore content after the first value and coerce ``7``
and ``"7"`` to the same string. These helpers require the whole input to be one well-formed object.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_SENTINEL_FIELD = "_seal"

# Regex grammar for compact JSON nested up to two levels. It covers most payloads, and matching is
# much cheaper than parsing.
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_CONTENT}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"


def _comma_separated(item: str) -> str:
    return f"(?:{item}(?:,{item})*+)?"


_FLAT_VALUE = rf"(?:{SCALAR}|\[{_comma_separated(SCALAR)}\]|\{{{_comma_separated(f'{_STRING}:{SCALAR}')}\}})"
_COMPACT_OBJECT = rf"\A\{{{_comma_separated(f'{_STRING}:{_FLAT_VALUE}')}\}}\z"

# Captures an object key, the quotes of any other string, or the start of a digit sequence.
_TOKEN_SKELETON_PATTERN = (
    rf'({_STRING})(?=\s*:)|("){_STRING_CONTENT}(")|(\.[0-9]|[1-9])[0-9]*+'
)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced many times."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinels(
    text: Column, parse_array: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` inside a JSON array using ``parse_array``; null unless it is a single value.

    The input is placed between two sentinel objects holding its digest. Input that closes the array
    and opens another cannot forge the sentinels, because it would have to contain its own digest.
    """

    def wrap_and_parse(digest: Column) -> Column:
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}'))
        json_array = F.concat(
            F.lit("["), sentinel, F.lit(","), text, F.lit(","), sentinel, F.lit("]")
        )

        def extract_if_valid(items: Column) -> Column:
            first_matches, last_matches = (
                F.get(items, index)[_SENTINEL_FIELD] == digest for index in (0, 2)
            )
            return F.when((F.size(items) == 3) & first_matches & last_matches, items[1])

        return _let(parse_array(json_array), extract_if_valid)

    return _let(F.md5(text), wrap_and_parse)


def parse_object(text: Column, data_type: str) -> Column:
    """Parse a JSON object as the struct or map type ``data_type``; null for any other input.

    Spark's partial results for malformed input are discarded. Duplicate keys are allowed.
    """
    item_type = data_type.replace("struct<", f"struct<{_SENTINEL_FIELD}:string,", 1)

    def parse_array(json_array: Column) -> Column:
        wrapped = F.concat(F.lit('{"items":'), json_array, F.lit("}"))
        parsed = F.from_json(
            wrapped, f"items array<{item_type}>, damaged string", _STRICT_JSON_OPTIONS
        )
        return _let(
            parsed, lambda result: F.when(result["damaged"].isNull(), result["items"])
        )

    return _parse_with_sentinels(text, parse_array)


def is_object(text: Column) -> Column:
    """Return whether ``text`` is a single well-formed JSON object; null for null input."""
    return F.when(
        text.isNotNull(),
        text.rlike(_COMPACT_OBJECT)
        | parse_object(text, "struct<_:string>").isNotNull(),
    )


def integer_member(text: Column, name: str) -> Column:
    """Extract a top-level 64-bit integer field; null for ``"7"``, ``7.0`` or ``true``."""
    may_contain_key = text.contains(name) | text.contains("\\u")
    return F.when(may_contain_key, parse_object(text, f"struct<`{name}`:bigint>")[name])


def outline(text: Column) -> Column:
    """Reduce JSON text to its structure by emptying string values and truncating numbers.

    Keys, types and syntax errors are preserved, so payloads can be grouped by outline before
    parsing.
    """
    return F.regexp_replace(text, _TOKEN_SKELETON_PATTERN, "$1$2$3$4")


def member_types(json_outline: Column) -> Column:
    """Return an array of (``member``, ``json_type``) structs, one per key in an ``outline``."""

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def build_entries(members: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(members)),
            lambda key: F.struct(
                key.alias("member"), infer_json_type(members[key]).alias("json_type")
            ),
        )

    return _let(parse_object(json_outline, "map<string,string>"), build_entries)


def variant_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of variants, preserving their JSON types.

    Returns null unless ``text`` is a single well-formed object with no duplicate keys.
    """
    fields_ddl = ",".join(f"`{name}`:variant" for name in names)
    array_type = f"array<struct<{_SENTINEL_FIELD}:string,{fields_ddl}>>"
    return _parse_with_sentinels(
        text, lambda json_array: F.try_parse_json(json_array).try_cast(array_type)
    )
