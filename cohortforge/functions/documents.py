"""Helpers for parsing JSON that may be malformed, truncated or have an unexpected schema. They never raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from cohortforge.functions.binding import let


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as a VARIANT, returning null unless the entire string is one valid JSON value.

    ``try_parse_json`` stops after the first value and ignores trailing content, such as prose. To detect
    this, the text is wrapped in an array whose second element must be a sentinel: the text's own hash.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def json_object_entries(document: Column) -> Column:
    """Return a JSON object's top-level entries as a map, or null if ``document`` is not an object."""
    return try_variant_get(document, "$", "map<string,variant>")


def json_array_elements(document: Column, path: str = "$") -> Column:
    """Return the elements of the array at ``path``, or null if there is no array."""
    return try_variant_get(document, path, "array<variant>")


def is_json_object(document: Column) -> Column:
    """Return whether ``document`` is a JSON object (false for null)."""
    return json_object_entries(document).isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(is_variant_null(value), "null")
        .when(value.isNotNull(), "number")
    )


def get_json_string(document: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    is_string = (
        schema_of_variant(try_variant_get(document, path, "variant")) == "STRING"
    )
    return when(is_string, try_variant_get(document, path, "string"))


def extract_text_fields(
    json_text: Column, scalar_keys: Sequence[str], array_keys: Sequence[str] = ()
) -> Column:
    """Extract top-level fields of a valid JSON object into a struct of strings and string arrays.

    Strings are returned as is, and other values as compact JSON with their original number formatting. An array
    key whose value is not an array yields null. This parses the raw text because a VARIANT loses key order and
    normalizes ``2.0`` to ``2``.

    Spark's parser would reformat decimals and escape characters such as emoji. If the text contains either, its
    numbers and backslashes are first tagged with the text's own hash, which the text cannot contain.
    """
    schema = ", ".join(
        [f"`{key}` string" for key in scalar_keys]
        + [f"`{key}` array<string>" for key in array_keys]
    )

    def parse_with_tags(tag: Column) -> Column:
        def untag_all(values: Column) -> Column:
            return transform(values, lambda value: _remove_tags(value, tag))

        def to_arrays(fields: Column) -> Column:
            return array(
                array(*(fields[key] for key in scalar_keys)),
                *(fields[key] for key in array_keys),
            )

        def to_struct(values: Column) -> Column:
            scalar_cols = [values[0][i].alias(key) for i, key in enumerate(scalar_keys)]
            return struct(
                *scalar_cols,
                *(values[i].alias(key) for i, key in enumerate(array_keys, start=1)),
            )

        values = let(from_json(_add_tags(json_text, tag), schema), to_arrays)
        return let(transform(values, untag_all), to_struct)

    needs_tags = json_text.rlike(
        r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])|\\u[dD]|[\x{10000}-\x{10FFFF}]"
    )
    return when(needs_tags, let(md5(json_text), parse_with_tags)).otherwise(
        from_json(json_text, schema)
    )


def _add_tags(text: Column, tag: Column) -> Column:
    """Append ``tag`` to every literal backslash, and convert every number to a string prefixed with ``tag``."""
    backslash_pattern = r"\G((?:[^\\]++|\\(?!\\|u005[cC]).)*+\\(?:\\|u005[cC]))"
    number_pattern = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
    text = regexp_replace(text, backslash_pattern, concat(lit("$1#"), tag))
    return regexp_replace(text, number_pattern, concat(lit('$1"'), tag, lit('$2"')))


def _remove_tags(value: Column, tag: Column) -> Column:
    """Undo :func:`_add_tags` and decode remaining escaped surrogate pairs, which can only come from the parser."""
    surrogate_pair = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"

    def decode_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(surrogate_pair), character).otherwise(token)

    tokens = regexp_extract_all(value, lit(rf"{surrogate_pair}|\\|[^\\]++"), 0)
    value = replace(
        array_join(transform(tokens, decode_token), ""), concat(lit("#"), tag)
    )
    return regexp_replace(value, concat(lit('"?'), tag, lit('([^"]*+)"?')), lit("$1"))
