"""Strict parsing and minimal rewriting of JSON payloads.

Nearly all messages are flat objects, so each function has a fast path for those and an exact fallback for the rest.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.values import as_column, full_match

# Serialize missing values in responses as null instead of omitting the field.
KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# An unguessable field name, so a payload cannot forge the wrapper added by `_parse_wrapped`.
_MARKER = f"m{secrets.token_hex(6)}"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UP_TO_DELIMITER = rf'\G(?:[^"{{}}\[\],]++|{_STRING})*+[{{}}\[\],]'
_OBJECT_OF_STRINGS = rf"\{{(?:{_STRING}:(?:{_STRING}|null),?)*+\}}"


def _parse_directly(text: Column, fields_ddl: str) -> Column:
    parsed = F.from_json(text, f"{fields_ddl}, unreadable string", _STRICT_JSON)
    return F.transform(
        F.array(parsed),
        lambda record: F.when(
            record.unreadable.isNull(), record.dropFields("unreadable")
        ),
    )


def _parse_wrapped(text: Column, fields_ddl: str) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    schema = (
        f"{_MARKER} array<struct<{fields_ddl}, {_MARKER} boolean>>, unreadable string"
    )

    def unwrap(wrapper: Column) -> Column:
        elements = wrapper[_MARKER]
        is_valid = wrapper.unreadable.isNull() & F.get(elements, 1)[_MARKER]
        return F.when(is_valid, F.get(elements, 0).dropFields(_MARKER))

    return F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON)), unwrap)


def parse_object(payload: Column | str, fields_ddl: str) -> Column:
    """Parse a payload into a struct with schema `fields_ddl`, or null unless it is exactly one JSON object.

    `from_json` alone accepts any trailing content after an object. To reject it, a payload is parsed as the start
    of an array whose second element must be a marker, unless its first closing brace is its last character.
    The result is a generator expression yielding one struct per row, which prevents the optimizer from repeating
    the parse in every downstream filter.
    """
    text = as_column(payload)
    ends_at_first_closing_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    is_flat = text.startswith("{") & ends_at_first_closing_brace
    return F.explode(
        F.when(is_flat, _parse_directly(text, fields_ddl)).otherwise(
            _parse_wrapped(text, fields_ddl)
        )
    )


def may_contain_string(payload: Column | str, word: str) -> Column:
    """Prefilter JSON without parsing it: return false if the ASCII `word` cannot be one of its keys or values."""
    return as_column(payload).contains(f'"{word}"') | as_column(payload).contains(
        "\\u00"
    )


def is_object_of_strings(compact_json: Column) -> Column:
    """Check whether compact JSON (no whitespace) is an object whose values are all strings or null."""
    without_strings = F.replace(compact_json, F.lit('":"'), F.lit('"'))
    may_have_other_types = F.replace(without_strings, F.lit('":null')).contains('":')
    fast_path_match = (
        compact_json.startswith('{"')
        & compact_json.endswith("}")
        & ~may_have_other_types
    )
    return compact_json.isNotNull() & (
        fast_path_match | full_match(compact_json, _OBJECT_OF_STRINGS)
    )


def _split_members(after_brace: Column) -> Column:
    """Split a well-formed JSON object into raw top-level members, given the text after its opening brace."""

    def scan_chunk(state: Column, chunk: Column) -> Column:
        delimiter = F.right(chunk, F.lit(1))
        end = state["end"] + F.length(chunk)
        depth = state["depth"] + F.when(delimiter.isin("{", "["), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        offsets = F.when(
            (state["depth"] == 0) & (depth <= 0), F.array_append(state["cuts"], end)
        ).otherwise(state["cuts"])
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def extract_members(state: Column) -> Column:
        offsets = state["cuts"]
        end_offsets = F.slice(offsets, 2, F.size(offsets))
        return F.transform(
            end_offsets,
            lambda end, i: F.substring(
                after_brace, offsets[i] + 1, end - offsets[i] - 1
            ),
        )

    initial_state = F.struct(F.lit(0), F.lit(0), F.lit([0])).cast(
        "struct<depth: int, end: int, cuts: array<int>>"
    )
    return F.aggregate(
        F.regexp_extract_all(after_brace, F.lit(_UP_TO_DELIMITER), 0),
        initial_state,
        scan_chunk,
        extract_members,
    )


def with_number_member(json_object: Column | str, name: str, number: Column) -> Column:
    """Set the top-level member `name` of a well-formed JSON object to `number`, returning single-line JSON.

    The member is added or replaced directly in the text, so all other values are preserved verbatim.
    """
    text = as_column(json_object)
    member = F.concat(F.lit(f'"{name}":'), number.cast("string"))
    after_brace = F.replace(
        F.replace(F.substr(text, F.instr(text, "{") + 1), F.lit("\n")), F.lit("\r")
    )
    added = F.concat(
        F.lit("{"), member, F.when(text.contains('"'), ",").otherwise(""), after_brace
    )
    replaced = F.concat(
        F.lit("{"),
        F.regexp_replace(after_brace, rf'"{name}"\s*:\s*(?:"[^"]*"|[^,}}]+)', member),
    )

    name_pattern = "".join(
        rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name
    )
    other_members = F.filter(
        F.transform(F.array(after_brace), _split_members)[0],
        lambda other: ~other.rlike(rf'\A\s*"{name_pattern}"'),
    )
    rebuilt = F.concat(F.lit("{"), F.concat_ws(",", member, other_members), F.lit("}"))
    return (
        F.when(~may_contain_string(text, name), added)
        .when(text.rlike(rf'\A\s*\{{(?=[^{{\[\\]*+\z)(?s:.*)"{name}"\s*:'), replaced)
        .otherwise(rebuilt)
    )
