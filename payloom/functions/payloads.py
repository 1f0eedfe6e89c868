"""Strict parsing of flat JSON objects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# Spark's parser fails near PARSER_DEPTH. This module also rejects nesting beyond DEEPEST_NESTING.
PARSER_DEPTH, DEEPEST_NESTING = 990, 10_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE_END = rf"(?={_WHITESPACE}[,\]}}])"
_SCALAR_VALUE = rf"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_SCALAR_VALUE}"
_INNERMOST_CONTAINER = (
    rf"(?:\[(?:{_SCALAR_VALUE}(?:,{_SCALAR_VALUE})*+|{_WHITESPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}})"
    + _VALUE_END
)

# Fast path: a short, flat object whose numbers round-trip through Spark needs no preprocessing.
_SIMPLE_NUMBER = r"(?:0|-?[1-9][0-9]{0,5}+)(?:\.[0-9])?+"
_SIMPLE_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_SIMPLE_NUMBER}|true|false|null)"
_SIMPLE_OBJECT = rf"\A{_WHITESPACE}\{{{_SIMPLE_MEMBER}(?:{_WHITESPACE},{_SIMPLE_MEMBER})*+{_WHITESPACE}\}}{_WHITESPACE}\z"
_MAX_SIMPLE_OBJECT_BYTES = 10_000


def parse_json_object(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named fields into an array of ``text`` and ``number`` structs.

    Returns null unless the payload is exactly one JSON object. ``text`` holds the content of a
    string, or the JSON of any other value with its numbers as originally written. ``number`` is
    set for JSON numbers and plain decimal strings. Both are null for missing fields and JSON null.

    A payload nested too deeply for Spark is parsed again with every nested array and object
    replaced by the placeholder ``[...]``, which then becomes the ``text`` of the affected fields.
    """
    depth_bound = regexp_count(payload, lit(r"[\[{]"))
    flattened_fields = aggregate(
        sequence(lit(1), least(depth_bound, lit(DEEPEST_NESTING))),
        struct(payload.alias("text"), lit(True).alias("changed")),
        lambda acc, _: when(acc["changed"], _flatten_one_level(acc["text"])).otherwise(
            acc
        ),
        lambda acc: _fields(acc["text"], names),
    )
    fallback = coalesce(
        _fields(payload, names), when(depth_bound > PARSER_DEPTH, flattened_fields)
    )
    is_simple = (octet_length(payload) <= _MAX_SIMPLE_OBJECT_BYTES) & payload.rlike(
        _SIMPLE_OBJECT
    )
    return when(is_simple, _parse_simple_fields(payload, names)).otherwise(fallback)


def _parse_simple_fields(payload: Column, names: Sequence[str]) -> Column:
    def build_field(text: Column) -> Column:
        number = when(text.rlike(_PLAIN_NUMBER), text.cast("double"))
        return struct(text.alias("text"), number.alias("number"))

    parsed = from_json(payload, ", ".join(f"`{name}` string" for name in names))
    return _bind_once(
        parsed, lambda record: array(*(build_field(record[name]) for name in names))
    )


def _flatten_one_level(text: Column) -> Column:
    flattened = regexp_replace(
        text, _build_unquoted_pattern(_INNERMOST_CONTAINER), '$1"[...]"'
    )
    return _bind_once(
        flattened, lambda new: struct(new.alias("text"), (new != text).alias("changed"))
    )


def _build_unquoted_pattern(pattern: str) -> str:
    """Build a regex matching up to and including the next ``pattern`` outside a JSON string."""
    return rf'\G((?:{_STRING}|(?!{pattern})[^"])*+)({pattern})'


def _fields(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named fields with ``from_json``, using a sentinel that no payload can contain.

    ``from_json`` ignores anything after the first value, so the payload is wrapped in an array
    with the sentinel as its second element. The array parses without error into just those two
    elements only if the payload is exactly one object. ``from_json`` would also round-trip numbers
    through doubles, so each number is first quoted as a string between two sentinels.
    """

    def parse(sentinel: Column) -> Column:
        quoted_payload = regexp_replace(
            payload,
            _build_unquoted_pattern(_NUMBER + _VALUE_END),
            concat(lit('$1"'), sentinel, lit("$2"), sentinel, lit('"')),
        )
        wrapped_payload = concat(
            lit('{"items":['),
            quoted_payload,
            lit(f',{{"{names[0]}":"'),
            sentinel,
            lit('"}]}'),
        )
        item_schema = ", ".join(f"`{name}`: string" for name in names)
        envelope = from_json(
            wrapped_payload,
            f"items array<struct<{item_schema}>>, damaged string",
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
        )

        def extract_fields_if_valid(parsed: Column) -> Column:
            items = parsed["items"]
            has_sentinel = (size(items) == 2) & (get(items, 1)[names[0]] == sentinel)
            raw_values = array(*(get(items, 0)[name] for name in names))
            values = transform(raw_values, lambda text: _decode_field(text, sentinel))
            is_object = isnull(parsed["damaged"]) & isnotnull(get(items, 0))
            return when(is_object & has_sentinel, values)

        return _bind_once(envelope, extract_fields_if_valid)

    return _bind_once(
        concat(lit("<"), xxhash64(payload).cast("string"), lit(">")), parse
    )


def _decode_field(text: Column, sentinel: Column) -> Column:
    quote = lit('"')
    unwrapped = replace(
        replace(replace(text, concat(quote, sentinel)), concat(sentinel, quote)),
        sentinel,
    )
    decoded = when(text.contains(sentinel), unwrapped).otherwise(text)
    number = when(
        text.startswith(sentinel) | text.rlike(_PLAIN_NUMBER), decoded.cast("double")
    )
    return struct(decoded.alias("text"), number.alias("number"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound as a lambda variable so that it is evaluated only once."""
    return transform(array(value), func)[0]
