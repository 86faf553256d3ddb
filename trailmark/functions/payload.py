"""Message payloads: classification, decoding into events, encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from trailmark.schema import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    EVENT_TEXT_SCHEMA,
    FLOAT_FIELDS,
    STRICT_JSON_OPTIONS,
)

# A JSON number: optional sign, digits, optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes as text, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_whole(text: Column, kind: DataType) -> Column:
    """The text's JSON value as ``kind``; null unless the text is one JSON value
    and nothing else.

    ``from_json`` ignores what follows a value.  Here the value stands inside an
    object of two fields, whose last one only parses when nothing came in between.
    """
    end = F.xxhash64(text)
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"end":'), end.cast("string"), F.lit("}"))
    frame = StructType().add("value", kind).add("end", LongType())
    parsed = F.from_json(framed, frame, STRICT_JSON_OPTIONS)
    two_fields = F.size(F.json_object_keys(framed)) == 2
    # Inside an array both fields come from one parse; apart, each would get its own.
    whole = F.filter(F.array(parsed), lambda frame: (frame.getField("end") == end) & two_fields)
    return F.get(whole, 0).getField("value")


# Among text values that are joined by NUL: one that may have lost digits because it was
# a number with a fraction or an exponent or a negative zero, or that may hold one.
REWRITTEN_VALUE = r"(?:^|\x00)(?:-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?(?=\x00|\z)|0(?=\x00|\z)|[\[{])"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: Column) -> Column:
    """The JSON text with every number as a marked string that keeps it as written."""
    return F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.lit('$1"\\\\u0001#$2"'))


def unmarked(value: Column) -> Column:
    """A value read from ``numbers_as_text``, with the numbers back in place: the value
    itself, or quoted ones in its JSON text."""
    return F.regexp_replace(value, F.lit(r'^\x01#|"\\u0001#([^"]*)"'), F.lit("$1"))


def parse_fields(text: Column, schema: StructType) -> Column:
    """The text's JSON object as a struct; null unless the text is one JSON value.

    A number under a text field keeps its digits as they are written.  Spark would
    read and write it again, so texts with such numbers are parsed once more.
    """
    plain = parse_whole(text, schema)
    strings = StructType([f for f in schema.fields if f.dataType == StringType()])
    if not strings.fields:
        return plain
    written = parse_whole(numbers_as_text(text), strings)

    def exact(read: Column) -> Column:
        again = F.transform(F.array(written), lambda w: F.struct(*[field(read, w, f).alias(f.name) for f in schema]))
        values = F.concat_ws("\0", *[read[f.name] for f in strings])
        return F.when(values.rlike(REWRITTEN_VALUE), F.get(again, 0)).otherwise(read)

    def field(read: Column, as_written: Column, f: StructField) -> Column:
        return unmarked(as_written[f.name]) if f in strings.fields else read[f.name]

    # Inside arrays each text is read once, and once more only where it must be.
    return F.get(F.transform(F.filter(F.array(plain), lambda read: read.isNotNull()), exact), 0)


def array_objects(text: Column) -> Column:
    """The texts of the elements of a JSON array that are objects; null unless the
    text is one array."""
    # Strings get a mark of their own, since one can hold what looks like an object.
    strings = F.regexp_replace(text, F.lit(rf'"({_STRING[1:-1]})"'), F.lit('"\\\\u0002$1"'))
    array = ArrayType(StringType())
    objects = F.filter(parse_whole(numbers_as_text(strings), array), lambda e: e.startswith("{"))
    plain = F.transform(objects, lambda e: F.regexp_replace(e, F.lit(r'(?<!\\)"\\u0002'), F.lit('"')))
    # With marks, a number that is none, such as 007, would pass.
    return F.when(parse_whole(text, array).isNotNull(), F.transform(plain, unmarked))


def payload_kind(value: Column | str = "value") -> Column:
    """How far a payload parses: null, not_utf8, not_json, not_object or object.

    Objects with repeated keys are objects; surrounding white space is allowed.
    """
    v = _col(value)
    text = v.cast("string")
    keys = F.json_object_keys(text)
    variant = F.try_parse_json(text)
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    whole = parse_whole(text, StringType()).isNotNull() | (F.trim(text, F.lit(" \t\r\n")) == "null")
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(keys.isNotNull() & (variant.isNotNull() | repeated) & whole, F.lit("object"))
        .when(variant.isNotNull() & whole, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def decode_payload(value: Column | str = "value", coerce_numbers: bool = False) -> Column:
    """Parse a payload into an event struct.

    Names match exactly, unknown keys are ignored, the last of a repeated key
    wins and a number given for a text field becomes its text as written.  Coordinates
    take JSON numbers; with ``coerce_numbers`` they also take strings whose
    whole text is a decimal number.  A payload that is null, not UTF-8, not JSON
    or not one object gives a struct whose fields are all null.
    """
    text = _col(value).cast("string")
    if not coerce_numbers:
        parsed = parse_fields(text, EVENT_SCHEMA)
    else:

        def with_numbers(loose: Column) -> Column:
            fields = []
            for name in EVENT_FIELDS:
                f = loose.getField(name)
                if name in FLOAT_FIELDS:
                    f = F.when(f.rlike(DECIMAL_NUMBER), f.try_cast("float"))
                fields.append(f.alias(name))
            return F.when(loose.isNotNull(), F.struct(*fields))

        # Inside an array all fields come from one parse; apart, each would get its own.
        parsed = F.get(F.transform(F.array(parse_fields(text, EVENT_TEXT_SCHEMA)), with_numbers), 0)
    return F.when(F.is_valid_utf8(text), parsed)


def encode_payload(quote_all: bool = False) -> Column:
    """Event fields as a UTF-8 JSON payload.

    By default null fields are left out and coordinates are JSON numbers.  With
    ``quote_all`` every field is present and every value is a string, "" for
    null, which is the form load-test payloads take.
    """
    if quote_all:
        fields = [F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in EVENT_FIELDS]
    else:
        fields = [F.col(n) for n in EVENT_FIELDS]
    return F.to_json(F.struct(*fields)).cast("binary")
