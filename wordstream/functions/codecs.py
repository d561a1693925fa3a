"""Payload decoding and JSON encoding.

Payloads are decoded with ``from_json`` and an explicit schema, never by
inference.  A payload counts as a JSON object only when the whole text is one
object: Spark's parser alone ignores text after the first value, so the text is
parsed wrapped in ``[`` ``]`` (trailing garbage then fails the parse) and must
hold exactly one element that closes with ``}``.  A text that itself closes the
``[`` and goes on is found by parsing it as a member of an object.  Single-quoted strings are
accepted, as Spark's JSON reader accepts them by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the payload member that carries the text to count.
SUMMARY_FIELD = "resumo"
# Member order of a registry record on the wire.
RECORD_FIELDS = ("id", "nome", "email", "resumo")
# Timestamp format of window bounds in result messages (UTC, milliseconds).
RESULT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def payload_text(value: Column) -> Column:
    """Broker bytes as UTF-8 text; NULL stays NULL and empty stays empty."""
    return value.cast("string")


def _is_whole(text: Column, parsed: Column, ddl: str) -> Column:
    """Whether ``parsed``, the text inside ``[`` ``]``, holds all of the text."""
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v struct<{ddl}>")["v"]
    closes = text.rlike(r"\}[ \t\r\n]*\]")
    return ((F.size(parsed) == 1) & F.get(parsed, 0).isNotNull() & text.rlike(r"\}[ \t\r\n]*\z")
            & (~closes | member.isNotNull()))


def json_object(text: Column, ddl: str) -> Column:
    """Parse ``text`` as one JSON object with the given struct DDL.

    Returns the struct, or NULL when the text is NULL, empty, malformed, has
    anything but white space after the object, or is not an object.  Members
    that do not fit their declared type come back NULL without losing the
    others; a STRING member that holds a number, array or object comes back as
    its compact JSON text.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{ddl}>>")
    return F.when(_is_whole(text, wrapped, ddl), F.get(wrapped, 0))


def with_json_object(df, text: Column, ddl: str, name: str):
    """Add struct column ``name``: ``text`` parsed as in :func:`json_object`.

    The parse runs once per row in its own projection; the checks that use
    its result then read the parsed array instead of parsing again.
    """
    tmp_text, tmp_arr = f"__{name}_text", f"__{name}_arr"
    staged = df.withColumn(tmp_text, text).withColumn(
        tmp_arr, F.from_json(F.concat(F.lit("["), F.col(tmp_text), F.lit("]")), f"array<struct<{ddl}>>"))
    arr, txt = F.col(tmp_arr), F.col(tmp_text)
    return staged.withColumn(name, F.when(_is_whole(txt, arr, ddl), F.get(arr, 0))).drop(tmp_text, tmp_arr)


def summary_text(value: Column, field: str = SUMMARY_FIELD) -> Column:
    """The text member ``field`` of a binary JSON payload, or NULL."""
    return json_object(payload_text(value), f"`{field}`: string")[field]


def _type_name(schema: Column) -> Column:
    """JSON's name for the type that ``schema_of_variant`` gives a value."""
    return (F.when(schema.isin("STRING", "BOOLEAN"), F.lower(schema)).when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object")).when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def member_types(text: Column) -> Column:
    """The members at the top level of a JSON object, as an array of ``(member, type)``.

    A pair comes once, even where the object repeats it.  Types are ``string``,
    ``number``, ``boolean``, ``null``, ``object`` and ``array``.  ``text`` must be
    an object; see :func:`json_object`.
    """
    typed = F.transform(F.map_entries(F.from_json(text, "map<string,variant>")), lambda e: F.struct(
        e["key"].alias("member"), _type_name(F.schema_of_variant(e["value"])).alias("type")))
    # Variants refuse an object with a repeated name below the top level.  Such a payload is read as
    # texts; a value is a string if the payload, written compactly, holds it in quotes after its name.
    compact = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"]
    quoted = lambda e: F.to_json(F.create_map(e["key"], e["value"])).substr(F.lit(2), F.length(
        F.to_json(F.create_map(e["key"], e["value"]))) - 2)
    first = lambda e: F.substring(e["value"], 1, 1)
    told = F.transform(F.map_entries(F.from_json(text, "map<string,string>")), lambda e: F.struct(
        e["key"].alias("member"),
        F.when(e["value"].isNull(), "null").when(F.contains(compact, quoted(e)), "string")
        .when(first(e) == "{", "object").when(first(e) == "[", "array")
        .when(e["value"].isin("true", "false"), "boolean").otherwise("number").alias("type")))
    return F.array_distinct(F.coalesce(typed, told))


def record_struct(text: Column) -> Column:
    """A registry record parsed from JSON text: id BIGINT plus three strings."""
    return json_object(text, "id: bigint, nome: string, email: string, resumo: string")


def encode_record(id_col: Column, nome: Column, email: Column, resumo: Column) -> Column:
    """Compact JSON of a record in wire member order; NULL members are omitted."""
    return F.to_json(F.struct(id_col.alias("id"), nome.alias("nome"),
                              email.alias("email"), resumo.alias("resumo")))


def encode_window_result(start: Column, end: Column, item: Column, n: Column) -> Column:
    """JSON message of one windowed count: window bounds, value and count."""
    return F.to_json(
        F.struct(F.struct(start.alias("start"), end.alias("end")).alias("window"),
                 item.alias("value"), n.alias("count")),
        {"timestampFormat": RESULT_TIME_FORMAT, "timeZone": "UTC"})


WINDOW_RESULT_DDL = "window struct<start: string, end: string>, value string, count bigint"


def decode_window_result(text: Column) -> Column:
    """Inverse of :func:`encode_window_result`, bounds back as timestamps."""
    parsed = F.from_json(text, WINDOW_RESULT_DDL)
    return F.struct(
        F.to_timestamp(parsed["window"]["start"], RESULT_TIME_FORMAT).alias("start"),
        F.to_timestamp(parsed["window"]["end"], RESULT_TIME_FORMAT).alias("end"),
        parsed["value"].alias("value"), parsed["count"].alias("count"))


def form_field(body: Column, name: str) -> Column:
    """First value of ``name`` in a URL-encoded form body.

    ``+`` decodes to a space and ``%XX`` sequences as UTF-8; a value with a bad
    escape is NULL, and so is a missing name.  Later pairs of the same name are
    ignored.
    """
    first = F.get(F.regexp_extract_all(body, F.lit(f"(?:^|&){name}=([^&]*)"), F.lit(1)), 0)
    return F.try_url_decode(first)
