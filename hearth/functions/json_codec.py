"""Decoding of JSON payloads into typed records, and JSON encoding of records.

Device messages are written by many firmwares and are loose about types: numbers
arrive as text ("97"), integers as fractions (97.9), and fields go missing. The
decoder accepts what a tolerant object mapper accepts and flags the rest:

* a text counts only if it is exactly one strict JSON object; white space around it is allowed;
* a missing, null or blank number decodes to 0;
* numeric text is read as a number; a JSON number's fraction is cut for an integer,
  but the text "97.9" is no integer;
* other text, booleans or nested values for a number, integer overflow, nested
  records that are not objects, nested values for text, and unreadable dates are errors;
* a JSON number or boolean for a text field is kept as its text;
* unknown fields and wrong letter case are ignored, and of a repeated name the last value counts.

Each document is parsed once, into a variant that keeps the type of every value. All
of it stays inside Catalyst expressions; there is no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Second element of the array in which a document is parsed: only there if the document ends where its text does.
_END = "\x03"


def one_object(text: Column) -> Column:
    """Variant array whose first element is the text's JSON object; null for other or malformed text.

    The parser stops behind the first complete value, so the text is put into an array with an end mark.
    """
    document = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(document.startswith("{"), F.try_parse_json(F.concat(F.lit("["), document, F.lit(',"\\u0003"]'))))


def holds_one_object(parsed: Column) -> Column:
    """True when a ``one_object`` result came from exactly one JSON object."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def with_parsed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add parsed columns, each parse evaluated exactly once per row.

    The parses run inside a one-row generator. Catalyst pushes filters through
    projections by inlining their expressions, which would repeat a parse once per
    reference in the filter; a predicate on a generator's output stays above it.
    """
    parsed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(parsed)))


def _pattern(text: str) -> str:
    """A number or date in a text value may stand between blanks: any character up to the space."""
    return f"^[\\\\x00-\\\\x20]*({text})[\\\\x00-\\\\x20]*$"


_BLANK = _pattern("")
_WHOLE = _pattern("[+-]?[0-9]+")
_NUMBER = _pattern("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?(INF|Infinity)")
_ISO_DATE = _pattern("[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")

# Epoch milliseconds of the first moment of year 1 and of year 10000.
FIRST_MILLIS, END_MILLIS = -62_135_596_800_000, 253_402_300_800_000


def _value_sql(raw: str, path: str, dtype: T.DataType) -> str:
    """SQL of a typed field; null where it is missing, blank or unreadable.

    ``raw`` is the field's value as text; ``path`` the SQL of the field as a variant, asked
    for its JSON type only where the text leaves that open.
    """
    json_type = f"schema_of_variant({path})"
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN left({raw}, 1) NOT IN ('{{', '[') OR {json_type} NOT RLIKE '^(OBJECT|ARRAY)<' THEN {raw} END"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = dtype.typeName()
        return (f"CASE WHEN {raw} RLIKE '{_WHOLE}' THEN try_cast({raw} AS {name}) "
                f"WHEN {json_type} NOT IN ('STRING', 'BOOLEAN') THEN try_cast(try_cast({raw} AS DOUBLE) AS {name}) END")
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {raw} RLIKE '{_NUMBER}' THEN try_cast({raw} AS DOUBLE) END"
    if isinstance(dtype, T.TimestampType):
        return (f"CASE WHEN {raw} RLIKE '{_WHOLE}' THEN CASE WHEN try_cast({raw} AS BIGINT) BETWEEN {FIRST_MILLIS} AND {END_MILLIS - 1} "
                f"THEN timestamp_millis(try_cast({raw} AS BIGINT)) END "
                f"WHEN {raw} RLIKE '{_ISO_DATE}' THEN try_to_timestamp({raw}) END")
    raise TypeError(f"unsupported leaf type {dtype}")


def _field_sql(raw: str, value: str, dtype: T.DataType) -> tuple[str, str]:
    """SQL of a field as the record holds it, from its text and its typed value, and of its error flag."""
    if isinstance(dtype, T.StringType):
        return value, f"({raw} IS NOT NULL AND {value} IS NULL)"
    unread = f"({value} IS NULL AND {raw} IS NOT NULL AND {raw} NOT RLIKE '{_BLANK}')"
    if isinstance(dtype, T.TimestampType):  # whole numbers beyond the calendar are no errors
        in_calendar = f"CASE WHEN unix_millis({value}) >= {FIRST_MILLIS} THEN {value} END"
        return in_calendar, f"({unread} AND {raw} NOT RLIKE '{_WHOLE}')"
    return f"coalesce({value}, CAST(0 AS {dtype.typeName()}))", unread


def _as_text(typed: T.StructType) -> str:
    """The record's type with every value as text and nested records as variants."""
    kinds = [(f.name, "VARIANT" if isinstance(f.dataType, T.StructType) else "STRING") for f in typed.fields]
    return f"STRUCT<{', '.join(f'{name}: {kind}' for name, kind in kinds)}>"


def decode_json(df: DataFrame, text_col: str, typed: T.StructType, out: str) -> DataFrame:
    """Add ``out`` (the typed record), ``out + '_error'`` and ``out + '_object'``.

    ``_error`` is true when the text is not a valid record, and then ``out`` is null;
    ``_object`` is true when it is at least exactly one JSON object. Each document is parsed
    once and its texts are taken from the parsed form once, each step inside a one-row generator.
    """
    parsed, raw, read = f"__{out}_parsed", f"__{out}_raw", f"__{out}_read"
    records = {"": typed} | {f.name: f.dataType for f in typed.fields if isinstance(f.dataType, T.StructType)}
    texts, values, built, errors = {}, [], {}, [f"NOT {out}_object"]
    for name, record in records.items():
        own, path = f"{raw}_{name}", f"$[0].{name}".rstrip(".")
        texts[own] = F.expr(f"CASE WHEN {out}_object THEN try_variant_get({parsed}, '{path}', '{_as_text(record)}') END")
        fields, wrong = {}, []
        for f in record.fields:
            if f.name in built or name == "" and f.name in records:
                continue
            text, value = f"{own}.{f.name}", f"{name}_{f.name}"
            values.append(f"'{value}', {_value_sql(text, f"try_variant_get({parsed}, '{path}.{f.name}', 'variant')", f.dataType)}")
            fields[f.name], error = _field_sql(text, f"{read}.{value}", f.dataType)
            wrong.append(error)
        built[name], held = fields, f"{raw}_.{name} IS NOT NULL AND NOT is_variant_null({raw}_.{name})"
        errors.append(" OR ".join(wrong) if name == "" else f"({held} AND ({own} IS NULL OR {' OR '.join(wrong)}))")
    struct = lambda fields: f"named_struct({', '.join(f"'{k}', {v}" for k, v in fields.items())})"
    whole = {f.name: built[""].get(f.name) or f"CASE WHEN {raw}_{f.name} IS NOT NULL THEN {struct(built[f.name])} END" for f in typed.fields}
    staged = with_parsed(df, {parsed: one_object(F.col(text_col))}).withColumn(f"{out}_object", holds_one_object(F.col(parsed)))
    staged = with_parsed(staged, texts).withColumn(read, F.expr(f"named_struct({', '.join(values)})"))
    return (
        staged.withColumn(f"{out}_error", F.expr(" OR ".join(errors)))
        .withColumn(out, F.expr(f"CASE WHEN NOT `{out}_error` THEN {struct(whole)} END"))
        .drop(parsed, read, *texts)
    )


def encode_json(record: Column) -> Column:
    """JSON text of a record, writing null fields as null instead of leaving them out."""
    return F.to_json(record, {"ignoreNullFields": "false", "timestampFormat": ISO_MILLIS_UTC})


# Date format of encoded timestamps: milliseconds and an explicit +00:00 offset.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
