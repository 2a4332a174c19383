"""Split one physical CSV line into its fields with built-in Spark expressions.

Export files are parsed one physical line at a time: the line is stripped of surrounding white space and split on commas. A field
that starts with a double quote is quoted: inside it commas are data and a
doubled quote stands for one quote; text after the closing quote is appended
to the field; a quote that is never closed runs to the end of the line. A quote
in the middle of an unquoted field is an ordinary character. A blank line has no
fields. A quoted line break therefore splits a record in two.

The tokenizer is a single regular expression whose repetitions are possessive,
so it runs in linear time and without deep recursion even on fields of hundreds
of thousands of characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavefold.functions.text import PY_SPACE_CHARS

# A quoted field: opening quote, body (doubled quotes allowed), optional closing
# quote. Possessive quantifiers make the match deterministic.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"?'
# One field, anchored on the comma that precedes it (a comma is prepended to the
# line so that every field, even an empty first one, has one).
_FIELD = r",((?:" + _QUOTED + r")?[^,]*+)"
# Pieces of a quoted token: the body between the quotes and the tail after them.
_QUOTED_BODY = r'^"([^"]*+(?:""[^"]*+)*+)'
_QUOTED_TAIL = r'(?s)^"[^"]*+(?:""[^"]*+)*+"?(.*)$'

BYTE_ORDER_MARK = "﻿"


def strip_line(line: Column) -> Column:
    """Strip surrounding white space as Python's ``str.strip`` does (CR included)."""
    return F.btrim(line, F.lit(PY_SPACE_CHARS))


def drop_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(line, "^﻿", "")


def _unquote(token: Column) -> Column:
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, _QUOTED_TAIL, 1)
    return F.when(token.startswith('"'), F.concat(body, tail)).otherwise(token)


def csv_fields(line: Column, is_header: Column | None = None) -> Column:
    """``array<string>`` of the fields of one physical line (empty for a blank line).

    A header line keeps its surrounding blanks and only loses a carriage return.

    Values are never type-converted: ``'007'`` and ``'NA'`` stay as written.
    """
    stripped = strip_line(line)
    if is_header is not None:
        stripped = F.when(is_header, F.regexp_replace(line, "\r$", "")).otherwise(stripped)
    tokens = F.regexp_extract_all(F.concat(F.lit(","), stripped), F.lit(_FIELD), 1)
    # Most lines have no quote, and every comma of those separates two fields.
    return (
        F.when(stripped == "", F.array().cast("array<string>"))
        .when(~F.contains(stripped, F.lit('"')), F.split(stripped, ","))
        .otherwise(F.transform(tokens, _unquote))
    )


def csv_quote(value: Column) -> Column:
    """Quote a value for CSV output only when it holds a comma, quote, CR or LF."""
    needs = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(value)


def csv_line(values: Column) -> Column:
    """Join an ``array<string>`` into one CSV line with minimal quoting; NULL is empty."""
    return F.array_join(F.transform(values, lambda v: csv_quote(F.coalesce(v, F.lit("")))), ",")
