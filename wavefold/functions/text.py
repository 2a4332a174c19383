"""Column expressions for survey text: trimming, blank handling, cell cleaning and keys.

Every function here returns a ``Column`` built from Spark's own functions, so the
work runs inside the JVM and whole-stage code generation; no Python UDF is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written out so the same class works in Java
# regular expressions (Spark) and RE2 (DuckDB, used by the SQL cross-checks).
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Characters Python's str.isspace() accepts: White_Space plus the four
# information separators U+001C..U+001F. The loader's cell cleaning uses this.
PY_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same White_Space characters as a plain string, for ``btrim``.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The characters of PY_SPACE_CLASS, likewise.
PY_SPACE_CHARS = WHITE_SPACE_CHARS + "\x1c\x1d\x1e\x1f"


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too).

    ``F.trim`` only strips the ASCII space, which would leave codes such as
    ``'\\u00a02'`` unequal to ``'2'``. ``btrim`` with an explicit character set
    does the same work as a regular expression at a fraction of the cost.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Cast to text, trim, and turn the empty string into NULL."""
    return F.nullif(unicode_trim(_col(c).cast("string")), F.lit(""))


def trimmed_code(c: Column | str) -> Column:
    """:func:`blank_to_null` for text that is mostly short codes.

    A text whose first and last characters are visible ASCII has nothing to trim, which
    takes far less time to see than searching its ends for every white-space character.
    """
    text = _col(c)
    last = F.right(text, F.lit(1))
    visible = (text >= "!") & (text < "\x7f") & ((F.octet_length(text) == 1) | ((last >= "!") & (last < "\x7f")))
    return F.when(visible, text).otherwise(blank_to_null(text))


# What cleaning changes: commas, white space other than the plain space, and plain spaces that are doubled or at an end.
_UNCLEAN = f"[,{PY_SPACE_CLASS}&&[^ ]]|  |^ | $"


def needs_cleaning(c: Column | str) -> Column:
    """Whether :func:`clean_cell` would change a text. One search tells, and most cells pass it."""
    return (_col(c) != "") & _col(c).rlike(_UNCLEAN)


def any_needs_cleaning(cells: Column | str) -> Column:
    """False only if :func:`clean_cell` would change no text of an array. One search over all of them tells."""
    return F.array_join(cells, "|").rlike(_UNCLEAN + r"|\| | \|")


def clean_cell(c: Column | str) -> Column:
    """Clean one free-text cell the way the wave loader does.

    In order: CR and LF become spaces, every comma is deleted, each run of white
    space collapses to one space, and the ends are trimmed. Quotes and case stay.
    Cleaning twice gives the same text as cleaning once.
    """
    ws = PY_SPACE_CLASS
    no_breaks = F.regexp_replace(_col(c), r"[\r\n]", " ")
    no_commas = F.replace(no_breaks, F.lit(","), F.lit(""))
    collapsed = F.regexp_replace(no_commas, f"{ws}+", " ")
    return F.when(needs_cleaning(c), F.regexp_replace(collapsed, f"^{ws}+|{ws}+$", "")).otherwise(_col(c))


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined end to end; NULL when any part is NULL.

    Strings name columns; pass separators as ``F.lit("-")``. ``F.concat``
    propagates NULL, unlike ``concat_ws``, which would invent a key from the
    remaining parts.
    """
    return F.md5(F.concat(*[_col(p) for p in parts]))


# SQL-text forms of the same expressions. A wide projection (hundreds of answer
# columns) is built as expression text and handed to ``selectExpr`` in one
# call, instead of assembling thousands of Column objects one by one.

_WS_LITERAL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE_CHARS) + "'"


def quote_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def unicode_trim_sql(expr: str) -> str:
    """SQL text of :func:`unicode_trim` applied to ``expr``."""
    return f"btrim({expr}, {_WS_LITERAL})"


def blank_to_null_sql(expr: str) -> str:
    """SQL text of :func:`blank_to_null` applied to ``expr``."""
    return f"nullif({unicode_trim_sql(f'CAST({expr} AS STRING)')}, '')"
