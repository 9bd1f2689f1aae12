"""String expressions with JavaScript semantics.

Browsers and the site's handlers measure text in UTF-16 code units and trim
the ECMAScript white-space set; Spark counts code points and trims only
spaces. These helpers close that gap with built-in expressions only, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript WhiteSpace and LineTerminator code points, the set that
# String.prototype.trim and the regular expression class \s remove:
# tab, line feed, vertical tab, form feed, carriage return, space,
# no-break space, ogham space mark, U+2000 to U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space and the byte-order mark.
JS_WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)

_TRIM_PATTERN = f"^{JS_WHITESPACE_CLASS}+|{JS_WHITESPACE_CLASS}+\\z"
# HTTP delivers header values without leading and trailing spaces and tabs.
_HEADER_TRIM_PATTERN = "^[ \\t]+|[ \\t]+\\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """String.prototype.trim: remove JavaScript white space at both ends."""
    return F.regexp_replace(col_(c), _TRIM_PATTERN, "")


def header_trim(c) -> Column:
    """Trim spaces and tabs at both ends, as HTTP does for header values."""
    return F.regexp_replace(col_(c), _HEADER_TRIM_PATTERN, "")


def js_split_words(c) -> Column:
    """Split trimmed text on runs of JavaScript white space."""
    return F.split(col_(c), f"{JS_WHITESPACE_CLASS}+")


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length`` reports it."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("long")


def utf16_left(c, n: int) -> Column:
    """First ``n`` UTF-16 units of a string.

    A cut that would split a surrogate pair drops that whole character
    instead of leaving half of it.
    """
    c = col_(c)
    encoded = F.encode(c, "UTF-16BE")
    last_hi = F.substring(encoded, 2 * n - 1, 1)
    splits_pair = F.hex(last_hi).between("D8", "DB")
    cut = F.decode(F.substring(encoded, 1, 2 * n), "UTF-16BE")
    cut_short = F.decode(F.substring(encoded, 1, 2 * n - 2), "UTF-16BE")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.octet_length(c) <= n, c)
            .when(F.length(c) <= n // 2, c)
            .when(utf16_length(c) <= n, c)
            .when(splits_pair, cut_short)
            .otherwise(cut))


def utf16_is_cut(c, n: int) -> Column:
    """True when the text is longer than ``n`` UTF-16 units."""
    c = col_(c)
    return F.when(F.octet_length(c) <= n, F.lit(False)).otherwise(utf16_length(c) > n)
