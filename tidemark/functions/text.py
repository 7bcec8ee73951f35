"""Column expressions for trimming, strict integer parsing and splitting text into lines, tokens or words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is U+0009-000D, U+001C-001F and Unicode category Z. Spark's `trim` only removes U+0020 by default.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters with special casing rules in Turkish, Azerbaijani or Lithuanian, mapped to their default lowercase forms.
_LOCALE_SENSITIVE = {"I": "i", "İ": "i\u0307", "Ì": "ì", "Í": "í", "Ĩ": "ĩ"}

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_LINE_PATTERN = r"[^\r\n]+"
_WORD_PATTERN = r"\w+"
# Matches everything between two delimiters, unless it consists only of other Unicode whitespace.
_TOKEN_PATTERN = r"(?<![^\s,])[\p{Z}\x1c-\x1f&&[^ ]]*+[^\s,]++"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def to_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as `data_type`, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def lower_case(text: Column | str) -> Column:
    """Convert text to lowercase using locale-independent Unicode rules.

    Spark's `lower` depends on the JVM locale. The locale check is constant-folded during planning,
    so the workaround adds no overhead in unaffected locales.
    """
    normalized = text
    for upper, lower in _LOCALE_SENSITIVE.items():
        normalized = F.replace(normalized, F.lit(upper), F.lit(lower))
    uses_default_casing = F.lower(F.lit("".join(_LOCALE_SENSITIVE))) == "".join(
        _LOCALE_SENSITIVE.values()
    )
    return F.when(uses_default_casing, F.lower(text)).otherwise(F.lower(normalized))


def extract_lines(text: Column | str) -> Column:
    """Split text on CRLF, LF or CR and return the non-blank lines, untrimmed."""
    return F.filter(
        F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0),
        lambda line: ~is_blank(line),
    )


def extract_tokens(text: Column | str) -> Column:
    """Split text on commas and ASCII whitespace and return the non-blank tokens, untrimmed."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def extract_words(text: Column | str) -> Column:
    """Lowercase the text and extract sequences of ASCII letters, digits and underscores."""
    return F.regexp_extract_all(lower_case(text), F.lit(_WORD_PATTERN), 0)


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Supplementary characters, such as most emoji, count as two."""
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))
