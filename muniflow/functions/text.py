"""Text expressions: whitespace rules, numbers written with a decimal comma,
house numbers, group keys and XML text decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a "strip": NUL, tab, line feed, vertical tab, form feed,
# carriage return and space.  A no-break space is not among them.
ASCII_WS = r"[\x00\t\n\x0B\f\r ]"


def strip_ascii(c: Column) -> Column:
    """Remove outer ASCII whitespace; null stays null."""
    return F.regexp_replace(c, rf"^{ASCII_WS}+|{ASCII_WS}+$", "")


def trim_spaces(c: Column) -> Column:
    """Remove outer spaces only (tabs and other blanks stay), as SQL TRIM does."""
    return F.trim(c)


def clean_text(c: Column, default: str) -> Column:
    """Null or empty text becomes ``default``; the result is then stripped."""
    return strip_ascii(F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c))


def parse_decimal_comma(c: Column) -> Column:
    """Read a number written with a decimal comma; null when it is not a number.

    One anchored regular expression both validates and trims the text.
    """
    number = F.regexp_extract(c, r"^\s*([+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+))\s*$", 1)
    return F.when(number != "", F.translate(number, ",", ".").try_cast("double"))


INT_PATTERN = r"^\s*[+-]?\d+\s*$"


def is_strict_int(c: Column) -> Column:
    """True when the text is an optional sign and digits, blanks around, in 32-bit range."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return c.rlike(INT_PATTERN) & trimmed.try_cast("int").isNotNull()


def strict_int(c: Column) -> Column:
    """Integer value of text accepted by :func:`is_strict_int`, else null."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(INT_PATTERN), trimmed.try_cast("int"))


def leading_int(c: Column) -> Column:
    """Leading decimal digits after optional whitespace and sign, else 0."""
    m = F.regexp_extract(c, r"^\s*([+-]?\d+)", 1)
    return F.coalesce(F.when(m != "", m.try_cast("long")), F.lit(0).cast("long"))


def group_key(name: Column) -> Column:
    """Directory key of a responsible name.

    Lower case first; then space, comma and slash become ``_``; then the German
    umlauts and sharp s are spelled out; then runs of ``_`` collapse to one.
    Other characters and leading or trailing ``_`` stay.
    """
    k = F.translate(F.lower(name), " ,/", "___")
    # German letters that keys spell out.
    for letter, spelled in {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}.items():
        k = F.replace(k, F.lit(letter), F.lit(spelled))
    return F.regexp_replace(k, "_{2,}", "_")


def key_with_context(key: Column, context: Column) -> Column:
    """``key;context`` when a context exists (also when empty), else the key."""
    return F.when(context.isNotNull(), F.concat(key, F.lit(";"), context)).otherwise(key)


def _code_point(ref: Column) -> Column:
    """Text of a numeric character reference body such as ``233`` or ``xE9``."""
    code = F.when(ref.startswith("x"), F.conv(F.substring(ref, 2, 16), 16, 10)).otherwise(ref)
    return F.decode(F.unhex(F.lpad(F.hex(code.cast("long")), 8, "0")), "UTF-32")


def xml_unescape(c: Column) -> Column:
    """Decode the predefined XML entities and numeric character references, each once."""
    return F.when(c.contains("&"), F.array_join(F.transform(F.split(c, "&amp;"), _unescape_part), "&")).otherwise(c)


def plain_xml(document: Column) -> Column:
    """``document`` without comments and with its CDATA sections written as escaped text."""
    def section(part: Column, i: Column) -> Column:
        inner = F.replace(F.replace(F.replace(
            F.substring_index(part, "]]>", 1), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        return F.when(i == 0, part).otherwise(F.concat(inner, F.substr(part, F.instr(part, "]]>") + 3)))

    without = F.when(document.contains("<![CDATA["), F.array_join(
        F.transform(F.split(document, r"<!\[CDATA\["), section), "")).otherwise(document)
    return F.when(document.contains("<!--"), F.regexp_replace(without, r"(?s)<!--.*?-->", "")).otherwise(without)


def _unescape_part(c: Column) -> Column:
    """Decode everything but ``&amp;``."""
    out = c
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    numeric = F.aggregate(
        F.regexp_extract_all(out, F.lit(r"&#(x[0-9a-fA-F]+|[0-9]+);"), 1),
        out,
        lambda acc, ref: F.replace(acc, F.concat(F.lit("&#"), ref, F.lit(";")), _code_point(ref)),
    )
    return F.when(out.contains("&#"), numeric).otherwise(out)


def decode_latin1(c: Column) -> Column:
    """Decode ISO-8859-1 bytes to text."""
    return F.decode(c, "ISO-8859-1")
