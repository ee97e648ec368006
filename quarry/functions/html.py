"""Anchor extraction from HTML directory listings, as Spark expressions.

One pattern walks a document as an HTML tokenizer does.  It consumes, in order, a
comment, a whole script or style element, or any start tag with its attributes.  So an
``<a`` inside a comment, a script or another tag's attribute is never taken for an
anchor.  Its quantifiers are possessive: they need no stack, however long a tag is.

Everything runs inside the JVM: no Python per row.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value in double quotes, in single quotes, or up to white space or ">".
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
# An unterminated comment or script runs to the end of the document.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)\b[^>]*+>.*?(?:</\1\s*+>|\z)"
    rf"|<[a-z][^\s/>]*+(?:[\s/]++|{_ATTRIBUTE})*+>"
)
_REFERENCE = r"^&(?:#([0-9]{1,7});?|#[xX]([0-9a-fA-F]{1,6});?|([a-zA-Z][a-zA-Z0-9]*);)"


def anchor_tags(html: Column) -> Column:
    """Array of the ``<a ...>`` start tags of a document, in order."""
    return F.filter(F.regexp_extract_all(html, F.lit(_MARKUP), F.lit(0)), lambda t: t.rlike(r"(?i)^<a[\s/>]"))


def anchor_hrefs(html: Column) -> Column:
    """Decoded ``href`` of every anchor of a document, null where it has none."""
    return F.transform(anchor_tags(html), lambda tag: attribute(tag, "href"))


def decode_entities(text: Column) -> Column:
    """Text with numeric and named character references decoded, each once."""
    names = {name[:-1]: char for name, char in html5.items() if name.endswith(";")}

    def named(name: Column) -> Column:
        table = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
        return F.when(name == "amp", "&").otherwise(F.try_element_at(table, name))

    def decoded(part: Column) -> Column:
        decimal, hexadecimal, name = (F.regexp_extract(part, _REFERENCE, group) for group in (1, 2, 3))
        code = (
            F.when(decimal != "", decimal.cast("int"))
            .when(hexadecimal != "", F.conv(hexadecimal, 16, 10).cast("int"))
        )
        # Surrogates and numbers above the last code point are no characters.
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).when(name != "", named(name))
        return F.coalesce(F.concat(char, F.regexp_replace(part, _REFERENCE, "")), part)

    parts = F.transform(F.split(text, "(?=&)", -1), decoded)
    return F.when(F.contains(text, F.lit("&")), F.array_join(parts, "")).otherwise(text)


def attribute(tag: Column, name: str) -> Column:
    """Decoded value of attribute ``name`` of a start tag.

    Null when the tag has no such attribute; an attribute without a value
    gives the empty string.  When the attribute repeats, the last one wins.
    """
    body = F.regexp_replace(tag, r"^<[^\s/>]++", "")
    hits = F.filter(
        F.regexp_extract_all(body, F.lit(_ATTRIBUTE), F.lit(0)), lambda a: a.rlike(rf"(?i)^{name}(?:[\s=]|$)")
    )
    value = F.regexp_replace(F.try_element_at(hits, F.lit(-1)), r"^[^\s=]++\s*+=?+\s*+", "")
    return decode_entities(F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2"))
