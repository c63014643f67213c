"""Column expressions that validate and split JSON payloads.

A feed payload must be exactly one JSON object. Spark's JSON parser stops
after the first value, so ``{...}{...}`` and ``{...} junk`` would silently
parse as one object. Instead the payload is wrapped in brackets and parsed as
an array: anything but a clean, comma-free sequence of values fails to parse.
Back-to-back objects are first joined with commas at every top-level object
boundary that lies outside a string literal, and the number of boundaries is
kept so that a payload that already held commas is not mistaken for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of a JSON text: a complete string literal, an object boundary
# ("}" then optional JSON white space then "{"), a run without quotes or
# closing braces, a closing brace, or a stray quote. Together they cover
# every character, so joining the pieces gives the text back.
_PIECES = r'"(?:[^"\\]++|\\.)*+"|\}[ \t\r\n]*+\{|[^"}]++|\}|"'
_BOUNDARY = r'^\}[ \t\r\n]*\{$'
_ANY_BOUNDARY = r'\}[ \t\r\n]*\{'
_JSON_WS_AROUND = r'^[ \t\r\n]+|[ \t\r\n]+$'

# Field that marks the end of the bracketed payload.
_END = "payload_end"

# Strict JSON: no single quotes, no NaN / Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_boundary(piece: Column) -> Column:
    return piece.rlike(_BOUNDARY)


def object_texts(payload: Column) -> Column:
    """The characters of each object of a payload that ``parse_object_sequence``
    accepts, as an array. JSON allows no control character where the objects
    are cut, nor unescaped inside a string, so one marks the cuts."""
    pieces = F.regexp_extract_all(F.regexp_replace(payload, _JSON_WS_AROUND, ""), F.lit(_PIECES), 0)
    marked = F.transform(pieces, lambda p: F.when(_is_boundary(p), F.lit("}\x1e{")).otherwise(p))
    return F.split(F.array_join(marked, ""), "\x1e")


def parse_object_sequence(payload: Column, element_schema: str) -> tuple[Column, Column]:
    """Parse a payload as a sequence of JSON objects.

    Returns ``(objects, boundaries)``: ``objects`` is an
    ``array<element_schema>`` (null when the payload is not a clean sequence of
    JSON values) and ``boundaries`` the number of back-to-back object
    boundaries outside string literals. Only payloads containing ``}{`` pay
    for the piece-wise rewrite.
    """
    trimmed = F.regexp_replace(payload, _JSON_WS_AROUND, "")
    pieces = F.regexp_extract_all(trimmed, F.lit(_PIECES), 0)
    boundaries = F.when(trimmed.rlike(_ANY_BOUNDARY),
                        F.size(F.filter(pieces, _is_boundary))).otherwise(F.lit(0))
    rejoined = F.array_join(
        F.transform(pieces, lambda p: F.when(_is_boundary(p), F.lit("},{")).otherwise(p)), "")
    body = F.when(boundaries > 0, rejoined).otherwise(trimmed)
    # The parser stops at the first closing bracket. Only a payload without a
    # stray one leads it to the end mark, which is then taken off again.
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":true}}]')),
                         f"array<struct<{element_schema}, {_END}: boolean>>", STRICT_JSON)
    # Inside a lambda the parsed array has a name; Spark would parse again for each mention of the column.
    objects = F.transform(F.array(parsed), lambda p: F.when(F.try_element_at(p, F.lit(-1))[_END],
                                                            F.slice(p, 1, F.size(p) - 1)))[0]
    return objects, boundaries
