"""JSON-line expressions for the wire feed.

A line is a record when, ignoring surrounding whitespace, it is exactly one
JSON object. Spark's JSON parser stops after the first complete value and
ignores what follows, so the line is parsed twice inside brackets we add:
``[line]`` must hold exactly one element and ``[line,1]`` exactly two. Any
trailing text after the object either breaks the first parse, adds elements,
or closes the array early, which the second parse exposes.

Only the members that a record has are read, each as a VARIANT with its JSON
type checked, so a number is never mistaken for a string and a fractional or
oversized id is null. Other members are skipped, whatever they hold. Of a
repeated member the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.dates import strict_day

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


MEMBERS = ("id", "link", "headline", "category", "date")
_RECORDS = f"array<struct<{','.join(f'`{m}`:variant' for m in MEMBERS)}>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(line) -> Column:
    """Struct of the record members of the line's JSON object, or null when the line is not one object."""
    body = F.regexp_replace(_col(line), _EDGE_SPACE, "")
    single = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _RECORDS, _STRICT)
    paired = F.from_json(F.concat(F.lit("["), body, F.lit(",1]")), "array<string>", _STRICT)
    is_object = body.startswith("{") & (F.size(single) == 1) & (F.size(paired) == 2)
    return F.when(is_object, F.get(single, F.lit(0)))


def member_type(obj, name: str) -> Column:
    return F.schema_of_variant(_col(obj)[name])


def member_string(obj, name: str) -> Column:
    """A member's string value, escapes decoded; null when missing or not a string."""
    return F.when(member_type(obj, name) == "STRING", F.variant_get(_col(obj)[name], "$", "string"))


def member_bigint(obj, name: str) -> Column:
    """A member's value when it is a JSON integer within 64 bits, else null."""
    return F.when(member_type(obj, name) == "BIGINT", F.variant_get(_col(obj)[name], "$", "bigint"))


def member_day(obj, name: str) -> Column:
    """The day named by a string member in exact ``yyyy-MM-dd`` form, else null."""
    return strict_day(member_string(obj, name))
