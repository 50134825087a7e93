"""Strict JSON validation and field access, all as JVM-side expressions.

Spark's variant parser already refuses single-quoted strings, numbers with
leading zeros, truncated text, control characters inside strings and objects
that repeat a key (``spark.sql.variant.allowDuplicateKeys`` is false), but it
stops reading after the first value, so ``{"a":1} x`` would pass.  Parsing the
line as the first element of an array that ends with a sentinel closes that gap
without leaving the JVM: ``[`` line ``,true]`` must hold exactly two elements,
the second of them ``true``.

Trailing text makes the array unparsable or adds elements.  Only text that
closes the array itself, right after a ``true`` of its own, could pass.  Lines
with such text anywhere are parsed once more, as ``[`` line ``]``, which must
hold exactly one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _elements(wrapped: Column) -> Column:
    return F.size(F.try_variant_get(wrapped, "$", "array<variant>"))


def strict_json_document(line: Column) -> Column:
    """The line's JSON value as a variant, or NULL unless the line is strict JSON."""
    closes_itself = line.rlike(r"true[ \t\n\r]*\]")
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    is_whole = ~closes_itself | F.coalesce(_elements(alone) == 1, F.lit(False))

    def value(both: Column) -> Column:
        sentinel = F.to_json(F.try_variant_get(both, "$[1]", "variant"))
        ok = F.coalesce((_elements(both) == 2) & (sentinel == "true"), F.lit(False))
        return F.when(F.is_valid_utf8(line) & ok & is_whole, F.variant_get(both, "$[0]", "variant"))

    # As a lambda's argument the parsed text is used several times but computed once.
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",true]")))
    return F.get(F.transform(F.array(both), value), F.lit(0))


def json_field(doc: Column, key: str, type_: str) -> Column:
    """Top-level field by exact, case-sensitive key, cast to ``type_``.

    A missing key, a JSON null or a value that cannot take the type gives NULL.
    """
    return F.try_variant_get(doc, _path(key), type_)


def json_field_text(record_text: Column, key: str) -> Column:
    """A field of a record's JSON text, rendered as compact JSON in source key order.

    Variants keep object keys sorted, so nested values whose text must keep the
    writer's key order are read from the record text instead.
    """
    return F.get_json_object(record_text, _path(key))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
