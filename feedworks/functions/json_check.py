"""JSON Schema checks on a text column, as Spark column expressions.

The schema is walked once on the driver and turned into one column test per
constraint over the parsed variant value; no schema library runs per row.
Supported keywords: ``type`` (a name or a list of names), ``properties``,
``items``, ``required`` and ``$ref`` (resolved from a map given by the caller,
never fetched).  Annotations (``$schema``, ``id``, ``title``, ``description``,
``default``) are ignored.  Any other keyword is rejected before anything runs,
as are unresolved or recursive references.

Syntax: Spark's JSON-to-variant parser rejects malformed text and repeated
keys but stops after the first value, so ``{} x`` would pass.  Parsing the
text once more inside an array and an object confirms that it is one document.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED = {"type", "properties", "items", "required", "$ref"}
ANNOTATIONS = {"$schema", "id", "$id", "title", "description", "default", "$comment"}

# How each JSON type shows in schema_of_variant.
_TYPE_TESTS = {
    "object": lambda t: t.startswith("OBJECT"),
    "array": lambda t: t.startswith("ARRAY"),
    "string": lambda t: t == "STRING",
    "number": lambda t: t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
    "integer": lambda t: t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$"),
    "boolean": lambda t: t == "BOOLEAN",
    "null": lambda t: t == "VOID",
    "any": lambda t: F.lit(True),
}


class SchemaError(ValueError):
    """The schema uses something this checker does not support."""


def _resolve(node: Mapping, refs: Mapping[str, Mapping], seen: tuple[str, ...]) -> tuple[Mapping, tuple[str, ...]]:
    while "$ref" in node:
        ref = node["$ref"]
        if ref in seen:
            raise SchemaError(f"recursive reference {ref!r}")
        if ref not in refs:
            raise SchemaError(f"unresolved reference {ref!r}; pass it in refs (nothing is fetched)")
        seen = (*seen, ref)
        extra = set(node) - {"$ref"} - ANNOTATIONS
        if extra:
            raise SchemaError(f"keywords beside $ref are not supported: {sorted(extra)}")
        node = refs[ref]
    return node, seen


def check_schema(schema: Mapping, refs: Mapping[str, Mapping] | None = None, seen: tuple[str, ...] = ()) -> None:
    """Reject unsupported keywords and bad references before any data is read."""
    node, seen = _resolve(schema, refs or {}, seen)
    unknown = set(node) - SUPPORTED - ANNOTATIONS
    if unknown:
        raise SchemaError(f"unsupported schema keywords: {sorted(unknown)}")
    types = node.get("type")
    for t in [types] if isinstance(types, str) else list(types or []):
        if t not in _TYPE_TESTS:
            raise SchemaError(f"unknown type {t!r}")
    for child in (node.get("properties") or {}).values():
        check_schema(child, refs, seen)
    if "items" in node:
        check_schema(node["items"], refs, seen)


def _path(key: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key):
        return f"$.{key}"
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _constraint_messages(
    value: Column, node: Mapping, where: str, refs: Mapping, seen: tuple[str, ...], vtype: Column | None = None
) -> list[Column]:
    """Error messages (NULL when fine) for ``value``, a variant that is present;
    ``vtype`` is its ``schema_of_variant`` when already computed."""
    node, seen = _resolve(node, refs, seen)
    out: list[Column] = []
    vtype = F.schema_of_variant(value) if vtype is None else vtype
    types = node.get("type")
    if types is not None:
        names = [types] if isinstance(types, str) else list(types)
        ok = F.lit(False)
        for n in names:
            ok = ok | _TYPE_TESTS[n](vtype)
        out.append(F.when(~ok, F.concat(F.lit(f"{where}: expected {' or '.join(names)}, found "), F.lower(vtype))))
    is_object = vtype.startswith("OBJECT")
    for key in node.get("required") or []:
        present = F.variant_get(value, _path(key), "variant").isNotNull()
        out.append(F.when(is_object & ~present, F.lit(f"{where}: missing required property {key!r}")))
    for key, child in (node.get("properties") or {}).items():
        sub = F.variant_get(value, _path(key), "variant")
        for msg in _constraint_messages(sub, child, f"{where}.{key}", refs, seen):
            out.append(F.when(is_object & sub.isNotNull(), msg))
    if "items" in node:
        arr = F.try_variant_get(value, "$", "array<variant>")
        item_schema = node["items"]

        def item_ok(x: Column) -> Column:
            return F.size(F.array_compact(F.array(*_constraint_messages(x, item_schema, f"{where}[]", refs, seen)))) == 0

        out.append(
            F.when(
                vtype.startswith("ARRAY") & ~F.forall(arr, item_ok),
                F.lit(f"{where}: an item does not match"),
            )
        )
    return out


def single_json_document(text: Column) -> Column:
    """True when the text is exactly one JSON document without repeated keys.

    The parser stops after the first value, so the text must also parse as the
    only item of an array and as the only value of an object: no trailing text
    passes all three.
    """
    inside = (text, F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"a":'), text, F.lit("}")))
    return reduce(lambda a, b: a & b, (F.try_parse_json(t).isNotNull() for t in inside))


def validate_json(
    df: DataFrame,
    column: str,
    schema: Mapping,
    refs: Mapping[str, Mapping] | None = None,
    parsed: str = "json",
) -> DataFrame:
    """``df`` plus ``parsed`` (the document as a variant, NULL when it is not
    a single well-formed JSON document), ``is_valid`` and ``errors`` (empty
    exactly when valid).

    The schema is checked first.  The document is parsed once into its own
    column, as is its type; every constraint then reads those columns, so a
    large document is never parsed or walked again per constraint.
    """
    refs = refs or {}
    check_schema(schema, refs)
    text = F.col(column)
    vtype = f"__{parsed}_type"
    base = df.withColumn(parsed, F.when(single_json_document(text), F.try_parse_json(text))).withColumn(
        vtype, F.schema_of_variant(F.col(parsed))
    )
    syntax = (
        F.when(text.isNull(), F.lit("document is null"))
        .when(F.col(parsed).isNull(), F.lit("not a single well-formed JSON document"))
    )
    msgs = [F.when(F.col(parsed).isNotNull(), m) for m in _constraint_messages(F.col(parsed), schema, "$", refs, (), F.col(vtype))]
    with_errors = base.withColumn("errors", F.array_compact(F.array(syntax, *msgs)))
    return with_errors.withColumn("is_valid", F.size("errors") == 0).drop(vtype)
