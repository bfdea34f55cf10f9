"""JSON helpers over Spark's VARIANT type.

Spark's JSON parsers stop after the first complete value and ignore what
follows, so ``{"a":1}}`` would parse. ``single_object`` wraps the text in an
array with an end marker: any text after the object either breaks the parse
or shifts the marker out of place, and both make the row invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "\u0000end"
_END_JSON = ',"\\u0000end"]'

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def single_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    Only JSON white space may follow the object; the text must start with
    the object's opening brace.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(_END_JSON)))
    # a text that parses and starts with "{" holds an object as its first value
    ok = (
        text.startswith("{")
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def get(v: Column, path: str) -> Column:
    """Value at a dotted path as VARIANT; a JSON null becomes SQL null."""
    js = "$" + "".join(f"['{p}']" for p in path.split("."))
    value = F.try_variant_get(v, js, "variant")
    return F.when(~F.is_variant_null(value), value)


def type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_int(v: Column) -> Column:
    """A JSON integer, or a quoted integer, that fits in 32 bits; else null."""
    t = type_name(v)
    text = F.try_variant_get(v, "$", "string")
    return (F.when(t.isin(*INT_TYPES), F.try_variant_get(v, "$", "int"))
             .when((t == "STRING") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(type_name(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_object_map(v: Column) -> Column:
    """The object's members as a map, or null when the value is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def struct_type_of_paths(paths: list[str]) -> str:
    """A nested struct type with a string leaf for every dotted path.

    Reading a document with ``try_variant_get(doc, "$", <this type>)``
    extracts every path in one pass: strings as their text, numbers and
    booleans as their JSON text, arrays and objects as JSON text, JSON null
    and absent keys as null.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {path!r} nests below a leaf")
        node.setdefault(parts[-1], None)

    def render(node: dict) -> str:
        fields = [f"`{k}`:" + ("string" if v is None else render(v)) for k, v in node.items()]
        return "struct<" + ",".join(fields) + ">"

    return render(tree)


def field(struct_col: Column, path: str) -> Column:
    c = struct_col
    for part in path.split("."):
        c = c.getField(part)
    return c
