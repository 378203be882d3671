"""Strict JSON on Spark's VARIANT type.

``try_parse_json`` parses one JSON value but tolerates text after it. A document is
strict JSON exactly when it also parses wrapped as ``[doc]`` into a one-element array
and wrapped as ``{"k":doc}`` into an object: text after the value either breaks a
wrapper or, when it closes the array wrapper early, breaks the object wrapper (and vice
versa). Everything stays inside the JVM. Duplicate keys keep the last value when the
session sets ``spark.sql.variant.allowDuplicateKeys`` (see ``tallyline.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_strict(text: Column) -> Column:
    """VARIANT of a document that is exactly one JSON value (white space around allowed)."""
    v = F.try_parse_json(text)
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    one = F.try_variant_get(as_array, "$", "array<variant>")
    ok = v.isNotNull() & (F.size(one) == 1) & as_object.isNotNull()
    return F.when(ok, v)


def json_type(v: Column) -> Column:
    """Top-level JSON type of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, NUMBER, NULL; null if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "OBJECT")
        .when(s.startswith("ARRAY"), "ARRAY")
        .when(s == "STRING", "STRING")
        .when(s == "BOOLEAN", "BOOLEAN")
        .when(s == "VOID", "NULL")
        .otherwise("NUMBER")
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, path: str) -> Column:
    """The VARIANT at a literal JSON path (``$.a.b``); SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def string_at(v: Column, path: str) -> Column:
    """The string at ``path`` only when it is a JSON string (numbers and booleans give null)."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def boolean_at(v: Column, path: str) -> Column:
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "BOOLEAN", F.try_variant_get(m, "$", "boolean"))


def object_keys(v: Column) -> Column:
    """Sorted keys of a JSON object (null when not an object)."""
    return F.array_sort(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))


def json_texts(v: Column) -> Column:
    """A JSON object as map of key to the canonical JSON text of its value."""
    return F.transform_values(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, x: F.to_json(x))


def walk_json(docs: DataFrame, view: str) -> DataFrame:
    """(id, place, key, v): every value inside the documents (id, v), at any depth, themselves included.

    ``place`` is the way to the value: ``.name`` for a member, ``[3]`` for an array element. The walk is a
    recursive query over the temporary view ``view``: each level opens the objects and arrays of
    the one above, so it runs in parallel across documents.
    """
    docs.createOrReplaceTempView(view)
    return docs.sparkSession.sql(f"""
        WITH RECURSIVE walk(id, place, key, v) AS (
          SELECT id, CAST(array() AS ARRAY<STRING>), CAST(NULL AS STRING), v FROM {view}
          UNION ALL
          SELECT w.id, concat(w.place, array(coalesce(concat('.', e.key), concat('[', e.pos, ']')))), e.key, e.value
          FROM walk w, LATERAL variant_explode(w.v) AS e
        )
        SELECT id, place, key, v FROM walk
    """)


def scalar_text(v: Column) -> Column:
    """The JSON text of a scalar, the same for equal numbers however they are written."""
    number = F.when(F.schema_of_variant(v) == "DOUBLE", F.try_variant_get(v, "$", "double").try_cast("decimal(38,18)"))
    return F.coalesce(F.regexp_replace(number.cast("string"), r"\.?0+$", ""), F.to_json(v))
