"""Item catalog: the name dimension built from landed catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def load_item_catalog(lookups: DataFrame) -> DataFrame:
    """One row per lookup: type_id, type_name, found.

    ``found`` is true for a 2xx reply whose body is a well-formed JSON array
    with at least one element.  ``type_name`` is the first element's
    ``typeName`` if that element is an object and the name a string; later
    elements never count.  JSON escapes are decoded, spaces and case kept.  An
    object that repeats a key counts as malformed, as it has no single value.
    """
    ok = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    # The parser ignores what follows a complete value.  Within an array and within an object, such text makes the whole
    # malformed; only a bracket or a brace that closes one of them early passes, and no text passes both.
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")))
    body = F.when(ok & in_object.isNotNull(), F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    only = F.try_variant_get("_body", "$[1]", "variant").isNull()
    first = F.try_variant_get("_body", "$[0][0]", "variant")
    is_text = F.schema_of_variant(F.try_variant_get("_body", "$[0][0].typeName", "variant")) == "STRING"
    name = F.try_variant_get("_body", "$[0][0].typeName", "string")
    return (lookups.select("type_id", body.alias("_body"))
            .select("type_id", F.when(only & is_text, name).alias("type_name"),
                    F.coalesce(only & first.isNotNull(), F.lit(False)).alias("found")))


def item_names(lookups: DataFrame) -> DataFrame:
    """type_id -> type_name for reports (catalog rows only; one per type_id)."""
    return load_item_catalog(lookups).select("type_id", "type_name")
