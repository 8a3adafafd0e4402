"""League seed documents: ``{"ballparks": [{name, city, state, teamCode, teamName, league}, ...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_FIELDS = (("name", "name"), ("city", "city"), ("state", "state"), ("teamCode", "team_code"),
               ("teamName", "team_name"), ("league", "league"))


def read_seed(docs: DataFrame) -> DataFrame:
    """One row per listed ballpark entry with its document id and 0-based position.

    Fields are read as text exactly as written; a JSON null or a missing
    member is null. Bodies that are not JSON or lack the array yield nothing.
    """
    body = F.try_parse_json(F.col("body"))
    entries = F.try_variant_get(body, "$.ballparks", "array<variant>")
    exploded = docs.select("doc_id", F.posexplode(entries).alias("position", "e"))

    def text(field):
        v = F.try_variant_get(F.col("e"), f"$.{field}", "variant")
        as_text = F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string")) \
            .otherwise(F.to_json(v))
        return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(as_text)

    return exploded.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("position").cast("int").alias("position"),
        *[text(src).alias(dst) for src, dst in SEED_FIELDS])
