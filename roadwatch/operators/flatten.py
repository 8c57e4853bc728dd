"""Store documents to the twelve flat text columns.

The export fills null fields with defaults (``no-id``, ``alert``, ``CL``, ``guest``,
``0`` for a coordinate and ``''`` for texts); an ``''`` already in a document is kept,
so validation later drops an event whose country is ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import double_text, iso_utc_millis
from roadwatch.schemas import FLAT_COLUMNS


def flat_columns_of_documents():
    def d(c):
        return F.col("data." + c)

    return [
        F.coalesce(d("idEvent"), F.lit("no-id")).alias("id"),
        F.coalesce(d("alertType"), F.lit("alert")).alias("type"),
        F.coalesce(d("alertSubtype"), F.lit("")).alias("subtype"),
        d("commune").alias("commune"),
        F.coalesce(d("city"), d("commune")).alias("city"),
        F.coalesce(d("country"), F.lit("CL")).alias("country"),
        F.coalesce(d("streetName"), F.lit("")).alias("street_name"),
        F.coalesce(d("description"), F.lit("")).alias("description"),
        F.coalesce(double_text(d("location.lat")), F.lit("0")).alias("latitude"),
        F.coalesce(double_text(d("location.lon")), F.lit("0")).alias("longitude"),
        F.coalesce(d("user"), F.lit("guest")).alias("user"),
        F.coalesce(iso_utc_millis(d("timestamp")), iso_utc_millis(F.col("createdAt")), F.lit("")).alias("timestamp"),
    ]


def flatten_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns followed by the twelve flat columns, for every input document."""
    out = docs.select(*keep, *flat_columns_of_documents())
    return out.select(*keep, *FLAT_COLUMNS)
