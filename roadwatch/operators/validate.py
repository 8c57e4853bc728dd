"""Validation of flat events and store documents.

A flat event is valid when its required fields (id, type, commune, country,
timestamp) are each filled - not null, not ``''`` and not ``undefined`` - its other
seven fields are anything but ``undefined``, and it is not a leaked CSV header row.
Comparisons are exact: case-sensitive and untrimmed. Empty texts in a valid row are
then turned into nulls, so later steps see one representation of "absent".
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import UNDEFINED, blank_to_null, is_filled, is_missing, not_undefined
from roadwatch.schemas import FLAT_COLUMNS, REQUIRED_FLAT


def is_header_row() -> Column:
    """A leaked CSV header: id ``ID`` or type ``TYPE``."""
    return F.coalesce(F.col("id") == "ID", F.lit(False)) | F.coalesce(F.col("type") == "TYPE", F.lit(False))


def valid_flat_condition() -> Column:
    checks = [is_filled(c) if c in REQUIRED_FLAT else not_undefined(c) for c in FLAT_COLUMNS]
    return reduce(and_, checks) & ~is_header_row()


def blank_flat_to_null(df: DataFrame) -> DataFrame:
    """Replace ``''`` by null in the twelve flat columns, keeping every other column."""
    return df.select(*[blank_to_null(c).alias(c) if c in FLAT_COLUMNS else F.col(c) for c in df.columns])


def valid_flat_events(flat: DataFrame) -> DataFrame:
    """The valid rows, with ``''`` turned into null. Idempotent; repeated rows stay."""
    return blank_flat_to_null(flat.filter(valid_flat_condition()))


def rejection_reason() -> Column:
    """Why a flat event fails validation: ``header``, or ``<column>:missing`` /
    ``<column>:undefined`` for the first column, in file order, that breaks its rule.
    Null for a valid row."""
    reason = F.when(is_header_row(), F.lit("header"))
    for c in FLAT_COLUMNS:
        if c in REQUIRED_FLAT:
            reason = reason.when(is_missing(c), F.lit(f"{c}:missing"))
        reason = reason.when(F.col(c) == UNDEFINED, F.lit(f"{c}:undefined"))
    return reason


def rejected_flat_events(flat: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """``key`` and ``reason`` of every row that ``valid_flat_events`` drops."""
    return (flat.select(F.col(key), rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def typed_flat_events(flat: DataFrame) -> DataFrame:
    """Rows whose type is not null, not ``''`` and not the header ``TYPE``."""
    t = F.col("type")
    return flat.filter(t.isNotNull() & (t != "") & (t != "TYPE"))


def has_commune(commune: Column) -> Column:
    return is_filled(commune)


def require_commune(docs: DataFrame) -> DataFrame:
    """Store documents whose ``data.commune`` is filled (exact comparison)."""
    return docs.filter(has_commune(F.col("data.commune")))
