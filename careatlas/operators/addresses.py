"""Parsing and standardization of practice addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions import address as A
from careatlas.functions.postal import standard_zip
from careatlas.functions.text import empty_to_null, folded
from careatlas.operators.rows import with_column_no_pushdown


def standardize_addresses(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the standardized practice address components for each record.

    ``street_line`` and ``zip_code`` together identify a building, and ``standard_address`` identifies a unit
    within it. Extra text that is not a unit is kept in ``remark``. ``status`` is ``parsed``, ``po_box``,
    ``partial`` if the house number or road type was not found, or ``missing`` if there is no first address line.
    """
    parsed_df = with_column_no_pushdown(
        df, "parts", A.parse_street(A.normalize_address_line(C.ADDRESS_LINE_1))
    )
    parts = {
        name: F.expr(f"nullif(get(parts, {i}), '')")
        for i, name in enumerate(A.STREET_PARTS)
    }
    street_cols = {
        "house_number": parts["house_number"],
        "pre_direction": A.abbreviate(parts["pre_direction"], A.DIRECTIONS),
        "street_name": parts["street_name"],
        "road_type": A.abbreviate(parts["road_type"], A.ROAD_TYPES),
        "post_direction": A.abbreviate(parts["post_direction"], A.DIRECTIONS),
    }
    details = F.concat_ws(
        " ",
        parts["after_street"],
        A.normalize_units(A.normalize_address_line(C.ADDRESS_LINE_2)),
    )
    addresses_df = parsed_df.withColumns(
        {**street_cols, "details": empty_to_null(details)}
    ).select(
        *keep_cols,
        *street_cols,
        empty_to_null(A.extract_units("details")).alias("unit"),
        empty_to_null(A.remove_units("details")).alias("remark"),
        folded(C.CITY).alias("city"),
        folded(C.STATE).alias("state"),
        standard_zip(C.POSTAL_CODE).alias("zip_code"),
        empty_to_null(F.concat_ws(" ", *street_cols)).alias("street_line"),
    )
    status_sql = """
        CASE WHEN street_line IS NULL THEN 'missing'
             WHEN startswith(street_line, 'PO BOX') THEN 'po_box'
             WHEN house_number IS NULL OR road_type IS NULL THEN 'partial'
             ELSE 'parsed' END AS status"""
    address_sql = "concat_ws(', ', concat_ws(' ', street_line, unit), zip_code)"
    return addresses_df.selectExpr(
        "*",
        f"if(street_line IS NULL, NULL, {address_sql}) AS standard_address",
        status_sql,
    )
