"""Temporary views that expose the loaded tables and their summaries to ``spark.sql``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators.geography import POPULATION, Geography
from careatlas.operators.summary import (
    DESCRIPTION_COLUMNS,
    SUMMARY_INPUT_COLUMNS,
    summarize,
    summary_with_county,
)
from careatlas.storage.paths import join_path, list_names
from careatlas.storage.table import Table


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Register every table in ``warehouse`` as a temporary view and return the names of all views created.

    Each table with the registry's columns also gets the views ``<table>_summary`` and
    ``<table>_summary_with_county``. Lookup tables are identified by their columns, and a summary is skipped
    unless exactly one table matches each lookup it needs.
    """
    stored = {
        name: Table(spark, join_path(warehouse, name))
        for name in list_names(spark, warehouse)
    }
    tables = {name: table.read() for name, table in stored.items() if table.loads()}

    def find_tables_with_columns(columns: Iterable[str]) -> dict[str, DataFrame]:
        return {
            name: table
            for name, table in tables.items()
            if set(columns) <= set(table.columns)
        }

    def find_lookup(*columns: str) -> DataFrame | None:
        matches = list(find_tables_with_columns(columns).values())
        return matches[0] if len(matches) == 1 else None

    taxonomy = find_lookup("code", *DESCRIPTION_COLUMNS)
    geography_tables = [
        find_lookup("zip", "county"),
        find_lookup("state", "county", POPULATION),
        find_lookup("fipscounty", "countyname_fips"),
    ]
    views = dict(tables)
    if taxonomy is not None:
        for name, registry in find_tables_with_columns(SUMMARY_INPUT_COLUMNS).items():
            summary = views[f"{name}_summary"] = summarize(registry, taxonomy)
            if None not in geography_tables:
                views[f"{name}_summary_with_county"] = summary_with_county(
                    summary, Geography(*geography_tables)
                )
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return sorted(views)
