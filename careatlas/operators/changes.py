"""Apply weekly updates and deactivation notices to the registry.

Each update row is a full record. Rows for the same npi are ranked by latest ``file_date``, then by highest
``update_id``. Arrival time is ignored, so duplicates and late-arriving files do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions.text import as_date, quoted
from careatlas.operators.geography import Geography
from careatlas.operators.joins import (
    fits_broadcast,
    lookup_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from careatlas.operators.rows import first_per_key, union_all
from careatlas.operators.schema import add_missing_columns
from careatlas.storage.scratch import materialize

VERSION_COLUMNS = ("file_date", "update_id")
DAYS_BETWEEN_FILES = 7


def with_null_version(extract: DataFrame) -> DataFrame:
    """Add null version columns to the full extract, so its records sort as older than any update."""
    return extract.selectExpr(
        "*", "CAST(NULL AS DATE) AS file_date", "CAST(NULL AS BIGINT) AS update_id"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each npi."""
    return first_per_key(updates, ["npi"], [F.desc(name) for name in VERSION_COLUMNS])


def filter_latest_files(updates: DataFrame, num_files: int) -> DataFrame:
    """Keep rows from the latest weekly files. Their dates are collected so the filter is pushed down to the scan."""
    dates = (
        updates.select("file_date")
        .distinct()
        .orderBy(F.desc("file_date"))
        .limit(num_files)
        .collect()
    )
    return updates.filter(F.col("file_date").isin([row.file_date for row in dates]))


def filter_updates_for_providers(updates: DataFrame, providers: DataFrame) -> DataFrame:
    """Keep only the updates whose npi appears in ``providers``."""
    return lookup_join(
        updates,
        providers.select("npi").distinct(),
        ["npi"],
        "left_semi",
        spread_by=["update_id"],
    )


def _split_unchanged_and_upserts(
    extract: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the extract records with no update, and the latest update for each new or updated npi."""
    unchanged = with_null_version(extract).join(
        updates.select("npi").distinct(), "npi", "left_anti"
    )
    return unchanged, get_latest_updates(updates.drop("received_at"))


def upsert_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, returning each npi's current record with its version and the columns of both inputs.

    ``registry`` is the full extract. Its unchanged records only go through an anti join and are never ranked.
    """
    return union_all(_split_unchanged_and_upserts(registry, updates))


def upsert_and_flag_deactivated(
    registry: DataFrame, updates: DataFrame, notices: DataFrame
) -> DataFrame:
    """Combine :func:`upsert_updates` and :func:`flag_deactivated`, shuffling each record at most once."""
    return union_all(
        flag_deactivated(records, notices)
        for records in _split_unchanged_and_upserts(registry, updates)
    )


def _split_unchanged_and_updated_keys(
    extract: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the extract into records with no update and the ``npi`` keys of the remaining records.

    The updated keys are found by scanning only the npi column, to avoid shuffling wide, unchanged records.
    """
    incoming_keys = updates.select("npi").distinct()
    updated_keys = materialize(
        bloom_prefilter(extract.select("npi"), updates, ["npi"]).join(
            incoming_keys, "npi", "left_semi"
        )
    )
    if fits_broadcast(updated_keys):
        return extract.join(F.broadcast(updated_keys), "npi", "left_anti"), updated_keys
    candidates, unchanged = split_by_bloom_filter(extract, updated_keys, ["npi"])
    return (
        unchanged.unionByName(candidates.join(updated_keys, "npi", "left_anti")),
        updated_keys,
    )


def merge_with_actions(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert like :func:`upsert_updates`, adding an ``action`` column: ``inserted``, ``updated`` or ``kept``."""
    latest_updates = get_latest_updates(updates.drop("received_at"))
    unchanged, updated_keys = _split_unchanged_and_updated_keys(extract, updates)
    joined = updated_keys.alias("old").join(
        latest_updates.alias("new"), F.expr("old.npi = new.npi"), "right"
    )

    def column_or_null(alias: str, df: DataFrame, name: str) -> str:
        return f"{alias}.{quoted(name)}" if name in df.columns else "NULL"

    column_exprs = (
        f"if(new.npi IS NULL, {column_or_null('old', updated_keys, name)}, {column_or_null('new', latest_updates, name)}) AS {quoted(name)}"
        for name in dict.fromkeys(
            [*extract.columns, *VERSION_COLUMNS, *latest_updates.columns]
        )
    )
    action = "CASE WHEN new.npi IS NULL THEN 'kept' WHEN old.npi IS NULL THEN 'inserted' ELSE 'updated' END"
    changed = joined.selectExpr(*column_exprs, f"{action} AS action")
    return union_all(
        [changed, with_null_version(unchanged).withColumn("action", F.lit("kept"))]
    )


def apply_partial_updates(
    registry: DataFrame, lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Apply update ``lines`` in ``file_name`` and ``line_no`` order, returning ``column_names`` as strings.

    Each line's ``values`` array is aligned with ``column_names``. A line overwrites every column in its file, even
    with an empty value, while a null leaves the column unchanged. Only the last line per file layout affects the
    result, so few lines are collected per npi regardless of how many it has.
    """
    keyed_lines = lines.withColumns(
        {
            "npi": F.col("values")[column_names.index("npi")],
            "layout": F.expr("transform(values, value -> value IS NULL)"),
        }
    )
    latest_lines = first_per_key(
        keyed_lines, ["npi", "layout"], [F.desc("file_name"), F.desc("line_no")]
    )
    sorted_lines = latest_lines.groupBy("npi").agg(
        F.expr("sort_array(collect_list((file_name, line_no, values))) AS lines")
    )
    merge_lambda = "(so_far, line) -> zip_with(so_far, line.values, (old, new) -> coalesce(new, old))"
    merged_updates = sorted_lines.selectExpr(
        "npi",
        "element_at(lines, -1) AS last",
        f"aggregate(lines, lines[0].values, {merge_lambda}) AS values",
    ).select("npi", "last.file_name", "last.line_no", "values")

    old_values = (
        f"string(old.{quoted(name)})" if name in registry.columns else "NULL"
        for name in column_names
    )
    column_exprs = (
        f"nullif(coalesce(new.values[{index}], {old_value}), '') AS {quoted(name)}"
        for index, (name, old_value) in enumerate(zip(column_names, old_values))
    )
    joined = registry.alias("old").join(
        merged_updates.alias("new"), F.expr("old.npi = new.npi"), "full"
    )
    return joined.selectExpr(*column_exprs, "new.file_name", "new.line_no")


def deduplicate_weekly_updates(updates: DataFrame) -> DataFrame:
    """Keep the latest update for each npi in each weekly file.

    This bounds the number of rows per npi, so window partitions by npi stay small.
    """
    return first_per_key(updates, ["npi", "file_date"], [F.desc("update_id")])


def build_record_transitions(
    extract: DataFrame, updates: DataFrame, value: Column
) -> DataFrame:
    """Evaluate the expression ``value`` for each weekly record and for the record it replaced.

    Columns: ``npi``, ``file_date``, ``before``, ``after`` and ``is_new`` (true if there was no earlier record).
    """
    npi_window = Window.partitionBy("npi").orderBy("file_date")
    has_prior_update = F.row_number().over(npi_window) > 1
    records = deduplicate_weekly_updates(
        updates.select("npi", *VERSION_COLUMNS, value.alias("after"))
    )
    baseline = extract.select(
        "npi", value.alias("origin"), F.lit(True).alias("in_extract")
    )
    return records.join(baseline, "npi", "left").select(
        "npi",
        "file_date",
        F.when(has_prior_update, F.lag("after").over(npi_window))
        .otherwise(F.col("origin"))
        .alias("before"),
        "after",
        (~has_prior_update & F.col("in_extract").isNull()).alias("is_new"),
    )


def detect_county_moves(
    extract: DataFrame, updates: DataFrame, geography: Geography
) -> DataFrame:
    """Return ``npi``, ``file_date``, ``from_county`` and ``to_county`` for weekly records that changed county."""
    transitions = build_record_transitions(
        geography.locate(extract),
        geography.locate(updates, "left"),
        F.col("county_fips"),
    )
    return transitions.filter("before != after").selectExpr(
        "npi", "file_date", "before AS from_county", "after AS to_county"
    )


def build_scd2_history(
    extract: DataFrame, updates: DataFrame, tracked_columns: Sequence[Column]
) -> DataFrame:
    """Build an SCD Type 2 history: one version for each npi's first record and each change in ``tracked_columns``."""
    values = F.struct(*tracked_columns).alias("tracked")
    records = (
        with_null_version(extract)
        .select("npi", *VERSION_COLUMNS, values)
        .unionByName(
            deduplicate_weekly_updates(updates.select("npi", *VERSION_COLUMNS, values))
        )
    )
    npi_window = Window.partitionBy("npi").orderBy(F.asc_nulls_first("file_date"))
    changes = records.withColumn(
        "same", F.lag("tracked").over(npi_window).eqNullSafe(F.col("tracked"))
    ).filter("NOT same")
    valid_to = F.lead("file_date").over(npi_window)
    return changes.select(
        "npi",
        F.row_number().over(npi_window).alias("version"),
        F.col("file_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "tracked.*",
    )


def detect_field_changes(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per field changed by a weekly record, or a single ``insert`` row for a new npi."""
    column_names = [name for name in extract.columns if name != "npi"]
    updates = add_missing_columns(updates, extract.schema, "the extract")
    fields_sql = ", ".join(
        f"coalesce(string({quoted(name)}), '')" for name in column_names
    )
    # Spark estimates an array's size as that of one element, so without the hint it would broadcast these records.
    candidates = bloom_prefilter(extract, updates, ["npi"]).hint("merge")
    transitions = build_record_transitions(
        candidates, updates, F.expr(f"array({fields_sql})")
    )
    # Position 0 is the npi itself; the compared columns start at 1.
    changed_positions = (
        f"filter(sequence(1, {len(column_names)}), i -> before[i - 1] != after[i - 1])"
    )
    changes = transitions.withColumn(
        "position", F.explode(F.expr(f"if(is_new, array(0), {changed_positions})"))
    )
    return changes.select(
        "npi",
        "file_date",
        F.lit(["npi", *column_names])[F.col("position")].alias("column_name"),
        F.expr("if(is_new, 'insert', 'update') AS change_type"),
        F.expr("nullif(get(before, position - 1), '') AS old_value"),
        F.expr("if(is_new, npi, nullif(get(after, position - 1), '')) AS new_value"),
    )


def with_arrival_delay(updates: DataFrame) -> DataFrame:
    """Add ``delay_days`` from file date to arrival, and ``is_late`` for rows received after the next file was due."""
    delay = F.datediff(F.col("received_at").cast("date"), "file_date")
    return updates.withColumns(
        {"delay_days": delay, "is_late": delay > DAYS_BETWEEN_FILES}
    )


def get_earliest_deactivations(notices: DataFrame) -> DataFrame:
    """Return the earliest valid ``deactivation_date`` for each npi in ``notices``, or null if none is valid."""
    return notices.groupBy("npi").agg(
        F.min(as_date("deactivation_date")).alias("deactivation_date")
    )


def flag_deactivated(registry: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``is_active`` and ``deactivation_date`` to the registry without dropping or duplicating records.

    ``notices`` is a full snapshot, so any existing flags in the registry are overwritten.
    """
    flags = get_earliest_deactivations(notices).selectExpr(
        "npi", "false AS is_active", "deactivation_date"
    )
    flagged = registry.drop("is_active", "deactivation_date").join(flags, "npi", "left")
    return flagged.withColumn("is_active", F.col("is_active").isNull())
