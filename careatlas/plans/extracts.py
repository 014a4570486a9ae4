"""Validate, load and summarise registry extracts delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.columns import (
    LAST_NAME,
    LEGAL_NAME,
    POSTAL_CODE,
    REGISTRY_COLUMNS,
    aliased_columns,
)
from careatlas.concurrency import run_together
from careatlas.functions.text import quoted
from careatlas.operators.changes import apply_partial_updates
from careatlas.operators.joins import lookup_join, bloom_prefilter
from careatlas.operators.rows import first_per_key, sum_columns, union_all
from careatlas.operators.summary import (
    SUMMARY_INPUT_COLUMNS,
    complete_summary,
    select_summary_fields,
)
from careatlas.sources.dataset import DataFolder
from careatlas.sources.extracts import (
    ParsedExtracts,
    collect_column_names,
    parse_headers,
    stored_name,
    parse_valid_headers,
)
from careatlas.storage.paths import join_path
from careatlas.storage.results import export_csv, store
from careatlas.storage.scratch import materialize, output_folder
from careatlas.storage.table import Table

QUARANTINE = "quarantine"


def _write_rows_and_rejects(
    valid_df: DataFrame, rejects_df: DataFrame, out_dir: str | None, name: str
) -> DataFrame:
    """Write valid rows under ``name`` and rejects to quarantine, and return the stored valid rows."""
    folder = output_folder(valid_df.sparkSession, out_dir)
    stored, _ = run_together(
        valid_df.sparkSession,
        lambda: store(valid_df, join_path(folder, name)),
        lambda: store(rejects_df, join_path(folder, QUARANTINE)),
    )
    return stored


def header_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned column names of each extract file, flagging name collisions."""
    headers = parse_headers(DataFolder(spark, data_dir).read("extract_lines"))
    names = headers.selectExpr("*", "posexplode(clean_names) AS (place, clean_name)")
    return names.selectExpr(
        "file_name",
        "place + 1 AS position",
        "raw_names[place] AS raw_name",
        "clean_name",
        "raw_names[place] != clean_name AS renamed",
        "size(clean_names) - size(array_remove(clean_names, clean_name)) > 1 AS clashes",
    )


def registry_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid extract lines with their rejection reasons so that the sender can fix them."""
    parsed = ParsedExtracts(DataFolder(spark, data_dir).read("extract_lines"))
    return store(parsed.rejects(), output_folder(spark, out_dir, QUARANTINE))


def registry_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files with different schemas into one registry table as strings, and quarantine invalid lines."""
    lines = DataFolder(spark, data_dir).read("extract_lines")
    records = _write_rows_and_rejects(
        *ParsedExtracts.with_all_columns(lines).records_and_rejects(),
        out_dir,
        "extract_records",
    )
    id_cols = aliased_columns(
        "file_name", "line_no", "npi", "entity_type_code", "replacement_npi"
    )
    name_cols = aliased_columns("organization_name", "last_name", "credential")
    practice_cols = aliased_columns(
        "address_line_1", "address_line_2", "postal_code", "code_1", "switch_1"
    )
    return records.select(*id_cols, *name_cols, *practice_cols)


def csv_extract_to_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, store and export the provider summary from raw CSV files, keeping the last valid line per NPI."""
    data = DataFolder(spark, data_dir)
    records, rejects = ParsedExtracts(
        data.read("extract_lines"), SUMMARY_INPUT_COLUMNS
    ).records_and_rejects()
    summary_input = select_summary_fields(records, "file_name", "line_no")
    latest = first_per_key(
        summary_input, ["npi"], [F.desc("file_name"), F.desc("line_no")]
    )
    summary = _write_rows_and_rejects(
        complete_summary(latest, data.read("taxonomy_codes")),
        rejects,
        out_dir,
        "extract_summary",
    )
    export_csv(summary, output_folder(spark, out_dir, "extract_summary_csv"))
    return summary


def extract_merge_all_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert extract files into the registry, evolving its schema to include any new columns.

    A line updates only the columns present in its file. Malformed lines, lines without an NPI and files with an
    unnamed column are quarantined. Returns each record's non-null column count and its values in the new columns.
    """
    data = DataFolder(spark, data_dir)
    providers = data.read_as_stored("providers")
    lines = data.read("extract_lines")
    headers = parse_valid_headers(lines).filter("NOT array_contains(clean_names, '')")
    column_names = collect_column_names(headers, providers.columns)
    incoming, rejects = ParsedExtracts(
        lines, column_names, key="npi", headers=headers
    ).values_and_rejects()
    registry = providers.toDF(*map(stored_name, providers.columns))
    merged = apply_partial_updates(
        registry, incoming, [stored_name(name) for name in column_names]
    )

    quoted_names = {name: quoted(stored_name(name)) for name in column_names}
    added_values_sql = ", ".join(
        f"'{name}=' || {quoted_names[name]}"
        for name in column_names[len(providers.columns) :]
    )
    return _write_rows_and_rejects(
        merged, rejects, out_dir, "widened_registry"
    ).selectExpr(
        "npi",
        "file_name",
        "line_no",
        "replacement_npi",
        f"{LEGAL_NAME} AS legal_business_name",
        f"{LAST_NAME} AS last_name",
        f"{POSTAL_CODE} AS practice_postal_code",
        f"size(array_compact(array({', '.join(quoted_names.values())}))) AS filled_columns",
        f"nullif(concat_ws(';', array({added_values_sql})), '') AS added_values",
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming record as new, same or changed against the registry, and list the changed columns.

    Only columns present in the record's source file are compared. Empty strings and nulls are treated as equal.
    """
    data = DataFolder(spark, data_dir)
    column_names = sorted(REGISTRY_COLUMNS)
    lines = ParsedExtracts(data.read("extract_lines"), column_names).values()
    incoming = materialize(
        lines.withColumn("npi", F.col("values")[column_names.index("npi")]).filter(
            "npi != ''"
        )
    )
    candidates = bloom_prefilter(data.read("providers"), incoming, ["npi"])
    registry = materialize(
        candidates.selectExpr("npi", f"array({', '.join(column_names)}) AS stored")
    )
    changed_cols = F.filter(
        F.lit(column_names),
        lambda _, i: F.get("values", i) != F.concat_ws("", F.get("stored", i)),
    )
    compared = lookup_join(
        incoming, registry, ["npi"], "left", spread_by=["file_name", "line_no"]
    ).withColumn(
        "changed_columns",
        F.when(F.col("stored").isNotNull(), F.array_join(changed_cols, ",")),
    )
    return compared.selectExpr(
        "file_name",
        "line_no",
        "npi",
        "CASE WHEN stored IS NULL THEN 'new' WHEN changed_columns = '' THEN 'same' ELSE 'changed' END AS status",
        "nullif(changed_columns, '') AS changed_columns",
    )


def load_pending_files(
    lines: DataFrame, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Load files not yet in the audit table, up to ``max_files`` if given, and return the audit table.

    Records and rejects are committed before the audit rows, under a batch ID that only advances with the audit.
    A retry therefore overwrites the output of an interrupted run, so each file is loaded exactly once.
    """
    spark = lines.sparkSession
    registry = Table(spark, join_path(out_dir, "extract_registry"), widening=True)
    rejects, audit = (
        Table(spark, join_path(out_dir, name))
        for name in ("extract_rejects", "extract_audit")
    )
    completed_loads = audit.loads()
    pending = lines.groupBy("file_name").agg(F.expr("count_if(line_no != 1) AS lines"))
    if completed_loads:
        pending = pending.join(audit.read(), "file_name", "left_anti")
    pending = materialize(
        pending if max_files is None else pending.orderBy("file_name").limit(max_files)
    )
    if completed_loads and pending.isEmpty():
        return audit.read()

    batch_id = f"step_{len(completed_loads) + 1}"
    lines = lookup_join(
        lines, pending, ["file_name"], "left_semi", spread_by=["line_no"]
    )
    valid_df, rejects_df = ParsedExtracts.with_all_columns(lines).records_and_rejects()
    records, _ = run_together(
        spark,
        lambda: registry.write(valid_df, batch_id),
        lambda: rejects.write(rejects_df, batch_id),
    )
    count_dfs = [
        pending,
        parse_valid_headers(lines).selectExpr("file_name", "1 AS headers"),
        records.selectExpr("file_name", "1 AS records"),
    ]
    file_counts = (
        union_all(count_dfs)
        .groupBy("file_name")
        .agg(*sum_columns("lines", "headers", "records"))
    )
    status = "if(headers > 0, 'loaded', 'rejected') AS status"
    audit.write(
        file_counts.selectExpr(
            "file_name", status, "records", "lines - records AS rejected_lines"
        ),
        batch_id,
    )
    return audit.read()


def resumable_extract_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first_files: int = 2
) -> DataFrame:
    """Load all extract files into one registry table in two runs, and return one audit row per file.

    The first run stops after ``first_files`` files. The second simulates a restart: it resumes from
    persisted state alone and loads the remaining files.
    """
    lines = DataFolder(spark, data_dir).read("extract_lines")
    out_dir = output_folder(spark, out_dir)
    load_pending_files(lines, out_dir, max_files=first_files)
    return load_pending_files(lines, out_dir)
