"""Line-by-line parsing of registry extracts delivered as CSV files with differing layouts.

The input has one row per line: ``file_name``, ``line_no`` and ``line``, with the header at line 1. Each
line is parsed independently and joined to its file's layout, so even a single large file is processed
in parallel across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.columns import REGISTRY_COLUMNS
from careatlas.functions.records import csv_fields
from careatlas.functions.text import cleaned_name, quoted
from careatlas.operators.joins import fits_broadcast, lookup_join
from careatlas.operators.rows import with_column_no_pushdown, repartition_if_small
from careatlas.operators.schema import InvalidInput
from careatlas.storage.scratch import materialize

# Maximum number of distinct column names to collect to the driver. Inputs with more are rejected.
MAX_COLUMNS = 10_000

# Source columns with these names must be renamed: the empty name and the metadata columns added during loading.
RESERVED_NAMES = ("", "file_name", "line_no", "update_id", "file_date", "received_at")

REJECT_COLUMNS = ("file_name", "line_no", "reason", "field_count", "line")
_VALUES_SQL = "transform(places, place -> get(fields, place))"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in a folder as ``file_name``, ``line_no`` and ``line``.

    A large file is read in blocks by many tasks. Each task numbers its own lines, and the line counts of the
    preceding blocks give the offset, so no file has to pass through a single task.
    """
    numbered = spark.read.text(folder).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    lines = materialize(numbered)
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset_sql = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last AS offset"
    )
    offsets = materialize(blocks.selectExpr("file_name", "block", offset_sql))
    with_offsets = lookup_join(
        lines, offsets, ["file_name", "block"], spread_by=["serial"]
    )
    return with_offsets.selectExpr("file_name", "serial + offset AS line_no", "line")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``raw_names`` and ``clean_names`` for each file that has a well-formed header."""
    headers = with_column_no_pushdown(
        lines.filter("line_no = 1"), "raw_names", csv_fields("line")
    ).filter("raw_names IS NOT NULL")
    return headers.select(
        "file_name",
        "raw_names",
        F.transform("raw_names", cleaned_name).alias("clean_names"),
    )


def parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the headers from :func:`parse_headers` that have no duplicate column names after cleaning."""
    return parse_headers(lines).filter(
        "size(array_distinct(clean_names)) = size(clean_names)"
    )


def collect_column_names(
    headers: DataFrame, known_columns: Sequence[str] = REGISTRY_COLUMNS
) -> list[str]:
    """Return ``known_columns`` followed by the sorted names of all other columns in ``headers``."""
    names = (
        headers.select(F.explode("clean_names"))
        .distinct()
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(names) > MAX_COLUMNS:
        raise InvalidInput(
            f"The files have over {MAX_COLUMNS} different columns, so some seem to lack their header"
        )
    return [*known_columns, *sorted({name for (name,) in names} - set(known_columns))]


def stored_name(name: str) -> str:
    """Prefix a source column name if it is reserved. Cleaned names have no dashes, so the result cannot collide."""
    return f"delivered-{name}" if name in RESERVED_NAMES else name


def _build_file_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's column count (``width``) and the indices of ``columns`` in it (``places``), -1 if missing."""
    target_columns = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    indices = F.transform(
        target_columns,
        lambda name: (F.array_position("clean_names", name) - 1).cast("int"),
    )
    layouts = headers.select(
        "file_name", F.size("clean_names").alias("width"), indices.alias("places")
    )
    # There is one layout per file, so once materialized they are usually small even when the files are large.
    return layouts if fits_broadcast(layouts) else materialize(layouts)


class ParsedExtracts:
    """Parses the data lines of extract files and splits them into valid and rejected lines.

    Only files listed in ``headers`` are loaded, by default all files with a valid header. If ``key`` names one
    of the ``columns``, lines where that column is null or empty are also rejected.
    """

    def __init__(
        self,
        lines: DataFrame,
        columns: Sequence[str] = REGISTRY_COLUMNS,
        key: str | None = None,
        headers: DataFrame | None = None,
    ) -> None:
        self.columns = list(columns)
        layouts = _build_file_layouts(
            parse_valid_headers(lines) if headers is None else headers, columns
        )
        data_lines = repartition_if_small(
            lines.filter("line_no != 1"), "file_name", "line_no"
        )
        data_lines = lookup_join(
            data_lines, layouts, ["file_name"], "left", spread_by=["line_no"]
        )
        fields, width = F.col("fields"), F.col("width")
        reason = (
            F.when(width.isNull(), "bad_header")
            .when(fields.isNull(), "malformed")
            .when(F.size(fields) < width, "too_few_fields")
            .when(F.size(fields) > width, "too_many_fields")
        )
        if key:
            key_value = F.get(fields, F.get("places", self.columns.index(key)))
            reason = reason.when(key_value.isNull() | (key_value == ""), f"no_{key}")
        parsed = with_column_no_pushdown(
            data_lines, "fields", F.when(width.isNotNull(), csv_fields("line"))
        )
        self._lines = parsed.withColumns(
            {"reason": reason, "field_count": F.array_size(fields)}
        )

    @classmethod
    def with_all_columns(
        cls, lines: DataFrame, key: str | None = None
    ) -> ParsedExtracts:
        """Parse the registry columns plus any additional columns found in a valid header."""
        return cls(lines, collect_column_names(parse_valid_headers(lines)), key)

    def values(self) -> DataFrame:
        """Return valid lines with their ``values`` in ``columns`` order, using null for columns the file lacks."""
        valid = with_column_no_pushdown(
            self._lines.filter("reason IS NULL"), "values", F.expr(_VALUES_SQL)
        )
        return valid.select("file_name", "line_no", "values")

    def rejects(self) -> DataFrame:
        """Return rejected lines unchanged, with the first ``reason`` that applies and their ``field_count``."""
        return self._lines.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)

    def values_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`values` and :meth:`rejects` from a single pass that parses each line once."""
        output_exprs = {
            "values": f"if(reason IS NULL, {_VALUES_SQL}, NULL)",
            "line": "if(reason IS NULL, NULL, line)",
        }
        projected = self._lines.withColumns(
            {name: F.expr(sql) for name, sql in output_exprs.items()}
        )
        parsed = materialize(projected.select(*REJECT_COLUMNS, "values"))
        valid = parsed.filter("reason IS NULL").select("file_name", "line_no", "values")
        return valid, parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)

    def records_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Return valid records and rejects. Each field becomes a string column, null if empty or missing."""
        valid, rejects = self.values_and_rejects()
        names = (quoted(stored_name(name)) for name in self.columns)
        column_exprs = (
            f"nullif(get(values, {index}), '') AS {name}"
            for index, name in enumerate(names)
        )
        return valid.selectExpr("file_name", "line_no", *column_exprs), rejects
