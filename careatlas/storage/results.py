"""Outputs that are recomputed on each run: plain Parquet tables and CSV exports that any tool can read.

A result only ever replaces a previous result. A sibling marker file claims the output directory before the first
write, and a directory that is unclaimed or contains unrelated files is never modified. New results are written to
a staging directory and moved into place only once complete. The previous result is archived under
``.<name>.earlier`` rather than deleted.

A result can be tagged with the version of its inputs (``edition``). If the version is unchanged and no output
files are missing, a rerun reads the existing result instead of rewriting it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.records import format_csv_record
from careatlas.functions.text import quoted
from careatlas.sources.csv_files import read_text_csv
from careatlas.storage.paths import (
    join_path,
    count_names,
    exists,
    is_file,
    list_names,
    make_temporary_folder,
    move,
    touch,
)

# RFC 4180 with minimal quoting. By default Spark escapes quotes with a backslash and trims values.
CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files that a completed or interrupted Spark write leaves in its output directory.
SPARK_OUTPUT_PATTERNS = ("part-*", "_SUCCESS", ".*.crc", "_temporary")

# The version marker is an empty file in the output directory. The leading underscore makes readers skip it.
VERSION_MARKER_PREFIX = "_made_from-"


@dataclass(frozen=True)
class StagedResult:
    """A result that has been fully written to the staging ``folder`` but not yet published to ``path``."""

    spark: SparkSession
    folder: str
    path: str
    reader: Callable[[str], DataFrame]

    def publish(self, edition: str | None = None) -> StagedResult:
        """Replace the previous result with this one, adding a version marker if ``edition`` is given."""
        if edition is not None:
            touch(self.spark, _version_marker_path(self.spark, self.folder, edition))
        publish_folder(self.spark, self.folder, self.path)
        return self

    def read_back(self) -> DataFrame:
        """Read the published result."""
        return self.reader(self.path)


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}.{suffix}")


def staging_folder(spark: SparkSession, path: str) -> str:
    """Return a unique staging path next to ``path``. Output from failed writes is removed on application exit."""
    return join_path(
        make_temporary_folder(
            spark, _hidden_sibling_path(path, f"staging-{uuid.uuid4().hex}")
        ),
        "rows",
    )


def publish_folder(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Move a completed staging directory to ``path``, archiving any existing contents in a sibling directory."""
    if exists(spark, path):
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        move(spark, path, join_path(_hidden_sibling_path(path, "earlier"), timestamp))
    move(spark, staging_dir, path)


def _claim_output_path(
    spark: SparkSession, path: str, subdir_patterns: list[str]
) -> None:
    is_claimed = is_file(spark, marker_path := _hidden_sibling_path(path, "result"))
    patterns = ",".join(
        [*SPARK_OUTPUT_PATTERNS, f"{VERSION_MARKER_PREFIX}*", *subdir_patterns]
    )
    owned_count = count_names(spark, path, "{" + patterns + "}") if is_claimed else 0
    if count_names(spark, path) > owned_count:
        raise FileExistsError(
            f"{path} holds something other than an earlier result, so it is not replaced"
        )
    if not is_claimed:
        touch(spark, marker_path)


def _version_marker_path(spark: SparkSession, directory: str, edition: str) -> str:
    return join_path(
        directory,
        f"{VERSION_MARKER_PREFIX}{edition}-{count_names(spark, directory, '[!._]*')}",
    )


def _is_current(spark: SparkSession, path: str, edition: str | None) -> bool:
    return edition is not None and is_file(
        spark, _version_marker_path(spark, path, edition)
    )


def store(rows: DataFrame, path: str, edition: str | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table, replacing any previous result, and return the stored table."""
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema).parquet
    _claim_output_path(spark, path, [])
    if not _is_current(spark, path, edition):
        rows.write.parquet(staging_dir := staging_folder(spark, path))
        StagedResult(spark, staging_dir, path, reader).publish(edition)
    return reader(path)


def stage_csv(
    rows: DataFrame,
    path: str,
    folder_per: str | None = None,
    crlf: bool = False,
    keep_empty: bool = False,
) -> StagedResult:
    """Stage ``rows`` as CSV files with headers, to be published at ``path``.

    Nulls are written as empty fields, as are empty strings unless ``keep_empty`` quotes them. Quotes, commas, line
    breaks and surrounding whitespace are preserved. ``folder_per`` names a column to partition the output by. Line
    endings are LF, or CRLF if ``crlf`` is set, which cannot be combined with the other two options.
    """
    if crlf and (folder_per or keep_empty):
        raise ValueError("An export with CRLF line ends takes no other option")
    spark = rows.sparkSession
    _claim_output_path(spark, path, [f"{folder_per}=*"] if folder_per else [])
    staging_dir = staging_folder(spark, path)
    if crlf:
        _write_with_crlf(rows, staging_dir)
    else:
        # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
        writer = (
            rows.hint("rebalance", folder_per).write.partitionBy(folder_per)
            if folder_per
            else rows.write
        )
        writer.options(
            **CSV_DIALECT, **CSV_WRITE_OPTIONS, emptyValue='""' if keep_empty else ""
        ).csv(staging_dir)
    return StagedResult(
        spark,
        staging_dir,
        path,
        partial(_read_export, like=rows, crlf=crlf, keep_empty=keep_empty),
    )


def _read_export(path: str, like: DataFrame, crlf: bool, keep_empty: bool) -> DataFrame:
    spark = like.sparkSession
    if crlf:
        typed_columns = (
            F.col(quoted(field.name)).cast(field.dataType) for field in like.schema
        )
        return read_text_csv(spark, path).select(*typed_columns)
    # Spark also reads quoted empty strings as null unless nullValue is set to something else.
    null_options = {"nullValue": uuid.uuid4().hex} if keep_empty else {}
    reader = spark.read.schema(like.schema).options(
        **CSV_DIALECT, **null_options, multiLine="true"
    )
    return reader.csv(path, mode="FAILFAST").selectExpr(*map(quoted, like.columns))


def _write_with_crlf(rows: DataFrame, output_dir: str) -> None:
    """Write CRLF-terminated CSV lines manually, as Spark's CSV writer would also convert line breaks inside values."""
    spark = rows.sparkSession
    header = format_csv_record(map(F.lit, rows.columns))
    records = rows.select(
        F.explode(
            F.array(format_csv_record(F.col(quoted(name)) for name in rows.columns))
        ).alias("record")
    )
    # The low 33 bits of this id are the row index within a task, and each task writes one file. Without the explode
    # above, the optimizer would assign ids to a local relation before its rows are distributed to tasks.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    lines = records.select(F.concat_ws("\r\n", F.when(is_first_row, header), "record"))
    lines.write.option("maxRecordsPerFile", 0).text(output_dir, lineSep="\r\n")
    if spark.read.text(output_dir).isEmpty():
        spark.range(0, 1, 1, 1).select(header).write.mode("append").text(
            output_dir, lineSep="\r\n"
        )
    for name in list_names(spark, output_dir):
        if name.endswith(".txt"):
            move(
                spark,
                join_path(output_dir, name),
                join_path(output_dir, f"{name.removesuffix('.txt')}.csv"),
            )


def export_csv(
    rows: DataFrame,
    path: str,
    folder_per: str | None = None,
    crlf: bool = False,
    keep_empty: bool = False,
    edition: str | None = None,
) -> DataFrame:
    """Stage ``rows`` with :func:`stage_csv`, publish them over any previous export, and read the export back."""
    if not _is_current(rows.sparkSession, path, edition):
        stage_csv(rows, path, folder_per, crlf, keep_empty).publish(edition)
    return _read_export(path, rows, crlf, keep_empty)
