"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from careatlas import columns as C
from careatlas.operators import graphs, joins, moves, rows, typos
from careatlas.sources.dataset import TABLE_SCHEMAS
from careatlas.storage.table import StagedLoad

INJECTED_FAILURE_MESSAGE = "stopped by the test"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
FIELD_ALIASES = {
    "kind": C.ENTITY_TYPE_CODE,
    "replaced_by": C.REPLACEMENT_NPI,
    "org": C.LEGAL_NAME,
    "other": C.OTHER_NAME,
    "last": C.LAST_NAME,
    "first": C.FIRST_NAME,
    "middle": C.MIDDLE_NAME,
    "prefix": C.NAME_PREFIX,
    "suffix": C.NAME_SUFFIX,
    "credential": C.CREDENTIAL,
    "line_1": C.ADDRESS_LINE_1,
    "line_2": C.ADDRESS_LINE_2,
    "city": C.CITY,
    "state": C.STATE,
    "postal": C.POSTAL_CODE,
    "phone": C.PHONE,
    "registered": C.ENUMERATION_DATE,
    "updated": C.LAST_UPDATE_DATE,
}


def make_provider(
    npi: str, slots: Sequence[tuple[str | None, str | None]] = (), **fields: object
) -> dict[str, object]:
    """Build a registry row from field aliases and ``(switch, code)`` taxonomy slots. Omitted columns are null."""
    row = {
        C.NPI: npi,
        **{FIELD_ALIASES.get(name, name): value for name, value in fields.items()},
    }
    for slot, (switch, code) in enumerate(slots, start=1):
        row[C.PRIMARY_SWITCH_COLUMNS[slot]], row[C.TAXONOMY_CODE_COLUMNS[slot]] = (
            switch,
            code,
        )
    return row


def write_table(
    path: Path, table: str, records: Iterable[Mapping[str, object]]
) -> None:
    """Write records to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_folder(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write the given tables to a data folder and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def make_df(
    spark: SparkSession, column_names: str, records: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*records))))
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence[str | None]
) -> list[object]:
    """Evaluate an expression over the string column ``value`` and return one result per input value."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return df.select(expression).toArrow().column(0).to_pylist()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def read_export(folder: Path) -> list[tuple]:
    """Read a CSV export as a downstream consumer would. Return sorted records, with None for empty fields."""
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                tuple(field or None for field in fields)
                for fields in csv.reader(file, strict=True)
            ][1:]
    return sorted(records, key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [
        (
            (1,)
            if value is None
            else (0, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(one: object, other: object) -> bool:
    return (
        math.isclose(one, other)
        if isinstance(one, float) and isinstance(other, float)
        else one == other
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-scale salting, splitting and shuffle paths."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf):
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SLICE", 4)
        patch.setattr(rows, "SMALLEST_SPLIT_BYTES", 0)
        patch.setattr(graphs, "EDGES_AT_ONCE", 16)
        patch.setattr(moves, "IDS_PER_STRETCH", 16)
        patch.setattr(typos, "BLOCK_SIZE", 2)
        yield


@contextmanager
def stopping_before_publishing(*tables: str) -> Iterator[None]:
    """Inject a worst-case failure: after a load into one of ``tables`` is fully staged but before it is published."""
    original_publish = StagedLoad.publish

    def fail_or_publish(load: StagedLoad) -> DataFrame:
        if Path(load.folder).parent.name in tables:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_publish(load)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StagedLoad, "publish", fail_or_publish)
        yield


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Assert that the enclosed job raises the failure injected by :func:`stopping_before_publishing`."""
    with stopping_before_publishing(table), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
