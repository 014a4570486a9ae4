"""Access to the jobs' input data folder.

Each of its ten tables is either a table of that name created by ``load_sources``, or a Parquet file
or folder named ``<table>.parquet``. A job requires only the tables it uses.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careatlas.columns import REGISTRY_COLUMNS
from careatlas.operators.changes import upsert_and_flag_deactivated
from careatlas.operators.geography import (
    CENSUS_MEASURES,
    POPULATION,
    RATIO_COLUMNS,
    Geography,
)
from careatlas.operators.schema import InvalidInput
from careatlas.storage.paths import get_path_fingerprint, join_path, exists
from careatlas.storage.table import Table


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLE_SCHEMAS = {
    "providers": _string_columns(*REGISTRY_COLUMNS),
    "provider_updates": {
        "update_id": "bigint",
        "file_date": "date",
        "received_at": "timestamp_ntz",
        **_string_columns(*REGISTRY_COLUMNS),
    },
    "deactivations": {
        **_string_columns("npi", "deactivation_date"),
        "received_at": "timestamp_ntz",
    },
    "extract_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "taxonomy_codes": _string_columns(
        "code", "grouping", "classification", "specialization"
    ),
    "zip_county": _string_columns(
        "zip", "county", "usps_zip_pref_state", *RATIO_COLUMNS
    ),
    "county_names": _string_columns("fipscounty", "countyname_fips"),
    "county_census": _string_columns(POPULATION, "state", "county"),
    "county_measures": _string_columns("state", "county", *CENSUS_MEASURES.values()),
    "census_responses": {
        "response_id": "bigint",
        "survey_year": "int",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
}

GEOGRAPHY_TABLES = ("zip_county", "county_census", "county_names")

# A crosswalk may omit these columns. The few jobs that use them then fail with an unresolved column error.
OPTIONAL_COLUMNS = ("usps_zip_pref_state", *RATIO_COLUMNS)

# Landing tables for incoming files. Streaming jobs read them as plain Parquet.
LANDED = ("provider_updates", "deactivations", "extract_lines")


def declared_schema(table: str) -> str:
    """Return a table's expected schema as DDL. The stored table may have additional columns."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in TABLE_SCHEMAS[table].items()
    )


@functools.lru_cache(maxsize=256)
def _infer_schema(
    spark: SparkSession, path: str, files_differ: bool, stamp: tuple[int, ...]
) -> StructType:
    """Infer the Parquet schema at ``path``. This runs a Spark job, so the result is cached until ``stamp`` changes."""
    return spark.read.parquet(path, mergeSchema=files_differ).schema


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables in a data folder, rejecting any that is missing a required column."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's plain Parquet path."""
        return join_path(self.folder, f"{table}.parquet")

    def landing_path(self, table: str) -> str:
        """Return :meth:`path` for landing or streaming files. Raise if a loaded table would shadow those files."""
        if self._loaded(table).loads():
            raise InvalidInput(
                f"{table} in {self.folder} was made by a load, so it cannot also take landed files"
            )
        return self.path(table)

    def read(self, table: str) -> DataFrame:
        """Read only a table's declared columns, for jobs that derive results from them."""
        df = self.read_as_stored(table)
        declared_columns = [name for name in TABLE_SCHEMAS[table] if name in df.columns]
        return (
            df if df.columns == declared_columns else df.selectExpr(*declared_columns)
        )

    def read_as_stored(self, table: str) -> DataFrame:
        """Read all of a table's columns, for jobs that store, export or compare whole records."""
        loaded_table = self._loaded(table)
        path = self.path(table)
        parquet_exists = exists(self.spark, path)
        if loaded_table.loads():
            if parquet_exists and table in LANDED:
                raise InvalidInput(
                    f"{table} is both loaded and landed in {self.folder}; one of the two has to go"
                )
            df = loaded_table.read()
        elif parquet_exists:
            schema = _infer_schema(
                self.spark,
                path,
                table in LANDED,
                get_path_fingerprint(self.spark, path),
            )
            df = self.spark.read.schema(schema).parquet(path)
        else:
            raise InvalidInput(f"{self.folder} has no table {table}")
        missing_optional = set(OPTIONAL_COLUMNS) - set(df.columns)
        expected = {
            (name, dtype)
            for name, dtype in TABLE_SCHEMAS.get(table, {}).items()
            if name not in missing_optional
        }
        if missing := sorted(expected - set(df.dtypes)):
            raise InvalidInput(f"{table} in {self.folder} lacks the columns {missing}")
        return df

    def edition(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever any of the tables' files change. Only file metadata is read."""
        paths = [
            path
            for table in tables
            for path in self._loaded(table).loads().values() or [self.path(table)]
        ]
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        digest = files.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]
        return f"edition_{digest}"

    def geography(self) -> Geography:
        """Build a :class:`Geography` from the three lookup tables that map ZIP codes to counties."""
        return Geography(*map(self.read, GEOGRAPHY_TABLES))

    def current_registry(self) -> DataFrame:
        """Return the extract with every weekly update applied and deactivated providers flagged."""
        return upsert_and_flag_deactivated(
            self.read("providers"),
            self.read("provider_updates"),
            self.read("deactivations"),
        )

    def _loaded(self, table: str) -> Table:
        return Table(self.spark, join_path(self.folder, table))
