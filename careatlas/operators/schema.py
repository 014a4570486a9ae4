"""Schema normalization and validation for input tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from careatlas.functions.text import clean_name, quoted

# Types preserved on load. All other scalar types are stored as strings.
PRESERVED_TYPES = (
    LongType,
    IntegerType,
    DoubleType,
    BooleanType,
    TimestampType,
    TimestampNTZType,
)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType, UserDefinedType)


class InvalidInput(ValueError):
    """Raised when an input fails validation."""


def clean_names(raw_names: Sequence[str]) -> list[str]:
    """Normalize column names, raising an error if any collide after normalization."""
    names = [clean_name(name) for name in raw_names]
    name_counts = Counter(names)
    collisions = [raw for raw, name in zip(raw_names, names) if name_counts[name] > 1]
    if collisions:
        raise InvalidInput(f"Column names collide once cleaned: {collisions}")
    return names


def clean_column_names(df: DataFrame) -> DataFrame:
    """Return ``df`` with normalized column names."""
    return df.toDF(*clean_names(df.columns))


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast each column to its storage type, defaulting to string. Empty strings become null."""
    nested_fields = [
        field.simpleString()
        for field in df.schema
        if isinstance(field.dataType, NESTED_TYPES)
    ]
    if nested_fields:
        raise InvalidInput(
            f"Nested columns cannot be loaded; flatten them first: {nested_fields}"
        )
    return df.selectExpr(
        *(f"{_storage_cast_sql(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def _storage_cast_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, PRESERVED_TYPES):
        return name
    # Hex-encode binary values because they may not be valid UTF-8.
    string_sql = (
        f"hex({name})"
        if isinstance(field.dataType, BinaryType)
        else f"CAST({name} AS STRING)"
    )
    return f"nullif({string_sql}, '')"


def require_columns(df: DataFrame, names: Iterable[str], table_label: str) -> None:
    """Raise an error if any required column is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise InvalidInput(f"{table_label} lacks the columns {missing}")


def require_same_columns(
    source_schema: StructType, target_schema: StructType, table_label: str
) -> None:
    """Raise an error if the schemas differ in column names or types. Column order is ignored."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (source_schema, target_schema)
    )
    if actual != expected:
        raise InvalidInput(
            f"Columns differ from those of {table_label}: missing {sorted(expected - actual)}, new {sorted(actual - expected)}"
        )


def add_missing_columns(
    df: DataFrame, target_schema: StructType, table_label: str
) -> DataFrame:
    """Add any missing ``target_schema`` columns as nulls, raising an error on a type mismatch."""
    missing_fields = (field for field in target_schema if field.name not in df.columns)
    df = df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )
    require_same_columns(
        StructType([df.schema[name] for name in target_schema.names]),
        target_schema,
        table_label,
    )
    return df


def require_unique(df: DataFrame, key: str, table_label: str) -> None:
    """Raise an error if ``key`` has duplicate non-null values. Only the key column is read."""
    duplicates = (
        df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
    )
    examples = [row[key] for row in duplicates.orderBy(key).limit(5).collect()]
    if examples:
        raise InvalidInput(
            f"{table_label} has a repeated {key}, for example {examples}"
        )
