"""Helpers for building small test corpora. All prose is synthetic and generated from syllables."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT, NUMBER = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": NUMBER,
            "text": TEXT,
            "lang": TEXT,
            "source": TEXT,
            "n_chars": NUMBER,
        }
    ),
    "labels": pa.schema({"doc_id": NUMBER, "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": NUMBER, "text": TEXT}),
    "pages": pa.schema({"page_id": NUMBER, "url": TEXT, "html": TEXT}),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "sch ung keit ein ver ge ber pf tz ü ö ä lich zu au".split(),
    "ru": "ов на ст то но ен ра во ко ро пр ли".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row position turn lane rank count first low high member fingerprint leader leads group site slices tree label "
    "counts words lines fences blob holder content more score"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (9005, generate_text(9005, 60), "en", "web")
    return [
        (9000, None, None, None),
        (9001, "", "en", "web"),
        (9002, " \t\r\n\x0b\x0c ", "en", None),
        (9003, generate_text(9003, 200_000), None, "web"),
        (9004, "İ ß \U0001f600 é   \x00   \x1c 中文", "en", "web"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(9006, 60), "en", "web"),
        (None, generate_text(9007, 60), "en", "web"),
        (None, None, None, None),
    ]


def table(name: str, rows: Iterable[Sequence[object]]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema."""
    return spark.createDataFrame(table("documents", rows))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence[object]]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    corpus_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, name: str) -> list[tuple]:
    """Read a corpus table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(corpus_dir, f"{name}.parquet"), columns=SCHEMAS[name].names
            )
            .to_pydict()
            .values()
        )
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's, each set to its own name, plus a map column."""
    literal_columns = [
        F.lit(name).alias(name)
        for name in (*CONFLICTING_COLUMNS, "a.b `c`", *extra_names)
    ]
    return df.select(
        "*", *literal_columns, F.create_map(F.lit(1), F.lit(2)).alias("notes")
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged in the first row."""
    row = result_df.first()
    assert all(row[name] == name for name in (*CONFLICTING_COLUMNS, "a.b `c`")) and row[
        "notes"
    ] == {1: 2}


def fold(doc_id: int, num_folds: int) -> int:
    """Return the hash-based fold index for a document ID."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
