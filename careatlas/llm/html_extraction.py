"""Main text extraction from web pages using wrapper induction.

Pages are parsed map-side, so compact trees are shuffled by host instead of raw HTML. Pages from the same host are
then aligned in cohorts: anything constant across a cohort is template, and anything that varies is content.
Every page belongs to exactly one cohort, so there is no sampling and large hosts are spread across many tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.columns import decode_utf8, pack_rows, apply_text_kernel, unpack_rows
from careatlas.llm.page_trees import serialize_page, deserialize_page
from careatlas.llm.wrappers import Wrapper

URL_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# Hosts are salted into slices of about this many cohorts. Only the largest are salted, which bounds the broadcast
# size; any other host has under 1/100,000 of the pages and streams through a single task, one cohort at a time.
COHORTS_PER_SLICE = 4
MAX_SLICED_HOSTS = 100_000

# A cohort is flushed early once the buffered serialized trees exceed this size.
COHORT_BYTES = 16 * 1024 * 1024


def extract_main_text(
    pages: DataFrame, ties: Sequence[str] = (), cohort_pages: int = 32
) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted main ``text``. The host is parsed from ``url``.

    The text contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. It excludes the host's template, link lists, anything outside the template's content slot,
    and elements marked up as menus, ads, forms, comments or similar boilerplate.

    Null or empty pages yield an empty string, and pages are never truncated. No template is detected for a page that
    has no host or is the only page on its host, since there is nothing to align it with. Duplicate pages do not
    count as evidence of a template either, and are distributed across tasks by the tie-breaker columns in ``ties``.
    All rows are preserved, including duplicates, any existing ``text`` column is replaced, and empty input yields
    empty output. The result does not depend on input order or partitioning.
    """
    if cohort_pages < 1:
        raise ValueError("A cohort needs at least one page")
    host = F.nullif(F.lower(F.regexp_extract("url", URL_HOST_PATTERN, 1)), F.lit(""))
    host_hash = F.when(host.isNotNull(), F.xxhash64(host))
    num_slices = F.ceil(F.count("*") / (COHORTS_PER_SLICE * cohort_pages)).alias(
        "slices"
    )
    large_hosts = (
        pages.groupBy(host_hash.alias("site")).agg(num_slices).filter("slices > 1")
    )
    large_hosts = large_hosts.orderBy(F.desc("slices"), "site").limit(MAX_SLICED_HOSTS)

    page_hash = F.xxhash64("url", "html", *ties)
    trees = pack_rows(
        pages,
        site=host_hash,
        turn=page_hash,
        tree=apply_text_kernel(_serialize_pages, "html", "binary"),
    )
    salted_key = F.expr(
        "if(site IS NULL, turn, xxhash64(site, pmod(turn, coalesce(slices, 1))))"
    )
    payload = F.col("row").dropFields("html").alias("row")
    salted = trees.join(F.broadcast(large_hosts), "site", "left").select(
        payload, salted_key.alias("group"), "turn", "tree"
    )
    shuffled = salted.repartition("group").sortWithinPartitions("group", "turn")
    schema = salted.select("row", F.lit("").alias("text")).schema
    return unpack_rows(
        shuffled.mapInArrow(
            partial(_extract_text_batches, cohort_pages=cohort_pages), schema
        ),
        "text",
    )


def _serialize_pages(pages: list[bytes]) -> pa.Array:
    return pa.array([serialize_page(html) for html in decode_utf8(pages)], pa.binary())


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    """Extract each page's main text. Cohorts may span batches, so a batch is buffered until all its texts are ready."""
    pending_batches, texts = deque(), []

    def iter_trees() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            pending_batches.append(batch["row"])
            yield from zip(batch["group"].to_pylist(), batch["tree"].to_pylist())

    for cohort in _iter_cohorts(iter_trees(), cohort_pages):
        pages = [deserialize_page(tree) for tree in cohort]
        texts += map(Wrapper(pages).main_text, pages)
        while pending_batches and len(texts) >= (num_rows := len(pending_batches[0])):
            yield pa.record_batch(
                {
                    "row": pending_batches.popleft(),
                    "text": pa.array(texts[:num_rows], pa.string()),
                }
            )
            del texts[:num_rows]


def _iter_cohorts(
    trees: Iterator[tuple[int, bytes]], cohort_pages: int
) -> Iterator[list[bytes]]:
    """Split each group into cohorts of ``cohort_pages`` pages.

    The last cohort includes the remainder to avoid an undersized cohort. ``COHORT_BYTES`` can force an early flush.
    """
    for _, group in groupby(trees, key=itemgetter(0)):
        buffer = []
        for _, tree in group:
            buffer.append(tree)
            if len(buffer) == 2 * cohort_pages or sum(map(len, buffer)) > COHORT_BYTES:
                yield buffer[:cohort_pages]
                del buffer[:cohort_pages]
        if buffer:
            yield buffer
