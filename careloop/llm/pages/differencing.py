"""Remove boilerplate by pairing pages by URL and dropping the lines they share."""

import json
import zlib
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    substring,
)

from careloop.llm.adjacent import range_partition_with_overlap
from careloop.llm.execution import KERNEL_BATCH_BYTES, map_texts
from careloop.llm.pages.alignment import longest_common_subsequence
from careloop.llm.pages.lines import FURNITURE, PROSE, Line, extract_visible_lines

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#\s]*)([^#]*)"
# Pages are sorted by an address prefix of this length, which limits the size of the range partition boundaries.
_MAX_ADDRESS_CHARS = 512
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "paired_page_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    address: str
    is_own: bool
    lines: list[Line]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article, one block per line: page_id, url, text, paired_page_id and n_shared_lines.

    Each page is paired with the page on the same host whose URL path is nearest. Of its two neighbours in
    path order, the one with the longer common prefix is chosen unless it is a duplicate. Their lines are
    aligned by longest common subsequence, and shared lines are removed as part of the site template.

    Two markup rules refine the diff. Menus, adverts and comments vary between pages, so lines marked as
    boilerplate are removed even if they are not shared. Articles quote each other, so a shared line is
    kept if it is a plain paragraph inside the article element or lies between two kept lines of its group.

    Pages with no host, or no other page on their host, are filtered by markup only. Null html produces
    empty text. Null ids and duplicate rows each produce an output row, and other columns are ignored.

    Pages are parsed once, and their compressed lines are range-partitioned by URL in a single shuffle.
    Each task uses a sliding window of three pages, so a host can have any number of pages.
    """
    host, path = (
        coalesce(regexp_extract(make_valid_utf8("url"), _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    address = concat_ws(
        " ",
        substring(concat(lower(host), lit(" "), path), 1, _MAX_ADDRESS_CHARS),
        "page_id",
    )
    parsed_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        address.alias("address"),
        map_texts(lambda: _extract_compressed_lines, "binary", "html").alias("lines"),
    )
    return (
        range_partition_with_overlap(parsed_df, "address")
        .sortWithinPartitions("range", "side", "address", "lines")
        .mapInArrow(
            _extract_page_batches,
            "page_id long, url string, text string, paired_page_id long, n_shared_lines long",
        )
    )


def select_content_lines(lines: list[Line], shared_indices: set[int]) -> list[str]:
    """Return the text of a page's content lines, given the indices of the lines it shares with its paired page."""
    first_unique, last_unique = {}, {}
    for i, line in enumerate(lines):
        if line.role != FURNITURE and i not in shared_indices:
            first_unique.setdefault(line.group, i)
            last_unique[line.group] = i

    def is_content(i: int, line: Line) -> bool:
        in_unique_span = (
            first_unique.get(line.group, i) <= i <= last_unique.get(line.group, -1)
        )
        return line.role == PROSE or (line.role != FURNITURE and in_unique_span)

    return [line.text for i, line in enumerate(lines) if is_content(i, line)]


def _extract_compressed_lines(html: pa.Array) -> pa.Array:
    as_json = (
        json.dumps(extract_visible_lines(page), ensure_ascii=False)
        for page in html.to_pylist()
    )
    return pa.array(
        [zlib.compress(lines.encode(), 1) for lines in as_json], pa.binary()
    )


def _extract_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prev_page = page = None
    results, buffered_chars = [], 0
    for next_page in chain(_deserialize_pages(batches), [None]):
        if page and page.is_own:
            results.append(_diff_page(page, prev_page, next_page))
            buffered_chars += len(results[-1]["text"]) + _MAX_ADDRESS_CHARS
        if buffered_chars > KERNEL_BATCH_BYTES or next_page is None:
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)
            results, buffered_chars = [], 0
        prev_page, page = page, next_page


def _deserialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for row in batch.to_pylist():
            lines = [Line(*line) for line in json.loads(zlib.decompress(row["lines"]))]
            host = row["address"].partition(" ")[0]
            yield _Page(
                row["page_id"], row["url"], host, row["address"], not row["side"], lines
            )


def _diff_page(page: _Page, prev_page: _Page | None, next_page: _Page | None) -> dict:
    # The ranges wrap around, so check the sort order to avoid pairing the last page with the first.
    neighbours = [prev_page] if prev_page and prev_page.address <= page.address else []
    neighbours += [next_page] if next_page and next_page.address >= page.address else []
    paired_page_id, shared_indices = None, set()
    for other in sorted(
        neighbours, key=lambda other: -len(commonprefix([other.address, page.address]))
    ):
        if page.host and other.host == page.host:
            lcs_indices = set(
                longest_common_subsequence(
                    [line.text for line in page.lines],
                    [line.text for line in other.lines],
                )
            )
            if not _is_duplicate_page(page.lines, lcs_indices):
                paired_page_id = other.page_id
                shared_indices = lcs_indices
                break
    text = "\n".join(select_content_lines(page.lines, shared_indices))
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": text,
        "paired_page_id": paired_page_id,
        "n_shared_lines": len(shared_indices),
    }


def _is_duplicate_page(lines: list[Line], shared_indices: set[int]) -> bool:
    """Return whether the headlines and longest content line are shared, or all content if there is no headline."""
    content_indices = [i for i, line in enumerate(lines) if line.role != FURNITURE]
    headline_indices = [i for i in content_indices if lines[i].is_headline]
    required_indices = (
        [*headline_indices, max(content_indices, key=lambda i: len(lines[i].text))]
        if headline_indices
        else content_indices
    )
    return shared_indices.issuperset(required_indices)
