"""Extract the article from each web page using a wrapper inferred from all pages of its host.

The wrapper identifies the host's template text, the slots that hold mostly links, and the location
of the main content, even when a page's article is shorter than its adverts. Markup that labels an
element as a menu, advert, comment or similar is also used to remove boilerplate, since those
elements can vary between pages just as the article does.
"""

import itertools
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import (
    broadcast_or_salted_join,
    make_arrow_udf,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from goalsheet.llm.markup import parse_page, remove_boilerplate
from goalsheet.llm.regions import extract_article_blocks
from goalsheet.llm.wrappers import Pattern, build_page_wrapper
from goalsheet.session import add_library_to_worker_path

_WRAPPER_SCHEMA = "host string, wrapper string"
_HOSTS_PER_BATCH = 500
# Salt buckets for pre-merging a host's partial wrappers (one per input task) before the final merge.
_MERGE_FAN_IN = 64
# Target number of pages per host in each task when the join with the wrappers needs a shuffle.
_PAGES_PER_TASK = 5000


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def extract_page_text(wrapper: Pattern | None, html: str | None) -> str:
    """Return a page's article blocks in document order, separated by blank lines."""
    return "\n\n".join(
        extract_article_blocks(wrapper, remove_boilerplate(parse_page(html)))
    )


def page_wrapper(html: str | None) -> Pattern:
    """Build the wrapper for a single page.

    The article is fingerprinted by its titles and longest text, so duplicate pages count once.
    """
    page = remove_boilerplate(parse_page(html))
    titles = [node.text for node in page.walk() if node.label.tag in ("h1", "h2")]
    longest_text = max((node.text for node in page.walk()), key=len)
    return build_page_wrapper(
        page, zlib.crc32("".join([*titles, longest_text]).encode())
    )


def _wrappers_to_batch(wrappers: dict[str, Pattern]) -> pa.RecordBatch:
    columns = [list(wrappers), [wrapper.to_json() for wrapper in wrappers.values()]]
    return pa.record_batch(
        [pa.array(column, pa.string()) for column in columns], ["host", "wrapper"]
    )


def _iter_host_values(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for host, value in zip(*batch.columns):
            yield host.as_py(), value.as_py()


def _learn_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally merge a partition's pages into partial wrappers keyed by host."""
    wrappers = {}
    for host, html in _iter_host_values(batches):
        wrapper = page_wrapper(html)
        if not wrapper.children:
            continue
        if host in wrappers:
            wrappers[host].merge(wrapper)
        wrappers.setdefault(host, wrapper)
        if len(wrappers) >= _HOSTS_PER_BATCH:
            yield _wrappers_to_batch(wrappers)
            wrappers = {}
    yield _wrappers_to_batch(wrappers)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each host's partial wrappers. The input must be sorted by host."""
    wrappers = {}
    for host, rows in itertools.groupby(
        _iter_host_values(batches), key=lambda row: row[0]
    ):
        partials = (Pattern.from_json(wrapper_json) for _, wrapper_json in rows)
        wrappers[host] = wrapper = next(partials)
        for other in partials:
            wrapper.merge(other)
        if len(wrappers) >= _HOSTS_PER_BATCH:
            yield _wrappers_to_batch(wrappers)
            wrappers = {}
    yield _wrappers_to_batch(wrappers)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON-serialized ``wrapper`` per ``host`` from the ``url`` and ``html`` of all pages.

    Pages are aligned map-side, so only wrappers are shuffled.
    """
    add_library_to_worker_path(pages.sparkSession)
    pages = pages.select(
        extract_host("url").alias("host"), F.make_valid_utf8("html").alias("html")
    )
    wrappers = pages.mapInArrow(_learn_wrappers, _WRAPPER_SCHEMA)
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_FAN_IN))
    for partition_keys in (["host", salt], ["host"]):
        repartitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = repartitioned.mapInArrow(_merge, _WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article as a ``text`` column, replacing any existing column of that name.

    ``wrappers`` are inferred from ``pages`` if not provided. Character references are decoded and
    whitespace within a block is collapsed to a single space. Pages that are null, empty or have no
    article get an empty string, and there is no limit on page length or nesting depth. Ties between
    candidate article bodies go to the first. Pages without a host share one wrapper. Duplicate
    pages are all returned and do not cause their article to be classified as template text. Empty
    input returns no rows.
    """
    wrappers = (
        materialize_and_clean_shuffle(infer_wrappers(pages))
        if wrappers is None
        else wrappers
    )
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    wrappers = wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)

    def extract_batch(wrapper_jsons: pa.Array, htmls: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(maxsize=128)(
            lambda text: text and Pattern.from_json(text)
        )
        texts = (
            extract_page_text(parse_wrapper(w.as_py()), html.as_py())
            for w, html in zip(wrapper_jsons, htmls)
        )
        return pa.array(texts, pa.string())

    text = make_arrow_udf(extract_batch, "string")(
        wrapper_col, F.make_valid_utf8("html")
    )
    pages = pages.withColumn(host_col, extract_host("url"))
    row_bytes = F.octet_length(host_col) + F.octet_length(wrapper_col)
    joined = broadcast_or_salted_join(
        pages, wrappers, [host_col], row_bytes, "left", _PAGES_PER_TASK
    )
    return joined.withColumn("text", text).drop(host_col, wrapper_col)
