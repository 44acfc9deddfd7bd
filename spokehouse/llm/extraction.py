"""Extract the main text of web pages using a wrapper (template) inferred for each host."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.articles import TemplateContext, extract_article_blocks
from spokehouse.llm.batches import Batches, Rows, map_batches, map_groups, iter_tuples
from spokehouse.llm.html_blocks import parse_page
from spokehouse.llm.wrappers import TemplateNode, from_json, infer_page_wrapper, to_json
from spokehouse.session import checkpoint

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_MAX_HOSTS_IN_MEMORY = 1000
_MERGE_FAN_IN = 256


def infer_wrappers(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` (JSON), readable ``pattern`` and ``n_pages``.

    Pages are aligned map-side, so they are never shuffled. The partial wrappers are then
    merged in two stages, so a host with most of the pages does not overload a single
    task. Pages without a parseable URL share no template and are excluded.
    """
    html_df = _select_host_and_html(pages, url_column, html_column).filter(
        F.col("host") != ""
    )
    partial_df = map_batches(html_df, _align_pages, "host string, wrapper string")
    salt = F.pmod(F.spark_partition_id(), F.lit(_MERGE_FAN_IN))
    schema = "host string, wrapper string, pattern string, n_pages long"
    merged_df = map_groups(
        partial_df.withColumn("branch", salt), ["host", "branch"], _merge, schema
    )
    return map_groups(merged_df.select("host", "wrapper"), ["host"], _merge, schema)


def extract_main_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. Some are
    identified by markup; the host's wrapper identifies the rest as constant, mostly links or
    outside the site's main content container. A page without a parseable URL uses a wrapper inferred
    from that page alone. Subheadings are kept with their text, and blocks are joined by a blank line.

    A null or empty page, or one without an article, yields empty text. Pages of any length and
    depth are parsed in full. Ties between containers go to the longer one, then the earlier one.
    Duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
    """
    wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
    id_columns = pages[id_column].cast("long").alias("page_id"), pages[
        url_column
    ].alias("url")
    html_df = _select_host_and_html(pages, url_column, html_column, *id_columns)
    joined_df = html_df.join(
        checkpoint(wrappers.select("host", "wrapper")), "host", "left"
    )
    schema = "page_id long, url string, text string, n_chars long"
    return map_batches(
        joined_df.select("page_id", "url", "html", "wrapper"), _extract_articles, schema
    )


def _select_host_and_html(
    pages: DataFrame, url_column: str, html_column: str, *extra_columns
) -> DataFrame:
    host = F.coalesce(F.lower(F.regexp_extract(pages[url_column], _HOST, 1)), F.lit(""))
    return pages.select(
        host.alias("host"), pages[html_column].alias("html"), *extra_columns
    )


def _align_pages(batches: Batches) -> Rows:
    wrappers: dict[str, TemplateNode] = {}
    for host, html in iter_tuples(batches):
        wrapper = infer_page_wrapper(parse_page(html))
        if cached_wrapper := wrappers.pop(host, None):
            cached_wrapper.absorb(wrapper)
        wrappers[host] = cached_wrapper or wrapper
        if len(wrappers) > _MAX_HOSTS_IN_MEMORY:
            lru_host = next(iter(wrappers))
            yield lru_host, to_json(wrappers.pop(lru_host))
    for host, wrapper in wrappers.items():
        yield host, to_json(wrapper)


def _merge(group: pa.RecordBatch) -> Rows:
    wrappers = map(from_json, sorted(group["wrapper"].to_pylist()))
    merged = next(wrappers)
    for wrapper in wrappers:
        merged.absorb(wrapper)
    yield group["host"][0].as_py(), to_json(merged), merged.pattern(), merged.matches


def _extract_articles(batches: Batches) -> Rows:
    load_template = lru_cache(_MAX_HOSTS_IN_MEMORY)(
        lambda wrapper: TemplateContext(from_json(wrapper))
    )
    for page_id, url, html, wrapper in iter_tuples(batches):
        page = parse_page(html)
        template = (
            load_template(wrapper)
            if wrapper
            else TemplateContext(infer_page_wrapper(page))
        )
        text = "\n\n".join(extract_article_blocks(page, template))
        yield page_id, url, text, len(text)
