"""Main text extraction from web pages, using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long teaser can outscore the short article next to it.
Hosts generate their pages from a few templates, so the path that scores best on most pages also
locates the short article. Likewise, a block with identical text inside different articles is
treated as template boilerplate.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.html_pages import Page, key_of
from fitwright.llm.tasks import Columns, Rows, map_texts, checkpoint_to_storage
from fitwright.operators.lookups import lookup
from fitwright.operators.ordering import top_k_per_group

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Maximum candidate paths per page. A page votes for its top path and against the rest.
_MAX_VOTE_PATHS = 8
_VOTE_SCHEMA = (
    "host string, path string, vote int, checksum bigint, article_size bigint"
)


def vote_on_paths(
    pages: DataFrame, max_paths: int = 16, min_votes: int = 2
) -> DataFrame:
    """Select each host's content and boilerplate paths by voting across its pages.

    Returns one row per host with a consensus: host, `paths` (highest support first) and `boxes`.

    A content path is selected if it is the top container on at least `min_votes` pages and on a
    majority of the pages where it is a candidate. `boxes` holds boilerplate paths inside the top
    containers: their text is constant and they appear on more than `min_votes` pages. Each list is
    limited to the top `max_paths` by vote count.
    """
    host_pages = _with_host(pages).filter("host != ''").select("host", "html")
    votes = map_texts(host_pages, _compute_path_votes, _VOTE_SCHEMA, text="html")
    is_box = F.col("checksum").isNotNull().alias("is_box")
    path_stats = votes.groupBy("host", "path", is_box).agg(
        F.sum("vote").alias("votes"),
        (F.sum("vote") / (F.count("*") + 1)).alias("support"),
        (F.min("checksum") == F.max("checksum")).alias("is_constant"),
        (F.min("article_size") < F.max("article_size")).alias("articles_differ"),
    )
    consensus_paths = path_stats.filter(
        f"if(is_box, votes > {min_votes} and is_constant and articles_differ,"
        f" votes >= {min_votes} and support >= 0.5)"
    )
    order_by = [F.desc("votes"), "path"]
    consensus_paths = top_k_per_group(
        consensus_paths, ["host", "is_box"], order_by, max_paths, "rank"
    )

    def collect_ranked_paths(condition: Column) -> Column:
        entry = F.when(condition, F.struct("support", "votes", "path"))
        return F.sort_array(F.collect_list(entry), asc=False)["path"]

    return consensus_paths.groupBy("host").agg(
        collect_ranked_paths(~F.col("is_box")).alias("paths"),
        collect_ranked_paths(F.col("is_box")).alias("boxes"),
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main article text from each page.

    Returns one row per page with page_id, url, text, the source `path` and a `by_consensus` flag.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines. An HTML line break also ends a block.

    Extraction uses the host's first consensus path that has text on the page, falling back to the
    page's top-scoring container. Pass `host_paths` to reuse a `vote_on_paths` result. Votes are
    aggregated map-side before the shuffle, so large hosts do not cause skew.

    Null html is treated as empty and produces empty text. Pages with no host in their url are
    scored in isolation. Duplicate rows each vote and get the same text, and a null page_id is
    passed through. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    consensus_paths = (
        checkpoint_to_storage(vote_on_paths(pages))
        if host_paths is None
        else host_paths
    )
    pages_with_paths = lookup(_with_host(pages), consensus_paths, "host").drop("host")
    schema = (
        "page_id bigint, url string, text string, path string, by_consensus boolean"
    )
    return map_texts(pages_with_paths, _extract_text_batch, schema, text="html")


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        url.alias("url"),
        F.nvl(html, F.lit("")).alias("html"),
        F.nvl(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("")).alias("host"),
    )


def _parse_pages(rows: Rows) -> Iterator[Page]:
    """Parse each row's HTML, replacing invalid UTF-8 bytes with U+FFFD."""
    for html_bytes in rows["html"].cast(pa.large_binary()).to_pylist():
        yield Page(html_bytes.decode(errors="replace"))


def _compute_path_votes(rows: Rows) -> Columns:
    votes = []
    for host, page in zip(rows["host"].to_pylist(), _parse_pages(rows), strict=True):
        containers = page.containers()
        container_by_path = {container.path_key: container for container in containers}
        for rank, container in enumerate(
            islice(container_by_path.values(), _MAX_VOTE_PATHS)
        ):
            votes.append((host, container.path, int(rank == 0), None, None))
        for best in containers[:1]:
            blocks = page.boxes_in(best)
            votes += [
                (host, block.path, 1, checksum, best.n_prose)
                for block, checksum in blocks
            ]
    column_names = ("host", "path", "vote", "checksum", "article_size")
    return {name: [vote[i] for vote in votes] for i, name in enumerate(column_names)}


def _extract_text_batch(rows: Rows) -> Columns:
    result = {"text": [], "path": [], "by_consensus": []}
    path_columns = (rows[name].to_pylist() for name in ("paths", "boxes"))
    for content_paths, boilerplate_paths, page in zip(
        *path_columns, _parse_pages(rows), strict=True
    ):
        containers = page.containers()
        path_keys = {container.path_key for container in containers}
        consensus_path = next(
            (path for path in content_paths or () if key_of(path) in path_keys), None
        )
        path = consensus_path or (containers[0].path if containers else None)
        result["text"].append(
            page.text_at(path, boilerplate_paths or ()) if path else ""
        )
        result["path"].append(path)
        result["by_consensus"].append(consensus_path is not None)
    return {"page_id": rows["page_id"], "url": rows["url"], **result}
