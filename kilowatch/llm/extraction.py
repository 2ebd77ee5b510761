"""Extract article text from web pages using per-host voting on the content path.

Scoring a page in isolation is unreliable, as a long sidebar can outscore a short article. Pages on
the same host share templates, so each page votes for the tag-and-class path of its best container.
A second pass then extracts every page using the paths selected for its host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.columns import make_arrow_udf, map_texts, or_empty
from kilowatch.llm.page_layout import PageLayout
from kilowatch.operators.joins import KeyLookup
from kilowatch.workspace import materialize_as_table

# A host name has at most 253 characters.
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,253})"


def extract_articles(
    pages: DataFrame, min_share: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden
    elements are excluded. Character references are decoded, whitespace within a block is collapsed
    to a single space, and blocks are separated by a blank line.

    A page falls back to its own best container if it has none of its host's selected paths, or if
    its ``url`` is null or has no host. The text is empty if the HTML is null or has no prose, or
    if the selected container is empty.
    """
    lookup = KeyLookup(
        select_content_paths(pages, min_share, min_votes), ["host"], "pages"
    )
    packed = pages.select(_extract_host().alias("host"), F.struct("*").alias("row"))
    text = make_arrow_udf(_extract_texts, "string")(or_empty("row.html"), "paths")
    extracted = lookup.attach(packed).select(
        F.col("row").withField("text", text).alias("row")
    )
    return extracted.select("row.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def select_content_paths(
    pages: DataFrame, min_share: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and selected ``paths``, most votes first.

    Every row with prose votes for a generalised path and an exact path. The exact path separates
    containers whose classes differ only in their numbers. A path is selected if it has at least
    ``min_votes`` votes and ``min_share`` of the voting pages. Ties are broken by code point order.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_share}")
    candidates = F.posexplode_outer(
        map_texts("html", _vote_for_paths, "array<string>")
    ).alias("choice", "path")
    votes = pages.select(_extract_host().alias("host"), candidates).fillna(
        {"choice": 0}
    )
    vote_counts = materialize_as_table(
        votes.groupBy("host", "path").agg(
            F.count("*").alias("votes"), F.count_if(F.col("choice") == 0).alias("pages")
        )
    )
    is_valid_vote = F.col("path").isNotNull() & (F.col("host") != "")
    host_totals = vote_counts.groupBy("host").agg(
        F.sum("pages").alias("pages"),
        F.sum(F.when(is_valid_vote, F.col("pages"))).alias("voters"),
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths = (
        vote_counts.where(is_valid_vote & (F.col("votes") >= min_votes))
        .withColumn("place", rank)
        .where(F.col("place") <= int(2 / min_share))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path", "votes"))).alias(
                "leading"
            )
        )
    )
    selected = F.filter(
        "leading", lambda path: path.votes >= min_share * F.col("voters")
    )["path"]
    paths = F.coalesce(selected, F.array().cast("array<string>"))
    return host_totals.join(top_paths, "host", "left").select(
        "host", "pages", paths.alias("paths")
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(or_empty("url"), _HOST_PATTERN, 1))


def _vote_for_paths(pages: pa.Array) -> pa.Array:
    candidates = [PageLayout(html).best_paths() for html in pages.to_pylist()]
    return pa.array(candidates, pa.list_(pa.string()))


def _extract_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = (
        PageLayout(html.as_py()).text_at(host_paths)
        for html, host_paths in zip(pages, paths.to_pylist())
    )
    return pa.array(texts, pa.string())
