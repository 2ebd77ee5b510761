"""Builders for small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from kilowatch.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from tests.rows import make_df

SYLLABLES = "ka lo mi ren tas ul vor pe shi dun ab gre".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "x",
    "\x00",
    "Ünï çödé ▁ 語 😀\xa0\u2028 İß",
    "a" * 70_000,
    "the " * 30_000,
    "<s> </s> <unk> <0x41> \\ \" ' %",
]


def prose(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a single line of ``num_words`` random words."""
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and IDs starting at 0."""
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS.schema, rows)


def items(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of benchmark items with IDs starting at 0."""
    return make_df(spark, BENCHMARK.schema, enumerate(texts))


def make_pages(
    spark: SparkSession, html_pages: Iterable[str | None], host: str = "a.example"
) -> DataFrame:
    """Create a pages DataFrame with a single host and IDs starting at 0."""
    rows = [
        (page_id, f"https://{host}/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    return make_df(spark, PAGES.schema, rows)
