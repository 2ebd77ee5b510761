"""Table definitions for the text corpus."""

from __future__ import annotations

from kilowatch.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
LABELS = Table("labels", "doc_id BIGINT, quality BIGINT, toxic BIGINT")

CORPUS_TABLES = (DOCUMENTS, PAGES, BENCHMARK, LABELS)
