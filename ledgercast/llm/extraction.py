"""Main text extraction from web pages using tag-path ratios (based on Wu et al., 2013).

An article's paragraphs share a tag path with long, punctuated text, while menus and notices have paths with short,
unpunctuated text. Each path's text length and punctuation count are therefore summed and combined into a score.
Smoothing over the path tree propagates that score to neighboring headings, lists and tables. Blocks whose path reaches
a given fraction of the page's highest score are kept as content.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.llm.arrays import rebatch_by_text_size
from ledgercast.llm.markup import PROSE_TAGS, Page, TagPath

_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？]")
_BODY_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for weighting, smoothing and thresholding tag-path scores."""

    threshold: float = 0.25  # fraction of the highest score that content must reach
    across_layout: float = (
        0.4  # decay factor for scores propagating into or out of a layout element
    )
    outside_article: float = (
        0.02  # weight of paths outside the article, if the page marks one
    )
    max_linked: float = (
        0.8  # link density at or above which a list or container counts as navigation
    )


@dataclass
class _PathStats:
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def fused(self) -> float:
        """Return the geometric mean of total and per-block length times punctuation. Link text is down-weighted."""
        return (self.length - 0.9 * self.linked) * (self.punctuation + 1) / self.blocks


def extract_main_text(
    pages: DataFrame, ratios: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Apply ``extract_page_text`` to each row's ``html`` and return ``page_id``, ``url`` and ``text``.

    Pages are parsed map-side, so nothing is shuffled. A null or empty page, or one without content, yields an empty
    string; there is no limit on page length or depth. Null ids and URLs pass through, duplicate rows are preserved,
    and extra columns are ignored. Empty input returns no rows.
    """
    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS text",
    )
    return html_df.mapInArrow(
        partial(_extract_batches, ratios=ratios),
        "page_id long, url string, text string",
    )


def extract_page_text(
    html: str, ratios: ExtractionSettings = ExtractionSettings()
) -> str:
    """Return a page's content blocks in order, separated by blank lines. Paths with equal scores are treated alike."""
    page = Page(html)
    boilerplate_paths, article_paths = _classify_paths(page.paths)
    path_stats = defaultdict(_PathStats)
    for block in page.blocks:
        if block.path not in boilerplate_paths:
            stats = path_stats[block.path]
            stats.blocks += 1
            stats.length += len(block.text)
            stats.linked += block.linked
            stats.punctuation += len(_PUNCTUATION.findall(block.text))
    outside_weight = (
        1.0 if article_paths.isdisjoint(path_stats) else ratios.outside_article
    )
    raw_scores = {
        path: stats.fused() * (1.0 if path in article_paths else outside_weight)
        for path, stats in path_stats.items()
    }
    scores = _smooth_scores(page.paths, raw_scores, article_paths, ratios.across_layout)
    min_score = ratios.threshold * max(scores.values())
    content_paths = {
        path
        for path, stats in path_stats.items()
        if scores[path] >= min_score
        and (
            path.tag in _BODY_TEXT_TAGS
            or stats.linked < ratios.max_linked * stats.length
        )
    }
    return "\n\n".join(
        block.text for block in page.blocks if block.path in content_paths
    )


def _classify_paths(paths: list[TagPath]) -> tuple[set[TagPath], set[TagPath]]:
    """Return the paths inside boilerplate and the paths inside the page's article element.

    Ancestors of the main element or of an article's headline are wrappers, not boilerplate, except for ``aside`` tags.
    """
    article_tag = (
        "article"
        if any(path.tag == "article" and not path.furniture for path in paths)
        else "main"
    )
    boilerplate_paths = set()
    article_paths = set()
    wrapper_paths = set()
    for path in paths:
        if path.tag == article_tag or path.parent in article_paths:
            article_paths.add(path)
    for path in reversed(paths):
        if (
            path in wrapper_paths
            or path.tag == "main"
            or (path.tag == "h1" and path in article_paths)
        ):
            wrapper_paths.add(path.parent)
    for path in paths:
        if path.parent in boilerplate_paths or (
            path.furniture and (path not in wrapper_paths or path.tag == "aside")
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths, article_paths


def _smooth_scores(
    paths: list[TagPath],
    raw_scores: dict[TagPath, float],
    article_paths: set[TagPath],
    layout_decay: float,
) -> dict:
    """Return the highest score propagated to each path from any path, decayed at every layout element between them."""
    scores = dict.fromkeys(paths, 0.0) | raw_scores
    edges = [
        (
            path,
            (
                1.0
                if path.tag in PROSE_TAGS or path.parent in article_paths
                else layout_decay
            ),
        )
        for path in paths[1:]
    ]
    for path, weight in reversed(edges):
        scores[path.parent] = max(scores[path.parent], weight * scores[path])
    for path, weight in edges:
        scores[path] = max(scores[path], weight * scores[path.parent])
    return scores


def _extract_batches(
    batches: Iterator[pa.RecordBatch], ratios: ExtractionSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = [extract_page_text(html, ratios) for html in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
