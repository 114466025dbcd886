"""Main text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Content tends to appear under a few root-to-leaf tag paths with long, punctuated text. Text length and
punctuation are aggregated per path into one score, which is then weighted by tag, class, id and role.
Scores are smoothed within each *flow*: a container together with its paragraphs, headings, lists and
tables. Any other container is scored independently, even inside the article. The main text consists of
the blocks whose paths reach a given fraction of the page's highest score.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from millrace.llm import furniture
from millrace.llm.furniture import ARTICLE_TAGS, FRAME_TAGS
from millrace.llm.kernels import ColumnBatch, map_texts
from millrace.llm.markup import HEADING_TAGS, Element, Page

# Tags that can start a new flow. All other block elements only structure the enclosing flow.
_CONTAINER_TAGS = FRAME_TAGS | frozenset(
    "article aside center dialog div footer form header main nav section".split()
)
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
_SENTENCE_END = re.compile(r"[.!?。！？؟।]\W{0,3}\Z")
_LETTER = re.compile(r"\w")

# Block count at which a path's support factor reaches half of its maximum.
_HALF_SUPPORT_COUNT = 3
# Score multipliers for paths outside the page's ``article`` or ``main``, and outside the leading flow.
_OUTSIDE_WEIGHT = 0.1
_ADJACENT_WEIGHT = 0.58


@dataclass(eq=False)
class TagPath:
    """Aggregate statistics for blocks with the same ancestor chain. Duplicate texts add no length or punctuation."""

    tag: str
    parent: "TagPath | None" = None
    container: "TagPath | None" = None
    weight: float = 1.0
    in_article: bool = False
    in_header: bool = False
    elements: int = 0
    blocks: int = 0
    length: int = 0
    links: int = 0
    link_length: int = 0
    punctuation: int = 0
    texts: set[str] = field(default_factory=set)

    @property
    def flow(self) -> "TagPath":
        """The container path this path belongs to, or the path itself if it starts a flow."""
        return self.container or self

    def score(self) -> float:
        """Return the weighted geometric mean of non-link text and punctuation per block, scaled by support."""
        if not self.blocks:
            return 0.0
        text_ratio = (self.length - self.link_length) / self.blocks
        punct_ratio = 1 + self.punctuation / self.blocks
        return (
            self.weight
            * text_ratio ** (2 / 3)
            * punct_ratio ** (1 / 3)
            * self.blocks
            / (self.blocks + _HALF_SUPPORT_COUNT)
        )

    def is_link_list(self) -> bool:
        """Return whether the path is mostly link text. A single link inside an article counts as content."""
        return self.link_length > 0.7 * self.length and (
            self.links > 1 or not self.in_article
        )


class _Block(NamedTuple):
    path: TagPath
    text: str
    has_own_words: bool

    def is_prose(self) -> bool:
        """Return False for link list entries and for dates or bylines in the article header."""
        is_link_row = self.path.is_link_list() and not self.has_own_words
        is_byline = self.path.in_header and not _SENTENCE_END.search(self.text)
        return self.path.tag in HEADING_TAGS or not (is_link_row or is_byline)


def _continues_text(element: Element, parent: TagPath) -> bool:
    """Return whether an element belongs to its parent's flow."""
    tag, nested_tags = element.tag, element.holds
    if tag in ("td", "th"):
        return parent.in_article or nested_tags.isdisjoint(
            HEADING_TAGS | {"div", "table"}
        )
    if tag not in ("div", "section") or parent.tag in FRAME_TAGS:
        return tag not in _CONTAINER_TAGS
    if tag == "section":
        return not element.has_class or not nested_tags.isdisjoint(HEADING_TAGS)
    is_layout_only = (
        bool(nested_tags)
        and nested_tags.isdisjoint(("section", "article"))
        and ("p" not in nested_tags or "td" in nested_tags)
    )
    return is_layout_only or parent.in_article and not element.names


def _child_path(parent: TagPath, element: Element, is_wrapper: bool) -> TagPath:
    is_header = (
        parent.in_article
        and furniture.boilerplate_kinds(element) == {"header"}
        and not is_wrapper
    )
    weight = 1.0 if is_wrapper or is_header else furniture.name_weight(element)
    maybe_boilerplate = weight < 1 and (element.has_class or element.tag != "section")
    in_header = is_header or parent.in_header
    container = (
        parent.flow
        if not maybe_boilerplate and (in_header or _continues_text(element, parent))
        else None
    )
    in_article = parent.in_article or furniture.is_article_element(element)
    return TagPath(
        element.tag,
        parent,
        container,
        min(weight, parent.weight),
        in_article,
        in_header,
    )


def _aggregate_paths(page: Page) -> tuple[list[TagPath], list[_Block]]:
    """Return the aggregated tag paths (parents first) and the blocks in order. Inline elements create no path."""
    paths = {(): TagPath("")}
    wrappers = furniture.find_article_wrappers(page)
    path_by_element = {page.elements[0]: paths[()]}
    non_link_lengths = furniture.text_lengths(
        page, (run for run in page.runs if not run.element.in_link)
    )
    for element in page.elements[1:]:
        path = path_by_element[element.parent]
        if element.is_block:
            # Without a class, id or role, use structure to distinguish article elements from the rest.
            is_menu = (
                element.tag == "div"
                and "li" in element.holds
                and not non_link_lengths[element]
            )
            path_key = (
                path,
                element.tag,
                element.names or (bool(element.holds), "h1" in element.holds, is_menu),
            )
            if path_key not in paths:
                paths[path_key] = _child_path(path, element, element in wrappers)
            path = paths[path_key]
            path.elements += 1
        path_by_element[element] = path

    blocks = []
    for _, block in groupby(page.runs, lambda run: run.block):
        runs = list(block)
        if text := " ".join("".join(run.text for run in runs).split()):
            path = path_by_element[runs[0].element]
            link_lengths = [len(run.text) for run in runs if run.element.in_link]
            path.blocks += 1
            path.links += len(link_lengths)
            if text not in path.texts:
                path.texts.add(text)
                path.length += len(text)
                path.link_length += min(len(text), sum(link_lengths))
                path.punctuation += len(_PUNCTUATION.findall(text))
            blocks.append(
                _Block(
                    path,
                    text,
                    any(
                        _LETTER.search(run.text)
                        for run in runs
                        if not run.element.in_link
                    ),
                )
            )
    return list(paths.values()), blocks


def _paths_under(paths: list[TagPath], roots: list[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_reader_comments(
    scores: dict[TagPath, float], threshold: float
) -> list[TagPath]:
    """Find untitled articles nested in an article with its own prose, the HTML convention for reader comments.

    A single nested article that scores far higher than that prose is treated as the outer article's body.
    """
    article_by_path = {None: None}
    prose_scores = Counter()
    titled_articles = set()
    for path, score in scores.items():
        article = article_by_path[path] = (
            path if path.tag == "article" else article_by_path[path.parent]
        )
        if path.tag == "h1":
            titled_articles.add(article)
        elif article and path.tag not in HEADING_TAGS and not path.in_header:
            prose_scores[article] = max(prose_scores[article], score)

    def is_comment(path: TagPath) -> bool:
        return prose_scores[article_by_path[path.parent]] > (
            threshold * prose_scores[path] if path.elements == 1 else 0
        )

    return [
        path
        for path in scores
        if path.tag == "article" and path not in titled_articles and is_comment(path)
    ]


def _weighted_scores(paths: list[TagPath], threshold: float) -> dict[TagPath, float]:
    """Score each candidate content path, down-weighting those outside the page's ``article`` or ``main``."""
    scores = {path: path.score() for path in paths if path.weight}
    comment_paths = _paths_under(paths, _find_reader_comments(scores, threshold))
    scores = {
        path: score for path, score in scores.items() if path not in comment_paths
    }
    for tag in ARTICLE_TAGS:
        article_paths = _paths_under(
            paths, [path for path in scores if path.tag == tag]
        )
        if any(scores.get(path) for path in article_paths):
            scores = {
                path: score if path in article_paths else _OUTSIDE_WEIGHT * score
                for path, score in scores.items()
            }
    return scores


def _leading_flow(scores: dict[TagPath, float], threshold: float) -> TagPath:
    """Return the flow of the top-scoring path under the innermost element with a title and significant prose."""
    min_score = threshold * max(scores.values())
    best_path = {}
    titled_paths = set()
    for path in reversed(scores):
        if path.tag not in HEADING_TAGS and scores[path] > max(
            min_score, scores.get(best_path.get(path), 0)
        ):
            best_path[path] = path
        if path in titled_paths and path in best_path:
            return best_path[path].flow
        if path in titled_paths or path.tag == "h1":
            titled_paths.add(path.parent)
        if path in best_path and scores[best_path[path]] >= scores.get(
            best_path.get(path.parent), 0
        ):
            best_path[path.parent] = best_path[path]
    return max(scores, key=scores.get).flow


def _smooth_scores(
    scores: dict[TagPath, float], leading_flow: TagPath
) -> Counter[TagPath]:
    """Return each flow's maximum score, propagating the leading flow's to enclosing article or title flows."""
    flow_scores: Counter[TagPath] = Counter()
    for path, score in scores.items():
        flow_scores[path.flow] = max(
            flow_scores[path.flow],
            score if path.flow is leading_flow else _ADJACENT_WEIGHT * score,
        )
    titled_flows = {path.flow for path in scores if path.tag == "h1"}
    flow = leading_flow
    while flow.parent and flow.tag != "article":
        flow = flow.parent.flow
        if flow.in_article or flow in titled_flows and flow.tag not in FRAME_TAGS:
            flow_scores[flow] = max(flow_scores[flow], flow_scores[leading_flow])
    return flow_scores


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Return the blocks whose paths score at least ``threshold`` times the highest score, one per line."""
    paths, blocks = _aggregate_paths(Page(html))
    scores = _weighted_scores(paths, threshold)
    flow_scores = _smooth_scores(scores, _leading_flow(scores, threshold))
    cutoff, blocks = threshold * max(flow_scores.values()), [
        block for block in blocks if block.path in scores
    ]
    is_content = [
        0 < cutoff <= flow_scores[block.path.flow] and block.is_prose()
        for block in blocks
    ]
    # Keep a title that directly precedes content, regardless of its position in the tree.
    is_title = [
        block.path.tag == "h1" and precedes_content
        for block, precedes_content in zip(blocks, [*is_content[1:], False])
    ]
    return "\n".join(
        block.text
        for block, *keep_flags in zip(blocks, is_content, is_title)
        if any(keep_flags)
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by newlines; ``<br>`` ends a block. Null, empty and boilerplate-only pages produce empty text.
    Each input row produces one output row, even with a null or duplicate id, so empty input produces
    empty output. Other columns are ignored.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        texts = [
            extract_page_text(html or "", threshold)
            for html in chunk["html"].to_pylist()
        ]
        return chunk["page_id"], chunk["url"], texts

    html_df = pages.select("page_id", "url", make_valid_utf8("html").alias("html"))
    return map_texts(
        html_df, extract_chunk, "page_id bigint, url string, text string", column="html"
    )
