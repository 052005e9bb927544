"""Main content extraction from web pages using text-to-tag ratios.

See Weninger et al., "CETR: Content Extraction via Tag Ratios", 2010. The ratios locate the
article, and the enclosing element determines its boundaries so that short paragraphs are
retained.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column

from panelcast.llm.documents import map_text
from panelcast.llm.html_lines import (
    HEADING_TAGS,
    CONTAINER_TAGS,
    Element,
    Line,
    parse_lines,
)

# Gaussian smoothing kernel with a standard deviation of one line.
_RADIUS = 3
_KERNEL = np.exp(-0.5 * np.arange(-_RADIUS, _RADIUS + 1) ** 2)
_KERNEL /= _KERNEL.sum()

_LINK_DENSITY_THRESHOLD = 0.7

# Weight for text inside <article> or <main>, so that a long notice cannot outscore it.
_ARTICLE_WEIGHT = 8


def tag_ratios(lines: Sequence[Line]) -> np.ndarray:
    """Compute weighted characters per tag for each line, excluding link text and boilerplate."""
    content_chars = [
        0 if line.element.muted_by else len(line.text) - line.link_chars
        for line in lines
    ]
    weights = np.where([line.in_article for line in lines], _ARTICLE_WEIGHT, 1)
    return (
        weights
        * np.maximum(content_chars, 0)
        / np.maximum([line.tags for line in lines], 1)
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing so that a short line between long ones keeps a high ratio."""
    return np.convolve(ratios, _KERNEL)[_RADIUS:-_RADIUS]


def content_threshold(smoothed: np.ndarray) -> float:
    """Return the k-means boundary between two clusters, with the lower centroid fixed at zero."""
    threshold = smoothed.mean() / 2
    while (next_threshold := smoothed[smoothed >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def extract(html: str) -> str:
    """Return the article's text blocks in page order, one per line, or "" if there are none.

    Malformed HTML is parsed on a best-effort basis. Ties between regions go to the first one.
    """
    lines = parse_lines(html)
    if not lines or not (ratios := tag_ratios(lines)).any():
        return ""
    smoothed = smooth(ratios)
    content_indices = np.flatnonzero(
        (smoothed >= content_threshold(smoothed)) & (ratios > 0)
    )
    region = _find_article_region(
        lines, content_indices.tolist() or [int(ratios.argmax())], ratios
    )

    article_lines = [line for line in lines[region] if not line.element.muted_by]
    link_dense = [
        False,
        *(
            line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text)
            for line in article_lines
        ),
        False,
    ]
    menu_mask = [
        is_dense and (prev_dense or next_dense or line.links > 2)
        for line, prev_dense, is_dense, next_dense in zip(
            article_lines, link_dense, link_dense[1:], link_dense[2:]
        )
    ]
    return "\n".join(
        line.text for line, is_menu in zip(article_lines, menu_mask) if not is_menu
    )


def extract_main_text(html: Column | str = "html") -> Column:
    """Apply ``extract`` to a column of HTML pages without a shuffle, treating null as empty."""
    return map_text(extract, "string", html)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_container(line: Line) -> Element:
    """Return the nearest enclosing multi-line container or article, main or body element."""
    for element in _iter_self_and_ancestors(line.element):
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.end_line - element.first_line > 1
        )
        if is_multiline_container or element.tag in ("article", "main", "body"):
            return element


def _find_article_region(
    lines: Sequence[Line], content_indices: Sequence[int], ratios: np.ndarray
) -> slice:
    """Find the content region with the most text and expand it to its enclosing element."""
    scores = Counter()
    for index in content_indices:
        scores[_find_container(lines[index])] += ratios[index] * max(
            lines[index].tags, 1
        )
    best = max(scores, key=scores.get)

    for element in _iter_self_and_ancestors(best):
        if element.tag == "article":
            return slice(element.first_line, element.end_line)
    if best.parent is None:
        return _find_unstructured_region(
            lines,
            [i for i in content_indices if _find_container(lines[i]) is best],
            ratios,
        )

    # An article may span similar sibling sections, or have its title or intro outside its body.
    while (parent := best.parent).parent:
        first_line = lines[parent.first_line]
        starts_with_heading = _find_container(first_line) is parent and _is_heading(
            first_line
        )
        has_similar_sibling = (best.classes or best.tag == "section") and any(
            (other.parent, other.tag, other.classes) == (parent, best.tag, best.classes)
            for other in scores.keys() - {best}
        )
        has_same_span = (parent.first_line, parent.end_line) == (
            best.first_line,
            best.end_line,
        )
        if starts_with_heading and not has_similar_sibling and parent not in scores:
            return slice(parent.first_line, best.end_line)
        if not (starts_with_heading or has_similar_sibling or has_same_span):
            break
        best = parent
    return slice(best.first_line, best.end_line)


def _find_unstructured_region(
    lines: Sequence[Line], content_indices: Sequence[int], ratios: np.ndarray
) -> slice:
    """Select the text-dense lines of an unstructured page, plus adjacent paragraphs and headings."""

    def extends_region(index: int) -> bool:
        line = lines[index]
        is_prose = _is_heading(line) or any(
            e.tag == "p" for e in _iter_self_and_ancestors(line.element)
        )
        return is_prose and ratios[index] > 0 and _find_container(line).parent is None

    dense_indices = np.compress(
        ratios[content_indices] >= ratios[content_indices].mean() / 2, content_indices
    )
    start = dense_indices[0]
    end = dense_indices[-1] + 1
    while start > 0 and extends_region(start - 1):
        start -= 1
    while end < len(lines) and extends_region(end):
        end += 1
    return slice(start, end)


def _is_heading(line: Line) -> bool:
    return not line.element.muted_by and any(
        e.tag in HEADING_TAGS for e in _iter_self_and_ancestors(line.element)
    )
