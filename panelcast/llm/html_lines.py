"""Event-based parsing of an HTML page into a list of lines, one per text block.

No DOM tree is built. The parser keeps a stack of open elements, each recording its line range.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by role.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
}
_VOID_TAGS |= {"track", "wbr"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
}
_IGNORED_TAGS |= {"style", "svg", "template", "textarea", "title", "video"}
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= {
    "address",
    "blockquote",
    "br",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "fieldset",
}
_BLOCK_TAGS |= {
    "figcaption",
    "figure",
    "hr",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "table",
    "th",
    "tr",
}
_BLOCK_TAGS |= {"ul"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?|adsbygoogle|advert\w*|alert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|copyright|dialog|disqus|footer|gdpr|header|masthead|menu\w*|modal|nav"
    r"|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply"
    r"|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)\b"
)
# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(category|has|no|tag|with|without)[-_]\S*")
_WORD_BREAK_PATTERN = re.compile(r"[\d_]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Excludes form and header, which sometimes wrap the article or are left unclosed.
_SECONDARY_CONTENT_PATTERN = re.compile(
    r"aside|comment|complementary|disqus|footer|rel|repl|sidebar"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its line range. ``muted_by`` is its boilerplate role, if any."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    first_line: int = 0
    end_line: int = 0
    muted_by: str = ""
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """A text block with its link statistics and the number of tags since the previous line."""

    text: str
    tags: int
    links: int
    link_chars: int
    in_article: bool
    element: Element


def _find_boilerplate_role(attr_text: str) -> str:
    match = _BOILERPLATE_PATTERN.search(
        _WORD_BREAK_PATTERN.sub(" ", _MODIFIER_CLASS_PATTERN.sub("", attr_text)).lower()
    )
    return match[0] if match else ""


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [Element("body")]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        self._links += tag == "a"
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(
                self._describe(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip marked sections as browsers do; ``HTMLParser`` raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        role = tag if tag in _BOILERPLATE_TAGS else ""
        is_ignored = parent.unseen or tag in _IGNORED_TAGS
        if attributes:
            # A heading's id is usually a slug of its text, so it does not indicate a role.
            element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
            role = role or _find_boilerplate_role(
                f"{classes} {element_id} {attributes.get('role', '')}"
            )
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            )
            is_ignored = bool(
                is_ignored or is_hidden or (role and tag not in _BLOCK_TAGS)
            )

        effective_role = role or parent.muted_by
        if _SECONDARY_CONTENT_PATTERN.match(parent.muted_by):
            effective_role = parent.muted_by
        is_article_title = (
            tag in HEADING_TAGS
            and effective_role == "header"
            and self._open_tags["article"]
        )
        is_primary_article = (
            tag == "article"
            and not role
            and not _SECONDARY_CONTENT_PATTERN.match(effective_role)
        )
        if tag == "main" or is_primary_article or is_article_title:
            effective_role = ""
        return Element(
            tag, classes, parent, len(self.lines), 0, effective_role, is_ignored
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            counts = self._tags, self._links, self._link_chars
            in_article = self._open_tags["article"] + self._open_tags["main"] > 0
            self.lines.append(Line(text, *counts, in_article, self._open[-1]))
            self._tags = 0
        self._parts.clear()
        self._links = self._link_chars = 0


def parse_lines(html: str) -> list[Line]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines
