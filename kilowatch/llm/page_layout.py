"""Parse an HTML page into text blocks and score its containers to locate the main content."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body div main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure "
        "footer form header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr "
        "ul".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_WORDS = set("article body content entry main post story text".split())
# Words after one of these qualifiers, as in "has-sidebar", do not describe the element itself.
_QUALIFIERS = set("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMBERED_PART_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+")

_PATH_STEPS, _STEP_CHARS = 6, 48
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_INNER_CONTAINER_SHARE = 0.5
_NAME_BONUS = 1.5
_ARTICLE_BONUS = 2.0


class _TagInfo(NamedTuple):
    """Element metadata derived from its start tag.

    ``exact_step`` is the tag name plus its classes. ``step`` replaces class name parts that
    contain digits with ``#``, since these often vary between pages.
    """

    step: str
    exact_step: str
    is_furniture: bool
    suggests_article: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: _TagInfo
    parent: _Element | None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    own_prose: int = 0
    prose: int = 0
    score: float = 0.0
    holds_headline: bool = False
    holds_heading: bool = False
    holds_main: bool = False
    is_headed: bool = False
    is_dropped: bool = False

    def path(self, exact: bool = False) -> str:
        steps, element = [], self
        while element and len(steps) < _PATH_STEPS:
            steps.append(element.label.exact_step if exact else element.label.step)
            element = element.parent
        return "/".join(reversed(steps))


class PageLayout:
    """An HTML page, parsed leniently in linear time even if malformed or deeply nested."""

    def __init__(self, html: str) -> None:
        tree = _TreeBuilder(html)
        self._elements = tree.elements
        self._blocks = tree.blocks
        self._drop_furniture()
        self._containers = self._scored_containers()

    def best_paths(self) -> list[str]:
        """Return the top-scoring container's generalised path, plus its exact path if different.

        Returns an empty list if the page has no prose.
        """
        best = max(self._containers, key=lambda element: element.score)
        return (
            list(dict.fromkeys([best.path(), best.path(exact=True)]))
            if best.prose
            else []
        )

    def text_at(self, paths: Sequence[str]) -> str:
        """Extract the text under the first matching path, falling back to ``best_paths``."""
        selected = self._containers_at([*paths, *self.best_paths()])
        for element in self._elements:
            if element.parent in selected and not element.is_dropped:
                selected.add(element)
        return "\n\n".join(
            text for element, text in self._blocks if element in selected
        )

    def _containers_at(self, paths: Sequence[str]) -> set[_Element]:
        """Select containers by generalised path, then by exact path, then by score.

        Other matches count as part of the article only if their classes equal the best match's.
        """
        matches = self._containers
        for exact in (False, True):
            by_path = defaultdict(list)
            for element in matches:
                by_path[element.path(exact)].append(element)
            matches = next(
                (by_path[path] for path in paths if path in by_path), matches
            )
        best = max(matches, key=lambda element: element.score)
        has_class = best.label.step != best.tag
        return {
            best,
            *(other for other in matches if has_class and other.label == best.label),
        }

    def _drop_furniture(self) -> None:
        """Mark boilerplate and link-heavy elements as dropped, unless they wrap the article."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            parent.chars += element.chars
            if not _is_menu(element):
                parent.link_chars += element.link_chars
                parent.links += element.links
            parent.holds_headline |= element.holds_headline or element.tag == "h1"
            parent.holds_heading |= (
                element.holds_heading or element.tag in _HEADING_TAGS
            )
            parent.holds_main |= element.holds_main or element.tag == "main"
        for element in descendants:
            element.is_dropped = element.parent.is_dropped or _is_boilerplate(
                element, root
            )

    def _scored_containers(self) -> list[_Element]:
        """Score each container by its own prose length plus half its nested containers' scores."""
        containers = []
        for element in reversed(self._elements):
            element.prose += element.own_prose
            element.score += element.own_prose
            if element.is_dropped:
                continue
            is_paragraph = (
                element.label.step == "div" and element.prose == element.own_prose
            )
            is_container = element.tag in _CONTAINER_TAGS and not is_paragraph
            if is_container:
                element.score = _boosted_score(element)
                containers.append(element)
            if parent := element.parent:
                is_discounted = is_container and element.tag != "section"
                parent.prose += element.prose
                parent.score += element.score * (
                    _INNER_CONTAINER_SHARE if is_discounted else 1
                )
                parent.is_headed |= element.tag == "h1" or (
                    element.is_headed and not is_container
                )
        return containers


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    if _is_article_header(element.parent):
        return element.tag not in _HEADING_TAGS and not element.holds_heading
    is_likely_content = element.tag == "article" or 2 * element.chars > root.chars
    wraps_article = (
        element.holds_headline and is_likely_content and element.tag != "header"
    )
    if (
        wraps_article
        or element.holds_main
        or element.tag == "main"
        or _is_article_header(element)
    ):
        return False
    return element.label.is_furniture or _is_menu(element)


def _is_menu(element: _Element) -> bool:
    return (
        element.links >= _MENU_LINKS
        and element.link_chars > _MENU_LINK_SHARE * element.chars
    )


def _is_article_header(element: _Element) -> bool:
    """Return whether this is an article or section header, from which only headings are kept."""
    is_header = element.holds_heading and (
        element.tag == "header" or element.label.step.endswith("header")
    )
    return is_header and element.parent.tag in ("article", "main", "section")


def _boosted_score(container: _Element) -> float:
    if container.tag == "article":
        return max(container.prose, container.score) * _ARTICLE_BONUS
    if container.is_headed and container.parent:
        return container.score * _ARTICLE_BONUS
    return container.score * (_NAME_BONUS if container.label.suggests_article else 1)


class _TreeBuilder:
    """Collects block elements and their text in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("body", _classify_tag("body", ""), None)]
        self.blocks: list[tuple[_Element, str]] = []
        self._open = [self.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_after_break = False
        # Stack depths at which the current link and suppressed inline element began (0 if none).
        self._link_depth = self._muted_depth = 0

        leading_text, *parts = _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        self._text(leading_text)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, raw: str) -> None:
        if not self._muted_depth:
            self._pieces.append(text := unescape(raw))
            self._link_chars += len(text.strip()) if self._link_depth else 0
            self._is_after_break &= text.isspace()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._is_after_break:
            self._end_block()
        self._text(" ")
        self._is_after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "p" and self._is_muted_in_paragraph():
            self._end("p")
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        tag_info = _classify_tag(tag, attributes, self._naming_attributes(tag))
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
            self._open[-1].links += 1
        if tag not in _BLOCK_TAGS and tag_info.is_furniture and not self._muted_depth:
            self._muted_depth = len(self._open)
        if tag in _BLOCK_TAGS or self._muted_depth:
            self._open.append(_Element(tag, tag_info, self._open[-1]))
            self._open_tags[tag] += 1
            if not self._muted_depth:
                self.elements.append(self._open[-1])

    def _is_muted_in_paragraph(self) -> bool:
        """Return whether an open suppressed element closes with its enclosing paragraph.

        Elements such as ``<button>`` and ``<object>`` do not.
        """
        if not self._muted_depth:
            return False
        parent, suppressed = self._open[self._muted_depth - 1 : self._muted_depth + 1]
        return parent.tag == "p" and suppressed.tag not in _BOILERPLATE_TAGS

    def _naming_attributes(self, tag: str) -> tuple[str, ...]:
        """Return the attributes to check for boilerplate and article keywords.

        None are checked inside ``<pre>``, where classes are used for syntax highlighting. Heading
        ids are skipped because they repeat the heading text.
        """
        if self._open[-1].tag == "pre":
            return ()
        if tag in _HEADING_TAGS or self._open[-1].tag in _HEADING_TAGS:
            return ("class", "role", "itemprop")
        return ("class", "id", "role", "itemprop")

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) <= self._muted_depth:
            self._muted_depth = 0
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._muted_depth or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            element.chars += len(text)
            element.link_chars += link_chars
            element.own_prose += len(text) - link_chars
            self.blocks.append((element, text))
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str, naming: tuple[str, ...] = ()) -> _TagInfo:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(attribute, "") for attribute in naming).split()
    words = {word for name in names for word in _words_before_qualifier(name)}
    if tag in _HEADING_TAGS:
        words.discard("header")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    classes = (attrs.get("class") or attrs.get("id", "")).lower()

    def format_path_step(class_names: str) -> str:
        return ".".join([tag, *sorted(set(class_names.split()))])[:_STEP_CHARS]

    return _TagInfo(
        format_path_step(_NUMBERED_PART_PATTERN.sub("#", classes)),
        format_path_step(classes),
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        tag == "main" or not words.isdisjoint(_ARTICLE_WORDS),
    )


def _words_before_qualifier(name: str) -> Iterator[str]:
    return takewhile(
        lambda word: word not in _QUALIFIERS,
        map(str.lower, _NAME_PART_PATTERN.findall(name)),
    )
