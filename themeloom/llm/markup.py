"""Convert HTML to lines of text with a lenient single-pass parser that runs in linear time on any input.

Each text block becomes a line, and elements marked up as boilerplate are dropped. Layout container boundaries emit
blank lines, as they would in indented source, so minified and formatted pages produce the same output.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their role in a page.
RAW_TEXT_TAGS = "script style title textarea noscript iframe template"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "html body main article section div center table td form header footer nav aside dialog".split()
)
PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 br hr pre blockquote address ul ol menu li dl dt dd tr th caption figure figcaption "
    "details summary fieldset hgroup".split()
)
BOILERPLATE_TAGS = set(
    "nav menu header footer aside dialog button select label svg canvas audio video object".split()
)

# Keywords in a class, id or role attribute that identify article content or boilerplate.
ARTICLE_NAMES = set("article main story post entry content".split())
BOILERPLATE_NAMES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer contentinfo "
    "copyright sidebar aside complementary widget related recommended share sharing social notice cookie cookies "
    "consent banner alert popup modal dialog newsletter subscribe signup login search form invisible "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies discussion".split()
)

_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS - {"br"}, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th", "tr"}
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>{"|".join(RAW_TEXT_TAGS.split())})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PATTERN = re.compile(r"[a-z]+")
_WORD_CHAR_PATTERN = re.compile(r"\w")


class Line(NamedTuple):
    """A line of extracted text. ``length`` is its main-text character count, which is 0 for a link-only line."""

    text: str
    length: int


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    size: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_story: bool = False
    is_furniture: bool = False
    in_link: bool = False
    in_story: bool = False


def strip_markup(page: str, gap: int) -> list[Line]:
    """Extract the text lines of a page, inserting ``gap`` blank lines at container boundaries.

    No gap is inserted after a headline. If the markup identifies an article that contains a headline, only that
    article's text is returned, with no blank lines inside it.
    """
    elements, events = _parse(page)
    _classify_elements(elements)
    has_article = any(element.in_story and element.size for element in elements)
    lines, fragments, gap_pending = [], [], False
    for element, text in events:
        if text is not None:
            if not element.is_furniture and element.in_story == has_article:
                fragments.append((element, html.unescape(text)))
            continue
        if (
            fragments
            and (line := _build_line(fragments)).text
            and (line.length or not has_article)
        ):
            lines.append(line)
            gap_pending = element.tag != "h1"
        fragments = []
        is_layout = (
            element.tag in CONTAINER_TAGS
            and element.has_blocks
            and not element.is_furniture
        )
        if gap_pending and is_layout and not element.parent.in_story:
            lines += [Line("", 0)] * gap
            gap_pending = False
    return lines


def _build_line(fragments: list[tuple[_Element, str]]) -> Line:
    text = " ".join("".join(text for _, text in fragments).split())
    non_link_texts = [text for element, text in fragments if not element.in_link]
    is_link_only = len(non_link_texts) < len(
        fragments
    ) and not _WORD_CHAR_PATTERN.search("".join(non_link_texts))
    return Line(text, 0 if is_link_only else len(text))


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Parse a page into elements (parents first) and events (in document order).

    An event is ``(element, text)`` for a text node or ``(element, None)`` for a block boundary.
    """
    root = _Element("", None)
    elements, events, block_stack, open_counts = [root], [], [root], Counter()
    current, position = root, 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_counts[tag]:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed is block_stack[-1]:
                events.append((block_stack.pop(), None))
            if closed.tag == tag:
                return

    for match in _MARKUP_PATTERN.finditer(page):
        if text := page[position : match.start()]:
            events.append((current, text))
            current.size += len(text.strip())
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in VOID_TAGS:
            events += [(root, None)] * (tag in _BLOCK_TAGS)
        elif match["closing"]:
            close_tag(tag)
        elif tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(block_stack[-1].tag, ()):
                close_tag(block_stack[-1].tag)
            current = _Element(
                tag, current, _extract_element_names(tag, match["attributes"])
            )
            elements.append(current)
            open_counts[tag] += 1
            if tag in _BLOCK_TAGS:
                block_stack[-1].has_blocks = True
                block_stack.append(current)
                events.append((current, None))
            if (
                match["attributes"].endswith(('"/', "'/", " /"))
                or match["attributes"] == "/"
            ):
                close_tag(tag)
    current.size += len(page[position:].strip())
    return elements, [*events, (current, page[position:]), (root, None)]


def _extract_element_names(tag: str, attributes: str) -> frozenset[str]:
    """Return the keywords used to classify an element. Heading ids are ignored, as they only repeat the text."""
    names = [tag] if tag == "form" else []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            names += _NAME_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value))
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.append("invisible")
    return frozenset(names)


def _classify_elements(elements: list[_Element]) -> None:
    """Aggregate text sizes up the tree, then propagate the boilerplate, article and link flags down.

    Boilerplate keywords are ignored on an element that contains the headline and most of the page's text.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.size += element.size
        element.parent.has_headline |= element.has_headline or element.tag == "h1"

    def has_main_content(element: _Element) -> bool:
        return element.has_headline and 2 * element.size > root.size

    def is_boilerplate(element: _Element) -> bool:
        wraps_page = element.tag in ("html", "body", "main") or has_main_content(
            element
        )
        return (
            element.tag in BOILERPLATE_TAGS
            or not wraps_page
            and not BOILERPLATE_NAMES.isdisjoint(element.names)
        )

    for element in descendants:
        element.is_furniture = element.parent.is_furniture or is_boilerplate(element)
    for element in reversed(descendants):
        is_article_div = (
            element.tag == "div"
            and has_main_content(element)
            and not ARTICLE_NAMES.isdisjoint(element.names)
        )
        is_article = (
            is_article_div
            or element.tag in ("article", "main")
            and element.has_headline
        )
        element.in_story = (
            is_article and not element.has_story and not element.is_furniture
        )
        element.parent.has_story |= element.has_story or element.in_story
    for element in descendants:
        parent = element.parent
        if parent.in_story:
            is_heading = (
                element.tag == "h1"
                or element.has_headline
                and element.tag in ("header", "div")
            )
            element.is_furniture = is_boilerplate(element) and not is_heading
            element.in_story = not element.is_furniture
        is_prose = parent.in_story and (
            parent.tag == "p" or parent.tag in _HEADING_TAGS
        )
        element.in_link = parent.in_link or element.tag == "a" and not is_prose
