"""Linear-time extraction of visible HTML blocks as lines of text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by their role in a page.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_CONTAINER_TAGS = "address article body center details div dl fieldset figure hr main ol section summary table tr ul"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | (_BOILERPLATE_TAGS - {"button", "select"})
    | frozenset(_CONTAINER_TAGS.split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "iframe|noscript|script|style|svg|template|textarea|title"
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <({_NON_RENDERED_TAGS})(?=[\s>])(?:[^<>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_MAIN_ROLE = re.compile(r"""\srole\s*+=\s*+["']?main\b""", re.IGNORECASE)
_LAYOUT_HINT = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
# Content management systems add an article's topics to its CSS classes.
_TOPIC = re.compile(r"\b(?:category|tag|topic)[-_]\S*")


class Line(NamedTuple):
    """A block's text, with flags for whether it is inside a prose element (e.g. a paragraph) and an article."""

    text: str
    in_prose: bool
    in_article: bool


# Context bit flags that an element inherits from its ancestors.
_IN_PROSE, _IN_MAIN, _IN_ARTICLE, _IN_LINK, _IN_HEADLINE = (
    1 << bit for bit in range(5)
)
_IN_FURNITURE, _IN_BYLINE, _IN_FORM = (1 << bit for bit in range(5, 8))
_BOILERPLATE_MASK = _IN_FURNITURE | _IN_BYLINE | _IN_FORM


def extract_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, excluding those the markup identifies as boilerplate.

    Boilerplate covers menus, forms and similar elements, hidden elements, and anything outside the main
    content region except a headline. That region is the ``article`` elements, falling back to ``main``
    and then to the smallest element containing a headline and most of the text. Link-heavy blocks
    outside an article are also dropped.
    """
    blocks, headline_spans = _parse_blocks(html)
    if region_mask := next(
        (
            flag
            for flag in (_IN_ARTICLE, _IN_MAIN)
            if any(flags & flag for _, flags in blocks)
        ),
        0,
    ):
        if not any(flags & region_mask and flags & _IN_HEADLINE for _, flags in blocks):
            region_mask |= _IN_HEADLINE
        blocks = [(text, flags) for text, flags in blocks if flags & region_mask]
    else:
        offsets = [
            0,
            *accumulate(0 if flags & _IN_LINK else len(text) for text, flags in blocks),
        ]
        spans = (
            span
            for span in headline_spans
            if 3 * (offsets[span.stop] - offsets[span.start]) > 2 * offsets[-1]
        )
        blocks = blocks[next(spans, slice(None))]
    return [
        Line(text, bool(flags & _IN_PROSE), bool(flags & _IN_ARTICLE))
        for text, flags in blocks
        if flags & (_IN_ARTICLE | _IN_HEADLINE) or not flags & _IN_LINK
    ]


def _parse_blocks(html: str) -> tuple[list[tuple[str, int]], list[slice]]:
    """Return ``(text, flags)`` blocks, and the spans of elements with a headline and further blocks, innermost first."""
    blocks: list[tuple[str, int]] = []
    fragments: list[tuple[str, int]] = []
    stack = [("", 0, 0)]
    open_counts = Counter[str]()
    headline_indices = [-1]
    headline_spans = []

    def flush_block() -> None:
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            link_chars = sum(
                [len(fragment) for fragment, flags in fragments if flags & _IN_LINK]
            )
            if fragments[0][1] & _IN_HEADLINE:
                headline_indices.append(len(blocks))
            blocks.append(
                (
                    text,
                    fragments[0][1] & ~_IN_LINK
                    | (_IN_LINK if 3 * link_chars > 2 * len(text) else 0),
                )
            )
        fragments.clear()

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _, first_block = stack.pop()
            open_counts[closed_tag] -= 1
            if first_block <= headline_indices[-1] < len(blocks) - 1:
                headline_spans.append(slice(first_block, len(blocks)))

    parts = [*_MARKUP.split(html), None, None, None, None]
    for text, is_closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        flags = stack[-1][1]
        if (text if fragments else text.strip()) and not flags & _BOILERPLATE_MASK:
            fragments.append(
                (
                    (
                        unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    flags,
                )
            )
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in _BLOCK_TAGS:
            flush_block()
        if tag in _VOID_TAGS:
            if fragments and tag == "br":
                fragments.append((" ", flags))
        elif is_closing:
            if open_counts[tag]:
                close_element(tag)
        else:
            if open_counts["p"] and tag in _BLOCK_TAGS:
                close_element("p")
            if tag == stack[-1][0] and tag in ("a", "dd", "dt", "li", "td", "th"):
                close_element(tag)
            stack.append(
                (tag, _get_context_flags(tag, attributes, stack[-1][1]), len(blocks))
            )
            open_counts[tag] += 1
    flush_block()
    return blocks, headline_spans


def _get_context_flags(tag: str, attributes: str, parent_flags: int) -> int:
    if tag == "main" or attributes and _MAIN_ROLE.search(attributes):
        return parent_flags & _IN_ARTICLE | _IN_MAIN
    if parent_flags & _IN_FURNITURE or tag in ("html", "body"):
        return parent_flags
    keywords = _find_boilerplate_keywords(tag, attributes) if attributes else set()
    if tag in _BOILERPLATE_TAGS:
        keywords.add(tag)
    if keywords == {"form"}:
        return parent_flags | _IN_FORM
    if keywords:
        # An article's header contains the headline as well as the byline.
        return parent_flags | (
            _IN_BYLINE
            if keywords == {"header"} and parent_flags & (_IN_ARTICLE | _IN_MAIN)
            else _IN_FURNITURE
        )
    if tag in ("h1", "h2"):
        return (
            parent_flags & ~_IN_BYLINE
            | _IN_PROSE
            | (_IN_HEADLINE if tag == "h1" else 0)
        )
    if tag in _PROSE_TAGS:
        return parent_flags | _IN_PROSE
    if tag == "article":
        # Some frameworks wrap the whole page in a form, so an enclosing form must not exclude the article.
        return (
            parent_flags
            if parent_flags & _IN_ARTICLE
            else parent_flags & ~_IN_FORM | _IN_ARTICLE
        )
    return parent_flags | (_IN_LINK if tag == "a" else 0)


def _find_boilerplate_keywords(tag: str, attributes: str) -> set[str]:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    style = attrs.get("style", "").replace(" ", "")
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return {"hidden"}
    labels = _LAYOUT_HINT.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    if tag == "article":
        labels = _TOPIC.sub("", labels)
    return set(re.findall("[a-z]+", labels)) & _BOILERPLATE_KEYWORDS
