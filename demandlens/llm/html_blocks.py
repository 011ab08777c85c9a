"""Split an HTML page into text blocks. ``main_text`` decides which blocks to keep."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = frozenset("article div main section td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Words in an element's class, id or role that mark it as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe widget""".split()
)

# Words that only describe position or layout, as in "ad-slot" or "sidebar-left".
_LAYOUT_NAMES = frozenset(
    """area articles bar block body bottom box buttons column container form inner item items layout
    left links list main outer page panel post posts primary right secondary section site slot text
    top unit wrap wrapper""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ElementContext(NamedTuple):
    """The context that a text run inherits from its enclosing elements."""

    tag: str = ""
    box: int = 0  # Offset of the innermost container element, or 0 if there is none.
    zone: int = 0  # 2 inside an article, 1 elsewhere inside the main element.
    furniture: bool = False
    suspect: bool = (
        False  # Under a label that only partly matches boilerplate, e.g. "related-work".
    )
    wrapped: bool = (
        False  # Inside a header or form, which some pages use to wrap their content.
    )
    heading: int = 0
    link: bool = False
    unseen: bool = False


def blocks(html: str) -> Iterator[list[tuple[str, ElementContext]]]:
    """Yield the decoded, visible text runs of each block. Malformed markup is tolerated."""
    stack = [ElementContext()]
    open_counts = Counter()
    runs = []
    position = 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    after_break = False
    for markup in _MARKUP_PATTERN.finditer(f"{html}<hr>"):
        text = html[position : markup.start()]
        position = markup.end()
        if text and not stack[-1].unseen:
            runs.append((unescape(text), stack[-1]))
        tag = (markup[3] or "").lower()
        after_break &= not text.strip()
        if runs and (
            tag in _BLOCK_TAGS or tag == "br" and after_break or position > len(html)
        ):
            yield runs
            runs = []
        if after_break := tag == "br":
            runs.append((" ", stack[-1]))

        if markup[2] or tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
            close_element(tag)
        if tag and not markup[2]:
            if tag in _BLOCK_TAGS:
                close_element("p")
            if tag not in _VOID_TAGS and (tag == "a" or not markup[4].endswith("/")):
                stack.append(_build_child_context(stack[-1], tag, markup[4], position))
                open_counts[tag] += 1


def _build_child_context(
    parent: ElementContext, tag: str, raw_attrs: str, position: int
) -> ElementContext:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    tag_and_role = {tag, attrs.get("role")}
    zone = 2 if "article" in tag_and_role else 1 if "main" in tag_and_role else 0
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    if tag in ("html", "body"):
        labels = []
    # Labels such as "has-sidebar" or "tag-cookies" describe content and do not mark boilerplate.
    labels = (
        label
        for label in labels
        if not re.search(r"\b(has|no|with|tag|category)-", label)
    )
    label_words = [set(re.findall("[a-z]+", label)) for label in labels]
    all_words = set().union(*label_words)
    flagged_labels = [words for words in label_words if words & _BOILERPLATE_NAMES]
    has_boilerplate_label = any(
        words - _BOILERPLATE_NAMES <= _LAYOUT_NAMES for words in flagged_labels
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or has_boilerplate_label
    is_hidden = (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    return ElementContext(
        tag=tag,
        box=position if tag in _CONTAINER_TAGS else parent.box,
        zone=max(parent.zone, zone),
        furniture="main" not in tag_and_role and (parent.furniture or is_boilerplate),
        suspect=not zone and (parent.suspect or bool(flagged_labels)),
        wrapped=tag in ("header", "form")
        or "header" in all_words
        or parent.wrapped
        and not zone,
        heading=(
            int(tag[1]) if tag in _HEADINGS else 0 if tag == "p" else parent.heading
        ),
        link=parent.link and tag != "p" or tag == "a" and "href" in attrs,
        unseen=parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
    )
