"""Tokenize HTML into a flat list of tags and text runs, each labeled with its page zone."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones: article content (ARTICLE), boilerplate (FURNITURE), boilerplate inside the article (INSET),
# and unmarked content on a page with article markup (OUTSIDE) or without it (PLAIN).
ARTICLE = "article"
FURNITURE = "furniture"
INSET = "inset"
OUTSIDE = "outside"
PLAIN = "plain"

# HTML elements, grouped by how they affect text structure.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SEMANTIC_ATTRIBUTES = ("class", "id", "role", "itemprop")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none")
# Modifier classes such as "has-sidebar" or "category-social" describe an element's layout or topic, not its role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_]\S*"
)
_KEYWORD_RE = re.compile("[a-z]+")


class Token(NamedTuple):
    """A tag or a run of ``text``. For text, ``name`` is the enclosing block tag, or 'a' anywhere inside a link."""

    name: str
    zone: str
    block: int
    text: str | None = None


class _Element(NamedTuple):
    name: str
    zone: str
    holder: str
    block_depth: int


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts and styles. Accepts any string and runs in linear time."""
    tokens, block_id, position = [], 0, 0
    stack = [_Element("", PLAIN, "body", 0)]
    open_tag_counts = Counter()

    def close_elements(depth: int) -> None:
        while len(stack) > depth:
            open_tag_counts[stack.pop().name] -= 1

    def add_text(raw_text: str) -> None:
        if raw_text:
            tokens.append(
                Token(
                    stack[-1].holder,
                    stack[-1].zone,
                    block_id,
                    _unescape_entities(raw_text),
                )
            )

    for markup in _MARKUP_RE.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        is_block = tag in BLOCK_TAGS
        block_id += is_block
        if tag == "br":
            add_text(" ")
        if is_end_tag:
            depth = len(stack) - 1
            while open_tag_counts[tag] and stack[depth].name != tag:
                depth -= 1
            tokens.append(Token(tag, stack[depth].zone, block_id))
            if open_tag_counts[tag]:
                close_elements(depth)
            continue
        enclosing_tag = stack[stack[-1].block_depth].name
        if is_block and (
            enclosing_tag == "p"
            or enclosing_tag == tag
            and tag in IMPLICITLY_CLOSED_TAGS
        ):
            close_elements(stack[-1].block_depth)
        parent = stack[-1]
        zone = _classify_zone(tag, attributes.lower(), parent.zone)
        tokens.append(Token(tag, zone, block_id))
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            container_tag = (
                tag
                if parent.holder != "a" and (is_block or tag == "a")
                else parent.holder
            )
            stack.append(
                _Element(
                    tag,
                    zone,
                    container_tag,
                    len(stack) if is_block else parent.block_depth,
                )
            )
            open_tag_counts[tag] += 1
    add_text(page[position:])
    if any(
        token.zone == ARTICLE and token.text and not token.text.isspace()
        for token in tokens
    ):
        return [
            token._replace(zone=OUTSIDE) if token.zone == PLAIN else token
            for token in tokens
        ]
    return tokens


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    keywords, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
    if tag == "main" or "articlebody" in keywords:
        return ARTICLE
    if parent_zone in (FURNITURE, INSET) or tag in ("html", "body"):
        return parent_zone
    if parent_zone == ARTICLE and (tag == "header" or "header" in keywords):
        return ARTICLE
    if (
        tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        or is_hidden
    ):
        return INSET if parent_zone == ARTICLE else FURNITURE
    return ARTICLE if tag == "article" else parent_zone


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's semantic keywords and whether it is hidden, ignoring URLs, titles and other free text."""
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    semantic_text = " ".join(
        values[key] for key in _SEMANTIC_ATTRIBUTES if key in values
    )
    classes = values.get("class", "").split()
    style = values.get("style", "")
    is_hidden = (
        "hidden" in values
        or "hidden" in classes
        or bool(_DISPLAY_NONE_RE.search(style))
    )
    return (
        set(_KEYWORD_RE.findall(_MODIFIER_CLASS_RE.sub("", semantic_text))),
        is_hidden,
    )


def _unescape_entities(text: str) -> str:
    """Unescape HTML entities. Numeric ones over Python's integer digit limit are out of range and become U+FFFD."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
