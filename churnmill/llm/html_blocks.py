"""Parse HTML into blocks of visible text, annotated with metadata from the markup. Any input is accepted."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Tags by parsing behaviour: block-level elements, void elements, and elements implicitly closed by a sibling.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
SIBLING_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter notice popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)

PLAIN, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LOOSE_SPACE = re.compile(r"[\t-\r]|  ")
_SPACE = re.compile(r"[ \t-\r]+")


class Block(NamedTuple):
    """A text block with its DOM path hash (``slot``), boilerplate flag (``is_furniture``) and content ``level``.

    ``depth`` is the number of ancestor elements, and ``shared_depth`` the number shared with the previous block.
    """

    text: str
    slot: int
    is_furniture: bool
    level: int
    depth: int
    shared_depth: int


class _Element(NamedTuple):
    name: str
    slot: int
    is_furniture: bool
    level: int


def read_blocks(page: str) -> tuple[Block, ...]:
    """Parse a page into visible text blocks, decoding character references and collapsing and trimming whitespace.

    ``<br>`` ends a block. Outside a declared article, link-only blocks are marked as boilerplate.
    """
    stack, open_counts = [_Element("", 0, False, PLAIN)], Counter()
    blocks, text_parts, container, has_non_link_text, depth, shared_depth = (
        [],
        [],
        stack[0],
        False,
        1,
        1,
    )

    def flush_block() -> None:
        nonlocal shared_depth
        text = "".join(text_parts)
        text_parts.clear()
        if not text.isspace():
            text = (_SPACE.sub(" ", text) if _LOOSE_SPACE.search(text) else text).strip(
                " "
            )
            is_menu = not has_non_link_text and container.level < ARTICLE
            blocks.append(
                Block(
                    text,
                    container.slot,
                    container.is_furniture or is_menu,
                    container.level,
                    depth,
                    shared_depth,
                )
            )
            shared_depth = depth

    def close_element(name: str) -> None:
        nonlocal shared_depth
        remaining = open_counts[name] - 1
        while 0 <= remaining < open_counts[name]:
            open_counts[stack.pop().name] -= 1
        shared_depth = min(shared_depth, len(stack))

    parts = [*_MARKUP.split(page), None, "/", "p", ""]
    for text, slash, name, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and stack[-1].is_furniture <= container.is_furniture:
            text_parts.append(html.unescape(text))
            has_non_link_text = (
                has_non_link_text
                or not open_counts["a"]
                and any(map(str.isalnum, text))
            )
        if not name:
            continue
        name = name.lower()
        is_block = name in BLOCK_TAGS
        if is_block and text_parts:
            flush_block()
        if slash:
            close_element(name)
        elif name not in VOID_TAGS and not (attributes.endswith("/") and not is_block):
            if is_block:
                close_element("p")
                while stack[-1].name in SIBLING_TAGS.get(name, "").split():
                    close_element(stack[-1].name)
            stack.append(_build_element(stack[-1], name, attributes))
            open_counts[name] += 1
        if is_block or container.is_furniture > stack[-1].is_furniture:
            if text_parts:
                flush_block()
            container, depth, has_non_link_text = stack[-1], len(stack), False
    return tuple(blocks)


def _build_element(parent: _Element, name: str, attributes: str) -> _Element:
    level = {"main": MAIN, "article": ARTICLE}.get(name, PLAIN)
    signature = name
    # A nested article is treated as a comment on the outer one.
    is_boilerplate = name in BOILERPLATE_TAGS or level == parent.level == ARTICLE
    if attributes:
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = (
            is_boilerplate or is_hidden or any(map(_is_boilerplate_name, names))
        )
        level = max(
            level,
            MAIN * (values.get("role") == "main"),
            ARTICLE * (values.get("itemprop") == "articlebody"),
        )
        signature += "".join(filter(str.isalpha, "".join(names)))
    slot = (
        zlib.crc32(signature.encode(), parent.slot)
        if name in BLOCK_TAGS
        else parent.slot
    )
    # Some sites wrap whole pages in a form or a sidebar-named container, so a main element resets the boilerplate flag.
    return _Element(
        name,
        slot,
        level != MAIN and (is_boilerplate or parent.is_furniture),
        max(level, parent.level),
    )


def _is_boilerplate_name(name: str) -> bool:
    words = re.findall("[a-z]+", name) or [""]
    return words[0] not in ("has", "no", "with") and not BOILERPLATE_WORDS.isdisjoint(
        (words[0], words[-1])
    )
