"""A lenient, linear-time parser that splits HTML into blocks of visible text with flags derived from the markup."""

import re
from collections import Counter
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Bit flags that a block inherits from its enclosing elements. FURNITURE marks boilerplate such as navigation and ads.
# PANEL marks boilerplate containers that may also wrap a whole page. SUSPECT marks elements whose class or id only
# partly matches a boilerplate keyword, such as "related-work" or "comments-open".
ARTICLE, MAIN, FURNITURE, PANEL, HEADER, HEADING, LINK, HIDDEN, CODE, SUSPECT = (
    1 << bit for bit in range(10)
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe|xmp)(?![\w:-])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|!--(?:-?>|.*?(?:-->|\Z))|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Inline elements do not break a line of text, and void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_AUTO_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

_FLAGS_BY_ELEMENT = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": PANEL,
    **dict.fromkeys("code pre".split(), CODE),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("aside dialog footer menu nav".split(), FURNITURE),
    **dict.fromkeys(
        "audio button canvas datalist label object option select svg template video".split(),
        HIDDEN,
    ),
}
_FLAGS_BY_ROLE = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(
        "alert banner complementary contentinfo dialog form menu navigation search".split(),
        FURNITURE,
    ),
}
# Class and id keywords that indicate boilerplate around an article, followed by those that only describe page state.
_FLAGS_BY_WORD = {
    **dict.fromkeys("header masthead".split(), HEADER),
    **dict.fromkeys("sidebar widget".split(), PANEL),
    **dict.fromkeys(
        "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
        "consent cookie cookies copyright disqus footer gdpr menu modal nav navbar navigation newsletter notice pager "
        "pagination popup promo related replies reply share sharing signup social sponsor sponsored subscribe "
        "toolbar topbar".split(),
        FURNITURE,
    ),
}
_STATE_WORDS = frozenset("category has is layout no tag with without".split())
# Generic position and container words that do not affect how a class or id is classified.
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global icons inline "
    "inner item items left link links list main media mobile outer page panel post posts primary reader right "
    "secondary section side site slot stories text thread top unit user wrap wrapper".split()
)


class Block(NamedTuple):
    """The text between two block boundaries, with its preceding tag and the number of characters inside links.

    `panel` is the ID of the outermost enclosing PANEL element, and `suspect` is the ID of the innermost enclosing
    SUSPECT element. Each is 0 if there is no such element.
    """

    text: str
    tag: str
    flags: int
    link_chars: int
    panel: int
    suspect: int


def _get_element_flags(tag_name: str, attribute_text: str) -> int:
    flags = _FLAGS_BY_ELEMENT.get(tag_name, 0)
    if tag_name in ("html", "body"):
        return flags
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE_RE.findall(attribute_text)
    }
    flags |= _FLAGS_BY_ROLE.get(attributes.get("role", "").lower(), 0)
    if tag_name == "a" and "href" in attributes:
        flags |= LINK
    if attributes.get("itemprop") == "articleBody":
        flags |= ARTICLE
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        flags |= HIDDEN
    # Ignore a heading's id, which repeats the heading text and does not indicate its role.
    for (
        class_or_id
    ) in f"{attributes.get('class', '')} {'' if flags & HEADING else attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD_RE.findall(class_or_id)]
        if not _STATE_WORDS.isdisjoint(words) or _FLAGS_BY_WORD.keys().isdisjoint(
            words
        ):
            continue
        if all(word in _FLAGS_BY_WORD or word in _NEUTRAL_WORDS for word in words):
            for word in words:
                flags |= _FLAGS_BY_WORD.get(word, 0)
        elif not flags & (ARTICLE | MAIN | HEADING):
            flags |= SUSPECT
    return flags


class _OpenElementStack:
    """The stack of open elements, with each element's own and inherited flags."""

    def __init__(self):
        self.names = [""]
        self.flags = [0]
        self._n_open = Counter()
        self.suspects = [0]
        self.n_panels = 0
        self._n_suspects = 0

    def open(self, tag_name: str, element_flags: int) -> None:
        if self.names[-1] == tag_name and tag_name in _AUTO_CLOSED_TAGS:
            self.close(tag_name)
        elif tag_name not in _INLINE_TAGS and not self.flags[-1] & HIDDEN:
            self.close("p")
        flags = self.flags[-1] | element_flags
        if element_flags & self.flags[-1] & PANEL:
            flags |= FURNITURE
        elif element_flags & PANEL:
            self.n_panels += 1
        self._n_suspects += bool(element_flags & SUSPECT)
        self.suspects.append(
            self._n_suspects if element_flags & SUSPECT else self.suspects[-1]
        )
        self.names.append(tag_name)
        # Treat the main element as content even inside a page-wide form or a wrapper named after its sidebar.
        self.flags.append(
            flags & ~(FURNITURE | PANEL | HEADER) if element_flags & MAIN else flags
        )
        self._n_open[tag_name] += 1

    def close(self, tag_name: str) -> None:
        """Close the innermost matching element and any unclosed descendants. Unmatched end tags are ignored."""
        if self._n_open.get(tag_name):
            closed_tag = None
            while closed_tag != tag_name:
                closed_tag = self.names.pop()
                self.flags.pop()
                self.suspects.pop()
                self._n_open[closed_tag] -= 1


def split_blocks(html: str) -> list[Block]:
    """Return the page's blocks in document order, with character references decoded and whitespace collapsed.

    Inline boilerplate, such as an ad inside a paragraph, is dropped.
    """
    blocks, stack = [], _OpenElementStack()
    runs, link_chars, block_flags, block_tag, suspect_id = [], 0, None, "", 0

    def build_block() -> Block:
        panel_id = stack.n_panels if block_flags & PANEL else 0
        text = "".join(
            [
                run
                for run, run_flags in runs
                if run_flags & CODE or not run_flags & ~block_flags & FURNITURE
            ]
        )
        return Block(
            " ".join(text.split()),
            block_tag,
            block_flags,
            link_chars,
            panel_id,
            suspect_id,
        )

    parts = _MARKUP_RE.split(html)
    for text, tag, attribute_text in zip_longest(parts[::4], parts[2::4], parts[3::4]):
        flags = stack.flags[-1]
        if text and not flags & HIDDEN:
            if "&" in text:
                text = unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
            runs.append((text, flags))
            if text and not text.isspace():
                suspect_id = (
                    stack.suspects[-1]
                    if block_flags is None
                    else min(suspect_id, stack.suspects[-1])
                )
                block_flags = flags if block_flags is None else block_flags & flags
                link_chars += len(text.strip()) if flags & LINK else 0
        if not tag:
            continue

        tag_name = tag.lstrip("/").lower()
        if tag_name not in _INLINE_TAGS and not flags & HIDDEN:
            if block_flags is not None:
                blocks.append(build_block())
            runs, link_chars, block_flags, block_tag = [], 0, None, tag_name
        if tag[0] == "/":
            stack.close(tag_name)
        elif (
            tag_name not in _VOID_TAGS
            and not attribute_text.endswith((" /", '"/', "'/"))
            and attribute_text != "/"
        ):
            stack.open(
                tag_name,
                (
                    _get_element_flags(tag_name, attribute_text)
                    if attribute_text
                    else _FLAGS_BY_ELEMENT.get(tag_name, 0)
                ),
            )
    if block_flags is not None:
        blocks.append(build_block())
    return blocks
