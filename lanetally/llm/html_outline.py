"""Parse an HTML page into text blocks and scored containers, tolerating malformed markup."""

from __future__ import annotations

import hashlib
import html
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# These character references are outside the Unicode range, and the longest exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags grouped by structural role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_GROUP_TAGS = frozenset(
    "blockquote details dl fieldset figure hgroup ol table tbody tfoot thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_TAGS = _HEADING_TAGS | frozenset(
    "address br caption dd dt figcaption hr legend li p pre summary th".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _GROUP_TAGS | _LINE_TAGS
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Elements whose text is never prose.
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# Tags, ARIA roles and class or id tokens that indicate boilerplate. Layout elements often wrap the article too.
_ASIDE_TAGS = frozenset("aside dialog footer".split())
_LAYOUT_TAGS = frozenset("form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
_ASIDE_WORDS = _ADVERT_WORDS | frozenset(
    "alertdialog breadcrumb breadcrumbs comment commentlist comments complementary contentinfo cookie dialog disqus "
    "foot footer modal newsletter notice pager pagination paywall popup replies respond signup subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "aside banner header masthead menu nav navbar sidebar toolbar topbar widget".split()
)
# These can also be the topic of an article section, so they do not indicate boilerplate in an id or a section's class.
_TOPICAL_WORDS = frozenset(
    "advertising alert consent cookies copyright disclaimer discussion gdpr navigation recommended related reply "
    "search share sharing side social".split()
)
# Generic tokens that carry no information about an element's content.
_FILLER_WORDS = frozenset(
    "area bar block bottom box buttons container inner left links list right section site slot top unit wrap "
    "wrapper".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Modifier classes, which describe a state or topic rather than the element's role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(has|no|with|without|is|tag|topic|category)[-_]|.*[-_](open|closed|enabled|disabled|free)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Fraction of a container's weight propagated to its parent, so the parent only scores higher when the text is
# spread across its children. Inside an ``article`` element, the full weight is propagated.
INHERITED_WEIGHT_RATIO = 0.6
# Score multipliers: for a container marked as content, for its own text if it has a headline, and for each
# likely boilerplate element among the container and its ancestors.
CONTENT_BONUS = 2.0
HEADLINE_BONUS = 2.0
CLUTTER_PENALTY = 0.1
MENU_LINK_DENSITY = 0.75
# A block in an article's header is a lead rather than a byline if it ends a sentence or has at least this many words.
MIN_LEAD_WORDS = 10
# SHA-256 digests are truncated to this many bytes.
DIGEST_BYTES = 16


@dataclass(frozen=True)
class Kind:
    """An element's classification, derived from its start tag.

    ``step`` is its path segment: the tag and classes with serial numbers normalized. Only ``silent`` elements have
    their text skipped during parsing. A ``suspect`` element is likely boilerplate: it is penalized, and excluded unless
    it is or contains the article. ``plain`` marks unambiguous boilerplate, whose names suggest no other role, and
    ``aside`` marks the subset of those that almost never contain an article.
    """

    tag: str
    step: str = ""
    silent: bool = False
    suspect: bool = False
    plain: bool = False
    aside: bool = False
    content: bool = False


class Element:
    """An element that spans the page's blocks from ``first`` to ``end`` (exclusive), nested ``depth`` containers deep.

    ``weight`` measures its non-link text, and ``inherited`` is the portion propagated from nested containers. The
    flags of its ``kind`` apply to all descendants, and ``suspect`` counts the suspect elements in its lineage.
    """

    weight = inherited = chars = link_chars = links = score = 0
    headed = titled = False

    def __init__(self, kind: Kind, parent: Element | None, first: int):
        self.kind = kind
        self.parent = parent
        self.first = first
        self.end = first
        self.depth = parent.depth + (kind.tag in _CONTAINER_TAGS) if parent else 0
        parent_flags = parent or kind
        self.silent = kind.silent or parent_flags.silent
        self.suspect = kind.suspect + parent_flags.suspect
        self.plain = kind.plain or parent_flags.plain
        self.aside = kind.aside or parent_flags.aside

    def may_be_article(self) -> bool:
        """Return whether this element is an article candidate.

        Inside unambiguous boilerplate, a container must be marked as content. Inside an aside, it also needs a headline.
        """
        if self.kind.tag not in _CONTAINER_TAGS or self.kind.plain or not self.weight:
            return False
        return not self.plain or (self.kind.content and (self.titled or not self.aside))

    def is_menu(self) -> bool:
        """Return whether this is a block element with high link density and at least two links (three for a line)."""
        has_min_links = (
            self.links >= (3 if self.kind.tag in _LINE_TAGS else 2)
            and self.kind.tag in _BLOCK_TAGS
        )
        return (
            has_min_links
            and self.link_chars > MENU_LINK_DENSITY * self.chars
            and self.parent is not None
        )

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, excluding the root."""
        element = self
        while element.parent is not None:
            yield element
            element = element.parent

    def path(self) -> str:
        """Return the container path from the root to this element, such as ``/div.page/article.post``."""
        segments = [
            element.kind.step
            for element in self.lineage()
            if element.kind.tag in _CONTAINER_TAGS
        ]
        return "/" + "/".join(reversed(segments))


class Outline:
    """A parsed page: its text ``blocks`` and its candidate article ``containers``, children before parents.

    ``kind_cache`` memoizes start tag classifications and should be shared across pages.
    """

    def __init__(self, markup: str, kind_cache: dict[tuple[str, str], Kind]):
        self.blocks: list[str] = []
        self.containers: list[Element] = []
        self._clutter: list[Element] = []
        self._headings: dict[int, str] = {}
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._current = Element(Kind("div"), None, 0)
        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", markup.removeprefix("\ufeff"))
        )
        self._add_text(parts[0])
        for index, (closing, tag, attributes, text) in enumerate(
            zip(*(parts[start::5] for start in range(2, 6)))
        ):
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                kind = kind_cache.get((tag, attributes)) or kind_cache.setdefault(
                    (tag, attributes), _classify_tag(tag, attributes)
                )
                # Skip unclosed silent inline elements, which would otherwise hide the rest of the page.
                if (
                    not kind.silent
                    or kind.tag in _BLOCK_TAGS
                    or _has_closing_tag(parts, index)
                ):
                    self._start_tag(kind, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._current is not None:
            self._close()

    def best(self, candidates: list[Element] | None = None) -> Element | None:
        return max(
            self.containers if candidates is None else candidates,
            key=lambda element: element.score,
            default=None,
        )

    def at(self, path: str) -> Element | None:
        """Return the highest-scoring container with the given path, if any."""
        leaf_key = path.rstrip("/").count("/"), path.rpartition("/")[2]
        candidates = (
            container
            for container in self.containers
            if (container.depth, container.kind.step) == leaf_key
        )
        return self.best(
            [container for container in candidates if container.path() == path]
        )

    def path_digests(self) -> dict[Element, bytes]:
        """Hash each container's path incrementally, since the full path strings grow quadratically with depth."""
        hashers, digests = {}, {}
        for container in self.containers:
            for element in reversed(
                list(
                    takewhile(
                        lambda ancestor: ancestor not in hashers, container.lineage()
                    )
                )
            ):
                hashers[element] = (
                    hashers[element.parent].copy()
                    if element.parent in hashers
                    else hashlib.sha256()
                )
                if element.kind.tag in _CONTAINER_TAGS:
                    hashers[element].update(f"/{element.kind.step}".encode())
            hasher = hashers[container] if container.parent else hashlib.sha256(b"/")
            digests[container] = hasher.digest()[:DIGEST_BYTES]
        return digests

    def text(self, article: Element) -> str:
        """Return the text of ``article`` and its siblings with the same named start tag, excluding nested boilerplate.

        A headline immediately before the article is included, as are the headings and lead in the article's own header.
        """
        is_named = article.kind.step not in ("div", "td", "section", "")
        siblings = [
            part
            for part in self.containers
            if part.parent is article.parent and part.kind is article.kind
        ]
        blocks = [
            block
            for part in (siblings if is_named else [article])
            for block in range(part.first, part.end)
        ]

        protected = {*article.lineage(), *siblings}
        boilerplate = [element for element in self._clutter if element not in protected]
        header_blocks = _get_covered_blocks(
            element for element in boilerplate if "header" in element.kind.step
        )
        dropped = _get_covered_blocks(
            element for element in boilerplate if "header" not in element.kind.step
        )
        headlines = {block for block, tag in self._headings.items() if tag == "h1"}
        if blocks[0] - 1 in headlines - header_blocks and headlines.isdisjoint(blocks):
            blocks.insert(0, blocks[0] - 1)
        dropped |= {
            block
            for block in header_blocks - self._headings.keys()
            if not _is_lead(self.blocks[block])
        }
        return "\n".join(self.blocks[block] for block in blocks if block not in dropped)

    def _add_text(self, text: str) -> None:
        if not self._current.silent:
            self._pieces.append(html.unescape(text))
            if self._open["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _start_tag(self, kind: Kind, attributes: str) -> None:
        if kind.tag in _BLOCK_TAGS:
            self._end_block()
            if kind.tag != "br":
                self._end_tag("p")
                while self._current.kind.tag in _IMPLIED_END_TAGS.get(kind.tag, ()):
                    self._close()
        if (
            kind.tag not in _VOID_TAGS
            and kind.tag not in _DOCUMENT_TAGS
            and not (kind.tag == "svg" and attributes.endswith("/"))
        ):
            self._current = Element(kind, self._current, len(self.blocks))
            self._open[kind.tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_open_count:
            self._close()

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                if self._current.kind.tag in _HEADING_TAGS:
                    self._headings[len(self.blocks)] = self._current.kind.tag
                self.blocks.append(block)
                link_chars = min(self._link_chars, len(block))
                self._current.weight += len(block) - link_chars
                self._current.chars += len(block)
                self._current.link_chars += link_chars
            self._pieces, self._link_chars = [], 0

    def _close(self) -> None:
        element = self._current
        kind = self._current.kind
        parent = self._current.parent
        self._current, element.end = parent, len(self.blocks)
        self._open[kind.tag] -= 1
        is_menu = element.is_menu()
        if element.may_be_article() and not is_menu:
            own_weight = (
                element.weight - element.inherited
            ) * HEADLINE_BONUS**element.headed
            element.score = (
                (own_weight + element.inherited)
                * CONTENT_BONUS**kind.content
                * CLUTTER_PENALTY**element.suspect
            )
            self.containers.append(element)
        if parent is not None and (element.titled or kind.tag == "h1"):
            parent.titled = True
        if element.chars and (kind.suspect or is_menu):
            self._clutter.append(element)
        elif parent is not None:
            if kind.tag in _CONTAINER_TAGS and (
                kind.tag == "article" or not self._open["article"]
            ):
                parent.weight += INHERITED_WEIGHT_RATIO * element.weight
                parent.inherited += INHERITED_WEIGHT_RATIO * element.weight
            else:
                parent.weight += element.weight
                parent.inherited += element.inherited
                parent.headed |= element.headed or kind.tag == "h1"
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (kind.tag == "a")


def _get_covered_blocks(elements: Iterable[Element]) -> set[int]:
    """Return the block indices covered by the elements, visiting each block once regardless of nesting."""
    blocks, max_end = set(), 0
    for start, end in sorted((element.first, element.end) for element in elements):
        blocks.update(range(max(start, max_end), end))
        max_end = max(max_end, end)
    return blocks


def _has_closing_tag(parts: list[str | None], match_index: int) -> bool:
    """Return whether the next tag with the same name as the start tag at ``match_index`` is a closing tag."""
    tag = parts[5 * match_index + 3].lower()
    same_tag_indices = (
        i
        for i in range(5 * match_index + 8, len(parts), 5)
        if (parts[i] or "").lower() == tag
    )
    return any(parts[i - 1] for i in islice(same_tag_indices, 1))


def _is_lead(block: str) -> bool:
    return (
        block.endswith((".", "!", "?", "。")) or block.count(" ") + 1 >= MIN_LEAD_WORDS
    )


def _tokenize_names(names: Iterable[str]) -> set[str]:
    return {
        word.lower().rstrip(string.digits)
        for word in _NAME_WORD_PATTERN.findall(" ".join(names))
    } - {""}


def _classify_tag(tag: str, attributes: str) -> Kind:
    tag = tag.lower()
    attrs = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = sorted(
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_NAME_PATTERN.match(name)
    )
    # Heading and section ids are usually slugs of the title, so they can contain arbitrary words.
    element_id = (
        ""
        if tag in _HEADING_TAGS or attrs.get("id", "").count("-") > 1
        else attrs.get("id", "")
    )
    non_id_words = _tokenize_names(
        [*classes, *(attrs.get(name, "") for name in ("role", "itemprop"))]
    )
    words = non_id_words | _tokenize_names([element_id])

    boilerplate_words = words & (_ASIDE_WORDS | _LAYOUT_WORDS) | (
        set() if tag == "section" else non_id_words & _TOPICAL_WORDS
    )
    has_boilerplate_name = (
        bool(boilerplate_words)
        and words <= boilerplate_words | _TOPICAL_WORDS | _FILLER_WORDS
    )
    is_aria_hidden = attrs.get("aria-hidden") == "true"
    is_aside = (
        is_aria_hidden
        or tag in _ASIDE_TAGS
        or (has_boilerplate_name and bool(boilerplate_words & _ASIDE_WORDS))
    )
    # Some sites wrap their whole page in a form.
    is_boilerplate = is_aside or has_boilerplate_name or tag in _LAYOUT_TAGS - {"form"}
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    is_inline_boilerplate = tag not in _BLOCK_TAGS and (
        is_aria_hidden or (has_boilerplate_name and boilerplate_words <= _ADVERT_WORDS)
    )
    return Kind(
        tag,
        step=_SERIAL_NUMBER_PATTERN.sub(
            "0", ".".join([tag, *(classes or element_id.split())])
        ).replace("/", ""),
        silent=bool(is_hidden or tag in _CONTROL_TAGS or is_inline_boilerplate),
        suspect=is_boilerplate
        or (tag in _BLOCK_TAGS and (bool(boilerplate_words) or tag in _LAYOUT_TAGS)),
        plain=is_boilerplate,
        aside=is_aside,
        content=bool(({tag} | words) & _CONTENT_WORDS),
    )
