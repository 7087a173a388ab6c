"""Parse an HTML page into a flat list of visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import IntEnum
from html.parser import HTMLParser

# Elements that start and end a text block. All others, including unknown ones, are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Tags, roles and class or id tokens that mark boilerplate. An <article> nested in a BOILERPLATE_NAMES
# element is still boilerplate, such as a teaser or a comment. The other names may just be page wrappers.
BOILERPLATE_NAMES = frozenset(
    "aside comment comments complementary contentinfo dialog footer nav navigation related replies reply".split()
)
FURNITURE = BOILERPLATE_NAMES | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline consent cookie cookies copyright "
    "disclaimer foot form legal login masthead menu modal navbar newsletter notice pagination popup promo search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody content entry entry-content main main-content post post-body "
    "post-content story story-body".split()
)

_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_ENDED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PARTS = re.compile(r"[a-z]+")
# Prefixes of class names that describe a page's layout or topic, like `has-sidebar` or `tag-social`.
_DESCRIPTIVE_NAMES = ("has-", "with-", "no-", "tag-", "category-")


class Zone(IntEnum):
    """A block's page region as inferred from the markup, from least to most likely to be main text."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    UNMARKED_PAGE = 2
    ARTICLE = 3


@dataclass(frozen=True)
class _Scope:
    """An open element and the properties inherited by the text inside it."""

    tag: str = ""
    block: str = ""
    hidden: bool = False
    linked: bool = False
    heading: int = 0
    article: bool = False
    furniture: bool = False
    aside: bool = False

    def enter(self, tag: str, attributes: dict[str, str]) -> "_Scope":
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_link = tag == "a" and "href" in attributes
        child_scope = replace(
            self,
            tag=tag,
            hidden=self.hidden or bool(is_hidden),
            linked=self.linked or is_link,
        )
        if tag not in BLOCK_TAGS or tag in ("html", "body"):
            return child_scope

        names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            .lower()
            .split()
        )
        hints = {
            tag,
            *_NAME_PARTS.findall(
                " ".join(n for n in names if not n.startswith(_DESCRIPTIVE_NAMES))
            ),
        }
        is_article = tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(names)
        in_aside = self.aside or not BOILERPLATE_NAMES.isdisjoint(hints)
        is_boilerplate = not FURNITURE.isdisjoint(hints) or (
            "header" in hints and not self.article
        )
        inherits_boilerplate = self.furniture and tag not in ARTICLE_TAGS
        return replace(
            child_scope,
            block=tag,
            heading=_HEADINGS.get(tag, 0),
            article=self.article or is_article,
            furniture=in_aside or is_boilerplate or inherits_boilerplate,
            aside=in_aside,
        )


class _BlockParser(HTMLParser):
    """Collects text blocks, tolerating unclosed tags and unmatched end tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, int, int, _Scope]] = []
        self._scopes = [_Scope()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            if self._scopes[-1].block in ("p", *_ENDED_BY_SIBLING.get(tag, ())):
                self.handle_endtag(self._scopes[-1].block)
        if tag not in VOID_TAGS:
            self._scopes.append(
                self._scopes[-1].enter(
                    tag, {name: value or "" for name, value in attrs}
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_open_count, 0):
            self._open_tags[self._scopes.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.hidden:
            self._parts.append(data)
            self._linked_words += len(data.split()) if scope.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            self.blocks.append(
                (
                    " ".join(words),
                    len(words),
                    min(self._linked_words, len(words)),
                    self._scopes[-1],
                )
            )
        self._parts, self._linked_words = [], 0


def text_blocks(html: str) -> list[dict[str, object]]:
    """Return the page's blocks in order, with `text`, `words`, `linked_words`, `heading` level (or 0) and `zone`.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    parser = _BlockParser()
    # The extra space flushes a trailing character reference. Anything still buffered after that
    # is an incomplete tag or comment, which a browser would not render either.
    parser.feed(html + " ")
    parser.end_block()

    has_article = any(
        scope.article and not scope.furniture for *_, scope in parser.blocks
    )
    default_zone = Zone.BESIDE_ARTICLE if has_article else Zone.UNMARKED_PAGE
    return [
        {
            "text": text,
            "words": n_words,
            "linked_words": n_linked_words,
            "heading": scope.heading,
            "zone": int(
                Zone.FURNITURE
                if scope.furniture
                else Zone.ARTICLE if scope.article else default_zone
            ),
        }
        for text, n_words, n_linked_words, scope in parser.blocks
    ]
