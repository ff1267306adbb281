"""Parse possibly malformed HTML into a flat list of block tags and text blocks with their feature counts."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
CONTAINER_TAGS = set(
    """address article aside body center details dialog div fieldset footer form head header hr html main menu nav
    section summary table tbody td tfoot th thead tr""".split()
)
# Tags, and keywords in a class, id or role, that identify the boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)

TAG_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip names such as "has-sidebar" or "comments-open", which describe nearby content rather than the element itself.
ATTRIBUTE_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|[a-z]++-(?:enabled|open|closed)|([A-Z]?[a-z]+|[A-Z]+)"
)
# Word count multiplier that favours containers in an article element when choosing the densest container.
ARTICLE_BONUS = 4


@dataclass(slots=True)
class Item:
    """A block tag or text block. ``counts`` holds its word and tag counts by kind."""

    counts: dict[str, int]
    text: str = ""


@dataclass(slots=True)
class Element:
    """An open or closed element, with its item range, its ancestors, and the boilerplate tag that hides it, if any."""

    name: str
    start: int
    parent: "Element | None" = None
    article: "Element | None" = None
    container: "Element | None" = None
    hidden_by: str | None = None
    block_depth: int = 0
    stop: int = 0
    words: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page, with the item ranges of the container with the most words of its own and of its article."""

    items: list[Item]
    densest: range
    article: range | None


class PageParser:
    """Single-pass parser for one page. Drops scripts and styles, and collapses each boilerplate element to one tag."""

    def __init__(self) -> None:
        self.items: list[Item] = []
        self.top = Element("", 0)
        self.top.container = self.top
        self.containers = [self.top]
        self.open: dict[str, list[Element]] = defaultdict(
            list, {self.top.name: [self.top]}
        )
        self.texts: list[str] = []
        self.counts: dict[str, int] = {}

    def read(self, html: str) -> Page:
        pos = 0
        while tag := TAG_PATTERN.search(html, pos):
            self._text(html[pos : tag.start()])
            pos, (slash, name, attributes) = tag.end(), tag.groups()
            if not (name := name and name.lower()):
                continue
            if slash:
                self._end(name)
            elif name not in RAW_TEXT_TAGS:
                self._start(name, attributes)
            elif not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}[\s/>]", re.I).search(html, pos)
                pos = end_tag.start() if end_tag else len(html)
        self._text(html[pos:])
        self._end_block()
        while self.top:
            self._pop()
        densest = max(
            self.containers,
            key=lambda element: element.words
            * (ARTICLE_BONUS if element.article else 1),
        )
        article = densest.article and range(densest.article.start, densest.article.stop)
        return Page(self.items, range(densest.start, densest.stop), article)

    def _text(self, raw: str) -> None:
        if raw and not self.top.hidden_by:
            self.texts.append(text := _decode_entities(raw))
            kind = "link word" if self.open["a"] else "word"
            # Count at least one word per twelve characters to handle languages written without spaces.
            self.counts[kind] = self.counts.get(kind, 0) + max(
                len(text.split()), len(text.strip()) // 12
            )

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in PROSE_TAGS or name in CONTAINER_TAGS
        if is_block and self.open["p"] and self.top.hidden_by in (None, "p"):
            self._end("p")
        if name == self.top.name and name in ("a", "dd", "dt", "li", "td", "th", "tr"):
            self._end(name)
        parent = self.top
        # Some sites wrap the whole page in a form, or leave elements unclosed before the main element.
        if name == "main" or (name == "article" and parent.hidden_by == "form"):
            parent.hidden_by = None
        hidden_by = parent.hidden_by or (
            name if _is_boilerplate(name, attributes, parent) else None
        )
        if not parent.hidden_by:
            self._tag("furniture" if hidden_by else name, is_block)
        if name not in VOID_TAGS and not (
            attributes.endswith("/") and not is_block and name != "a"
        ):
            depth = parent.block_depth + is_block
            self.top = Element(
                name,
                len(self.items),
                parent,
                parent.article,
                parent.container,
                hidden_by,
                depth,
            )
            self.open[name].append(self.top)
            if name in CONTAINER_TAGS and not hidden_by:
                self.top.container = self.top
                self.top.article = self.top if name == "article" else parent.article
                self.containers.append(self.top)

    def _end(self, name: str) -> None:
        is_block = name in PROSE_TAGS or name in CONTAINER_TAGS
        hidden_by = self.top.hidden_by
        open_element = self.open[name][-1] if self.open[name] else None
        # An inline end tag does not close elements across a block boundary.
        if open_element and (
            is_block
            or hidden_by == name
            or open_element.block_depth == self.top.block_depth
        ):
            if is_block and not open_element.hidden_by:
                self._end_block()
            while self._pop() is not open_element:
                pass
            hidden_by = open_element.hidden_by
        if not hidden_by:
            self._tag(name, is_block)

    def _pop(self) -> Element:
        element, self.top = self.top, self.top.parent
        element.stop = len(self.items)
        self.open[element.name].pop()
        return element

    def _tag(self, name: str, is_block: bool) -> None:
        if is_block:
            self._end_block()
            self.items.append(Item({name: 1}))
        else:
            kind = name if name in ("a", "br", "img") else "inline"
            self.counts[kind] = self.counts.get(kind, 0) + 1
            if name == "br":
                self.texts.append(" ")

    def _end_block(self) -> None:
        if not self.counts:
            return
        counts = self.counts
        text = " ".join("".join(self.texts).split())
        self.counts, self.texts = {}, []
        if any(self.open[heading] for heading in HEADING_TAGS):
            counts["heading word"] = counts.pop("word", 0)
        # A div or td with direct text and no line breaks acts as a paragraph, so credit its parent container.
        container = self.top.container
        if (
            container is self.top
            and container.name in ("div", "td")
            and "br" not in counts
        ):
            container = container.parent.container
        container.words += counts.get("word", 0) + counts.get("heading word", 0)
        self.items.append(Item(counts, text))


def _decode_entities(raw: str) -> str:
    # Python cannot parse integers with thousands of digits. They are never valid code points, so replace them first.
    return unescape(
        re.sub(r"&#0*+\d{9,}+;?", "�", re.sub(r"&#0++(?=\d)", "&#", raw))
        if "&#" in raw
        else raw
    )


def _is_boilerplate(name: str, attributes: str, parent: Element) -> bool:
    """Detect boilerplate by tag, class, id, role or visibility. An article's header is kept, as it holds the title."""
    if name in ("html", "body", "main"):
        return False
    markers = {name} & BOILERPLATE_TAGS
    for key, value in ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            markers |= {
                word.lower() for word in ATTRIBUTE_WORD_PATTERN.findall(value)
            } & BOILERPLATE_KEYWORDS
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "").lower()
        ):
            return True
    return bool(markers - {"header"} if parent.article else markers)
