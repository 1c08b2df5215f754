"""Parse a web page into a tree of scored containers. Tolerates arbitrarily malformed HTML."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from zlib import crc32

# HTML tags grouped by role.
CONTAINERS = frozenset("article body center div form main section td".split())
BLOCKS = CONTAINERS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = "iframe noembed noframes noscript script style textarea title".split()
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
# Inside these tags, classes such as "comment" describe the code and do not indicate boilerplate.
CODE_TAGS = ("code", "pre")
# Open elements that each block start tag implicitly closes. Other blocks close only <p>.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog
    disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Weight multiplier applied once per container between the text and the element being scored.
_DECAY = 0.6
_LANDMARK_BONUS = 2.0
_LINK_WEIGHT = 0.1
# A container with a headline and this much text is an article, so its bonus does not propagate up.
_ARTICLE_CHARS = 200
_MENU_TAGS = CONTAINERS | {"dl", "ol", "table", "ul"}
_BOX_TAGS = _MENU_TAGS | {"p"}

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes that describe page state or topic rather than an element's role.
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category|author)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")


def key_of(path: str) -> int:
    """Return the CRC32 checksum of a path.

    Elements compute it incrementally from their parent's, avoiding long strings on deep pages.
    """
    return crc32(path.encode())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `path_key` equals `key_of(path)`, and counts include descendants."""

    tag: str
    parent: "Element | None" = None
    step: str = ""
    path_key: int = 0
    exact_names: str = ""
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    has_landmark: bool = False
    has_headline: bool = False
    n_prose: int = 0
    n_linked: int = 0
    n_links: int = 0
    mass: float = 0.0

    @property
    def path(self) -> str:
        """Path of tags and classes from <body>, with digits masked and no positions or ids."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return "".join(reversed(segments))

    @property
    def score(self) -> float:
        """Depth-weighted text length, boosted for an <article> tag and for a headline."""
        n_signals = (
            1 + self.has_landmark if self.tag == "article" else self.has_headline
        )
        return self.mass * _LANDMARK_BONUS**n_signals

    def open_child(self, tag: str, attribute_text: str) -> "Element":
        """Create a child element from a start tag and its attributes."""
        child = Element(
            tag,
            self,
            f"/{tag}",
            in_link=self.in_link,
            is_furniture=tag in BOILERPLATE_TAGS,
        )
        words = {tag}
        if attribute_text:
            matches = _ATTRIBUTE.findall(attribute_text)
            attributes = {name.lower(): "".join(values) for name, *values in matches}
            classes = [
                c
                for c in attributes.get("class", "").split()
                if not _STATE_CLASS.match(c)
            ]
            # Ignore heading ids because they are generated from the heading text.
            element_id = (
                ""
                if tag in ("h1", "h2", "h3", "h4", "h5", "h6")
                else attributes.get("id", "")
            )
            names = " ".join([*classes, element_id, attributes.get("role", "")])
            words.update(word.lower() for word in _NAME_WORD.findall(names))
            child.step += "".join(
                sorted({"." + _DIGITS.sub("#", name) for name in classes})
            )
            child.exact_names = " ".join(classes) if tag == "section" else names.strip()
            child.in_link |= tag == "a" and "href" in attributes
            child.is_furniture |= (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or bool(_INVISIBLE.search(attributes.get("style", "")))
            )
        child.in_article = (
            self.in_article or tag == "main" or bool(words & ARTICLE_WORDS)
        )
        child.in_content = self.in_content or tag in CODE_TAGS
        is_page_header = "header" in words and not child.in_article
        has_boilerplate_name = is_page_header or bool(words & BOILERPLATE_WORDS)
        child.is_suspect = tag == "form" or (
            has_boilerplate_name and not child.in_content
        )
        child.path_key = crc32(child.step.encode(), self.path_key)
        return child


class Page:
    """A parsed page: elements in document order, and text runs with None at block boundaries."""

    def __init__(self, html: str):
        self._elements = [Element("body", step="body", path_key=key_of("body"))]
        self._runs: list[tuple[Element, str] | None] = []
        self._parse(html.removeprefix("\ufeff"))
        self._mark_furniture()
        for element in reversed(self._elements[1:]):
            if not element.is_furniture:
                is_container = element.tag in CONTAINERS
                element.parent.mass += element.mass * (_DECAY if is_container else 1)
                if not is_container or element.mass < _ARTICLE_CHARS:
                    element.parent.has_headline |= (
                        element.has_headline or element.tag == "h1"
                    )

    def containers(self) -> list[Element]:
        """Return the non-boilerplate containers that have text, highest score first."""
        candidates = (
            e for e in self._elements if e.tag in CONTAINERS and not e.is_furniture
        )
        return sorted(
            (e for e in candidates if e.mass > 0), key=lambda element: -element.score
        )

    def boxes_in(self, container: Element) -> list[tuple[Element, int]]:
        """Return (block, checksum) pairs for a container's outermost blocks that have a class.

        Blocks are deduplicated by path, and the checksum covers the text of all blocks at that
        path. Headings are excluded.
        """
        block_by_element = {container: None}
        first_by_path = {}
        checksums = {}
        for element in self._elements:
            if element.parent in block_by_element and not element.is_furniture:
                is_candidate = element.tag in _BOX_TAGS and "." in element.step
                block_by_element[element] = block_by_element[element.parent] or (
                    element if is_candidate else None
                )
        for element, text in filter(None, self._runs):
            if block := block_by_element.get(element):
                block = first_by_path.setdefault(block.path_key, block)
                checksums[block] = crc32(text.encode(), checksums.get(block, 0))
        return list(checksums.items())

    def text_at(self, path: str, exclude_paths: Iterable[str] = ()) -> str:
        """Return the text at `path`, one block per line, skipping boilerplate and `exclude_paths`."""
        roots = self._parts_at(key_of(path))
        excluded_keys = set(map(key_of, exclude_paths))
        included = set()
        for element in self._elements:
            if element in roots or (
                element.parent in included
                and not element.is_furniture
                and element.path_key not in excluded_keys
            ):
                included.add(element)
        blocks, fragments = [], []
        for run in [*self._runs, None]:
            if run is None and fragments:
                blocks.append(" ".join("".join(fragments).split()))
                fragments = []
            elif run is not None and run[0] in included:
                fragments.append(unescape(run[1]))
        return "\n".join(filter(None, blocks))

    def _parts_at(self, path_key: int) -> set[Element]:
        """Return the top container at a path and any continuations with the same `exact_names`."""
        matches = [
            element for element in self.containers() if element.path_key == path_key
        ]
        if matches and matches[0].has_headline and matches[0].tag != "section":
            return {matches[0]}
        return {
            element
            for element in matches
            if element.exact_names == matches[0].exact_names
        }

    def _parse(self, html: str) -> None:
        stack = _OpenElementStack(self._elements[0])
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(stack.current, html[pos : markup.start()])
            pos, (slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in BLOCKS or tag in ("br", "hr"):
                self._runs.append(None)
            if tag in VOID or tag in ("", "html", "head", "body"):
                continue
            if slash:
                stack.end(tag)
            elif attributes.endswith("/") and tag not in BLOCKS and tag != "a":
                continue
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
            else:
                self._elements.append(stack.start(tag, attributes))
        self._add_text(stack.current, html[pos:])

    def _add_text(self, element: Element, text: str) -> None:
        if text:
            self._runs.append((element, text))
            n_chars = len(text.strip())
            element.n_linked += n_chars * element.in_link
            element.n_prose += n_chars * (not element.in_link)
            element.mass += n_chars * (_LINK_WEIGHT if element.in_link else 1)

    def _mark_furniture(self) -> None:
        """Classify suspected boilerplate and link lists, and propagate the flag to descendants."""
        for element in reversed(self._elements[1:]):
            parent = element.parent
            element.has_landmark |= element.tag in ("h1", "main")
            parent.has_landmark |= element.has_landmark
            if not element.is_furniture:
                parent.n_prose += element.n_prose
                parent.n_linked += element.n_linked
                parent.n_links += element.n_links + (element.tag == "a")
        total_prose_chars = self._elements[0].n_prose
        for element in self._elements[1:]:
            # Some layouts wrap the whole article in a form or a class such as "content-sidebar".
            wraps_article = (
                element.has_landmark and 3 * element.n_prose > total_prose_chars
            )
            is_menu = (
                element.tag in _MENU_TAGS
                and element.n_links >= (1 if "." in element.step else 3)
                and element.n_linked > 4 * element.n_prose
            )
            element.is_furniture |= element.parent.is_furniture or (
                (element.is_suspect or is_menu) and not wraps_article
            )


class _OpenElementStack:
    """Stack of open elements that applies HTML's rules for missing or misplaced end tags."""

    def __init__(self, body: Element):
        self.current = body
        self._blocks = [body]
        self._by_tag = defaultdict(list)

    def start(self, tag: str, attributes: str) -> Element:
        """Push a new element, first popping any elements that it implicitly closes."""
        if tag == "a":
            self.end(tag)
        while tag in BLOCKS and self._blocks[-1].tag in IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self.end(self._blocks[-1].tag)
        self.current = self.current.open_child(tag, attributes)
        if tag in BLOCKS:
            self._blocks.append(self.current)
        self._by_tag[tag].append(self._blocks[-1])
        return self.current

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags never close a block."""
        enclosing_blocks = self._by_tag[tag]
        if not enclosing_blocks or (
            tag not in BLOCKS and enclosing_blocks[-1] is not self._blocks[-1]
        ):
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self._by_tag[closed.tag].pop()
            if closed.tag in BLOCKS:
                self._blocks.pop()
            if closed.tag == tag:
                return
