"""Parse HTML into a tree of block elements with text leaves, and extract per-node features."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements that always end a text block. Other elements do so only when they appear between blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
HIDDEN_TAGS = frozenset(
    """annotation annotation-xml audio canvas iframe noscript script style svg template textarea
    title video""".split()
)
IMPLIED_TAGS = frozenset({"html", "head", "body"})

# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tag names (<name>) and class, id and role tokens that set each flag. A trailing question mark
# denotes an ambiguous token: a common word that could also name a section of the article itself.
FLAG_KEYWORDS = {
    "article": "<article> articlebody",
    "main": "<main> main",
    "content": "article content entry post story text body blog prose",
    "section": "<section>",
    "headline": "<h1>",
    "heading": "<h2> <h3> <h4> <h5> <h6>",
    "paragraph": "<p> <blockquote> <pre> <figure> <figcaption>",
    "list": "<ul> <ol> <dl> <li> <dt> <dd>",
    "table": "<table> <thead> <tbody> <tr> <td> <th> <caption>",
    "layout": """area articles bar block bottom box buttons col container inline left links list
        page posts right section site slot top wrap wrapper""",
    "doubtful": "",
    "header": "<header> header masthead topbar logo",
    "menu": "<nav> <menu> nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip?",
    "footer": "<footer> footer contentinfo copyright? colophon legal?",
    "sidebar": "<aside> aside sidebar side? rail? complementary widget widgets",
    "notice": """<dialog> notice? cookie cookies? consent? gdpr alert? popup modal dialog paywall
        banner""",
    "advert": """ad ads advert adverts advertisement advertising? adsbygoogle sponsor sponsored
        promo""",
    "form": """<form> <button> <select> <label> <fieldset>
        form? search? login newsletter subscribe signup""",
    "comments": """comment comments reply replies respond responses? discussion? feedback?
        kommentar kommentare commentaire commentaires comentario comentarios""",
    "extras": "share? sharing? social? related? recommended? trending? popular? tags byline meta?",
    "hidden": "<hidden>",
}
_FLAG_BITS = {name: 1 << index for index, name in enumerate(FLAG_KEYWORDS)}
_RAW_KEYWORD_FLAGS = {
    token: _FLAG_BITS[name]
    for name, tokens in FLAG_KEYWORDS.items()
    for token in tokens.split()
}
_FLAG_BY_TOKEN = {token.rstrip("?"): bit for token, bit in _RAW_KEYWORD_FLAGS.items()}

# All flags from "header" onwards indicate boilerplate.
BOILERPLATE_MASK = (1 << len(FLAG_KEYWORDS)) - _FLAG_BITS["header"]

# Feature hashing: every token, keyword or not, also sets one of this many additional flags.
N_HASHED_FLAGS = 32

# Comment section headings and post bylines must have fewer characters than this.
SHORT_LINE_THRESHOLD = 50

# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)\W*(?:\d+ (?:responses|replies)\b.*|leave a (?:reply|comment)"
    r"|[\d ]*(?:readers?'? ?)?(?:comments?|kommentare?|commentaires?|comentarios?))[\W\d]*"
)
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r]|  ")
_WHITESPACE_RUN = re.compile(r"[ \t-\r]+")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,}")


@lru_cache(maxsize=4096)
def _get_attribute_flags(tag: str, attribute: str, value: str) -> int:
    """Return an attribute's flags. Names that may describe the topic are only flagged doubtful."""
    flags = 0
    for name in value.split():
        tokens = {token.lower() for token in _TOKEN.findall(name)}
        name_flags = sum(
            {_FLAG_BY_TOKEN.get(token, 0) for token in (name.lower(), *tokens)}
        )
        has_unknown_tokens = not tokens <= _FLAG_BY_TOKEN.keys()
        if not any(
            _RAW_KEYWORD_FLAGS.get(token, 0) & BOILERPLATE_MASK for token in tokens
        ):
            is_ambiguous = has_unknown_tokens or attribute == "id" or tag == "section"
        else:
            is_anchor = attribute == "id" and (tag == "section" or tag in HEADING_TAGS)
            is_ambiguous = has_unknown_tokens and (is_anchor or tag == "main")
        if name_flags & BOILERPLATE_MASK and (
            is_ambiguous or _STATE_CLASS.fullmatch(name)
        ):
            name_flags = name_flags & ~BOILERPLATE_MASK | _FLAG_BITS["doubtful"]
        flags |= name_flags
        for token in tokens:
            flags |= (
                1 << len(FLAG_KEYWORDS) + zlib.crc32(token.encode()) % N_HASHED_FLAGS
            )
    return flags


class Page(HTMLParser):
    """A parsed HTML page with its nodes in document order; node 0 is the root.

    Each row of `nodes` holds the parent, depth, own flags, flags inherited from all ancestors,
    nearest boilerplate ancestor or self (0 if none), and the node's own counts of characters, link
    characters, punctuation and inline tags. `blocks` maps leaf nodes to their text. Missing and
    unmatched end tags are tolerated.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes, self.ends = [(0,) * 9], {}
        self.blocks: dict[int, str] = {}
        self._open, self._n_open = [("", 0)], Counter()
        self._pieces: list[str] = []
        self._link_chars = self._inline_tags = self._link_depth = 0
        self._unseen: list[str] = []
        self._in_formula = False
        self.feed(
            _OVERSIZED_CHAR_REFERENCE.sub(
                "&#65533", html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        self.close()
        self._end_block()
        while self._open:
            self._pop()

    def handle_starttag(self, tag, attrs):
        if self._unseen:
            self._unseen += [tag] * (tag == self._unseen[0])
        elif tag in HIDDEN_TAGS:
            self._unseen = [tag]
        elif tag == "br":
            self._pieces.append(" ")
        elif self._runs_on(tag):
            self._inline_tags += 1
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_depth = len(self._open)
        elif tag not in IMPLIED_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            if tag not in VOID_TAGS:
                self._open.append((tag, self._add(self._marks(tag, attrs), 0, 0, 0, 0)))
                self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif tag == "math":
            self._in_formula = False
        elif tag == "a":
            self._link_depth = 0
        elif self._n_open[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def parse_marked_section(self, i, report=1):
        """Parse `<![...` as a comment, per the HTML spec. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _runs_on(self, tag: str) -> bool:
        """Return whether the element is treated as inline within the current text block."""
        self._in_formula = tag not in BLOCK_TAGS and (self._in_formula or tag == "math")
        if tag in INLINE_TAGS or tag in BLOCK_TAGS or self._in_formula:
            return tag not in BLOCK_TAGS
        parent = self._open[-1][0]
        return (
            parent == "p"
            or parent in HEADING_TAGS
            or any(map(str.strip, self._pieces[-3:]))
        )

    @staticmethod
    def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> int:
        flags = _FLAG_BY_TOKEN.get(f"<{tag}>", 0)
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES and value:
                flags |= _get_attribute_flags(tag, name, value)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                flags |= _FLAG_BITS["hidden"]
        return flags

    def _add(self, flags: int, *counts: int) -> int:
        index, parent = len(self.nodes), self._open[-1][1]
        _, depth, parent_flags, inherited, boilerplate = self.nodes[parent][:5]
        boilerplate = index if flags & BOILERPLATE_MASK else boilerplate
        self.nodes.append(
            (parent, depth + 1, flags, inherited | parent_flags, boilerplate, *counts)
        )
        self.ends[index] = index + 1
        return index

    def _pop(self) -> str:
        tag, index = self._open.pop()
        self._n_open[tag] -= 1
        self.ends[index] = len(self.nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces)
        if text.strip():
            text = (
                _WHITESPACE_RUN.sub(" ", text)
                if _COLLAPSIBLE_WHITESPACE.search(text)
                else text
            ).strip(" ")
            link_chars = min(self._link_chars, len(text))
            n_punct = text.count(".") + text.count(",")
            self.blocks[
                self._add(0, len(text), link_chars, n_punct, self._inline_tags)
            ] = text
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0


def extract_node_features(pages: list[Page]) -> np.ndarray:
    """Return an (n_features, n_nodes) matrix for the concatenated nodes of all pages."""
    nodes = _NodeArrays(pages)
    subtree, parent = nodes.subtree(), nodes.parent
    ancestors = [
        values[node] for node in (parent, parent[parent]) for values in subtree[2::2]
    ]
    context = [*nodes.siblings(), *nodes.setting(), *ancestors, *nodes.regions()]
    return np.array([*subtree, *context, *nodes.tokens()], np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _NodeArrays:
    """Columnar node data for a batch of pages. Document order keeps each subtree contiguous."""

    def __init__(self, pages: list[Page]):
        sizes = [len(page.nodes) for page in pages]
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        table = np.array([node for page in pages for node in page.nodes]).T
        (
            parent,
            self.depth,
            self.marks,
            inherited,
            boilerplate,
            self.own_chars,
            *own_counts,
        ) = table
        self.parent, self.furniture = parent + self.root, boilerplate + self.root
        self.index, self.around = np.arange(len(parent)), self.marks | inherited
        self.end = self.root + [
            page.ends[i] for page in pages for i in range(len(page.nodes))
        ]
        self.texts = [text for page in pages for text in page.blocks.values()]
        self.headlines = self.total(self.has("headline"))
        self._excuse_wrappers()

        self.chars, self.blocks = self.total(self.own_chars), self.total(
            self.own_chars > 0
        )
        self.linked, self.stops, self.inline_tags = map(self.total, own_counts)
        self.own_plain = (self.own_chars - own_counts[0]) * (
            self.around & BOILERPLATE_MASK == 0
        )
        self.plain = self.total(self.own_plain)
        self.in_article = self.total(self.own_plain * self.has("article", self.around))

    def has(self, names: str, flags: np.ndarray | None = None) -> np.ndarray:
        """Return whether any named flag is set in `flags` (default: each node's own flags)."""
        return (self.marks if flags is None else flags) & sum(
            map(_FLAG_BITS.get, names.split())
        ) > 0

    def total(self, values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
        """Sum `values` over each subtree, or over the given (start, stop) `bounds`."""
        prefix_sums, (start, stop) = np.r_[0, np.cumsum(values)], bounds or (
            self.index,
            self.end,
        )
        return prefix_sums[stop] - prefix_sums[start]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.index != self.root), len(values))

    def below(self, mask: np.ndarray, stop: np.ndarray | None = None) -> np.ndarray:
        """Propagate `mask` from each selected node to its subtree, or up to its `stop` if given."""
        return (
            np.maximum.accumulate(mask * (self.end if stop is None else stop))
            > self.index
        )

    def subtree(self) -> list[np.ndarray]:
        """Return text size and density features for each node's subtree."""
        chars, plain = self.chars, self.plain
        return [
            chars,
            self.blocks,
            _safe_ratio(self.linked, chars),
            _safe_ratio(self.stops, chars),
            _safe_ratio(chars, self.blocks),
            _safe_ratio(chars, self.end - self.index + self.inline_tags),
            _safe_ratio(chars, chars[self.root]),
            _safe_ratio(plain, chars),
            _safe_ratio(plain, plain[self.root]),
            _safe_ratio(self.in_article, chars),
            self.headlines,
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return features that compare each node with its siblings."""
        chars, parent = self.chars, self.parent
        n_children = self.of_children(chars > 0)
        largest_child = np.zeros_like(chars)
        np.maximum.at(largest_child, parent, chars * (self.index != self.root))
        return [
            n_children,
            n_children[parent],
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars, largest_child[parent]),
            _safe_ratio(self.total(self.own_chars, parent, self.index), chars[parent]),
        ]

    def setting(self) -> list[np.ndarray]:
        """Return positional and page-level features for each node."""
        root, chars = self.root, self.chars
        in_main = self.total(self.own_plain * self.has("main", self.around))
        return [
            self.depth,
            self.own_chars > 0,
            self.in_article[root] > 0,
            (self.in_article[root] > 0) & (self.in_article == 0),
            (in_main[root] > 0) & (in_main == 0),
            self.total(self.has("headline"), root, self.end)
            - 0.5 * (self.headlines[root] > 0),
            np.where(
                self.furniture > root,
                _safe_ratio(chars[self.furniture], chars[root]),
                -1,
            ),
            _safe_ratio(self.plain[root], chars[root]),
            self.marks & BOILERPLATE_MASK > 0,
            self.around & (BOILERPLATE_MASK - _FLAG_BITS["header"]) > 0,
        ]

    def regions(self) -> list[np.ndarray]:
        """Return features for each node's membership in regions inferred from the DOM structure.

        The story is the smallest subtree with a headline and body text. Unless it is flagged as the
        article, it may continue in sibling prose. A section is prose under a heading or in a
        <section>. A comment thread is a trailing sequence of posts with bylines, or any content
        after a comments heading.
        """
        chars = self.chars
        plain = self.plain
        parent = self.parent
        below = self.below
        is_leaf, last = self.own_chars > 0, len(chars) - 1
        first_leaf = np.minimum.accumulate(np.where(is_leaf, self.index, last)[::-1])[
            ::-1
        ]
        is_title = is_leaf & self.has("heading headline", self.around)
        has_story = (self.headlines > 0) & (
            self.total(self.own_plain * ~is_title) > self.linked
        )
        is_story = has_story & (self.of_children(has_story) == 0)

        is_byline = self._is_short_line(lambda text: text[-1] not in ".?!") & ~is_title
        is_post = is_byline[first_leaf] & (self.blocks > 1) & (2 * self.linked < chars)
        is_post &= ~self.has("table", self.around) & (
            self.of_children(self.has("list")) < 2
        )
        is_last = self.total(self.own_plain, self.end, self.end[parent]) == 0
        is_thread = (self.of_children(chars * is_post) > 0.6 * chars) & ~has_story
        is_thread_title = self._is_short_line(_COMMENTS_HEADING.fullmatch)
        starts_thread = (
            (self.of_children(is_thread_title) > 0)
            & (self.blocks == 1)
            & (self.linked == 0)
        )

        prose_chars = self.of_children(
            plain * self.has("paragraph heading list table section")
        )
        is_prose = (prose_chars > 0.7 * plain) & (3 * self.linked < chars) & ~is_thread
        is_section = is_prose & (is_title[first_leaf] | self.has("section"))
        is_intro = is_story & ~self.has("article main content")
        is_summary = is_intro & (self.index == parent + 1) & (self.blocks == 2)
        parent_has_intro = (self.of_children(is_intro) > 0)[parent]
        is_container = self.has("article main content") | (
            self.of_children(is_summary) > 0
        )
        in_story = below(is_story | parent_has_intro & is_container[parent])
        noise_signals = [
            below(is_thread & (is_last | ~in_story)) & has_story[self.root],
            below(starts_thread, self.end[parent])
            | is_thread_title[first_leaf] & (plain > 0) & ~has_story,
            below(
                self.has("doubtful") & ~is_section & ~has_story & ~self.has("heading")
            ),
            (self.furniture > self.root) & (self.headlines[self.furniture] == 0),
        ]
        outside_story = has_story[self.root] & ~has_story & ~in_story
        masks = map(
            below, (is_story, is_thread, is_section, is_prose & parent_has_intro)
        )
        return [
            has_story,
            outside_story,
            *masks,
            *noise_signals,
            sum(noise_signals),
            in_story > sum(noise_signals),
        ]

    def tokens(self) -> list[np.ndarray]:
        """Return indicator features for own and inherited keyword flags, and for hashed flags."""
        keywords = [
            self.has(name, flags)
            for flags in (self.marks, self.around)
            for name in FLAG_KEYWORDS
        ]
        return keywords + [
            self.around >> len(FLAG_KEYWORDS) + bit & 1 for bit in range(N_HASHED_FLAGS)
        ]

    def _excuse_wrappers(self) -> None:
        """Treat boilerplate containing a headline and paragraphs as an article wrapper.

        Does not apply if the page has a headline or article outside boilerplate.
        """
        is_content = self.around & BOILERPLATE_MASK == 0
        has_other_article = (
            self.total(is_content & self.has("headline article"))[self.root] > 0
        )
        is_wrapper = (self.headlines > 0) & (self.total(self.has("paragraph")) > 0)
        is_wrapper &= ~self.has("header") & ~has_other_article
        self.furniture = np.where(is_wrapper[self.furniture], self.root, self.furniture)
        self.around &= ~BOILERPLATE_MASK
        for name in (
            name for name in FLAG_KEYWORDS if _FLAG_BITS[name] & BOILERPLATE_MASK
        ):
            self.around |= _FLAG_BITS[name] * self.below(self.has(name) & ~is_wrapper)

    def _is_short_line(self, predicate: Callable[[str], object]) -> np.ndarray:
        mask = np.zeros(len(self.index), bool)
        mask[self.own_chars > 0] = [
            len(t) < SHORT_LINE_THRESHOLD and bool(predicate(t)) for t in self.texts
        ]
        return mask
