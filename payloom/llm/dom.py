"""Parse web pages into block-level DOM trees and extract features for each node."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from typing import Self

import numpy as np

# Block-level tags, grouped by role. All other tags are inline, except that a `span` or `ins` with
# a boilerplate hint in its attributes is treated as a box.
ROLE_TAGS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "figure": "figure figcaption",
    "box": "div section center details summary hgroup",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav aside footer address dialog",
    "form": "form fieldset legend",
}

# Keywords in class, id, role and similar attributes, grouped by hint category.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "frame": "banner colophon contentinfo copyright foot footer legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adslot advert advertisement advertising promo sponsor sponsored",
    "action": "login newsletter search share sharing signup social subscribe",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses",
}

NODE_FLAGS = ("text", *ROLE_TAGS, *HINT_WORDS)
BOILERPLATE_FLAGS = (
    "chrome",
    "form",
    *(hint for hint in HINT_WORDS if hint != "content"),
)

# Elements whose content is never rendered as body text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_ROLE_BITS, _HINT_BITS = (
    {
        word: 1 << NODE_FLAGS.index(flag)
        for flag, words in table.items()
        for word in words.split()
    }
    for table in (ROLE_TAGS, HINT_WORDS)
)
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
# A block with fewer non-link characters is a label, such as a name or a date, rather than prose.
_MIN_PROSE_CHARS = 40
_MAX_TAGLINE_CHARS = 160
_CONTROLS, _STYLE = 5, 7


@dataclass(frozen=True)
class DomNodes:
    """DOM nodes of a batch of pages in document order: page roots, block elements and text runs."""

    parents: np.ndarray
    depths: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray
    signed: np.ndarray
    """Whether a text run starts with a short inline element, such as an author's name."""
    styles: np.ndarray
    """Style id: the index of the page's first node with the same path of tags and classes."""
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Self:
        """Parse full HTML pages, tolerating malformed markup. Null is treated as an empty page."""
        rows, texts = [], []
        for html in pages:
            parser = _PageParser(rows, texts)
            parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html or ""))
            parser.close()
        return cls(*np.array(rows, np.int64).reshape(-1, 8).T.copy(), texts)

    @cached_property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depths == 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths)))[1:-1]

    def marked(self, *flags: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given ``NODE_FLAGS``."""
        return self.marks & sum(1 << NODE_FLAGS.index(flag) for flag in flags) > 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        maxima = values.copy()
        for level in self.levels:
            maxima[level] = np.maximum(maxima[level], maxima[self.parents[level]])
        return maxima

    def features(self) -> np.ndarray:
        """Return one row per node with flag, subtree, ancestor, sibling and position features."""
        parents = self.parents
        roots = np.flatnonzero(self.depths == 0)[self.pages]
        own_chars = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        chars, link_chars, tags, controls, blocks, titles, articles = map(
            self.subtree_sums,
            (own_chars, self.link_chars, self.tags, self.controls)
            + (
                self.marked("text"),
                self.marked("title"),
                self.marked("article", "main"),
            ),
        )
        page_share = chars / (chars[roots] + 1)
        link_density = link_chars / (chars + 1)
        # A class such as `has-sidebar` on the article's wrapper does not make it boilerplate.
        is_boilerplate = self.marked(*BOILERPLATE_FLAGS) & (
            (titles == 0) | self.marked("chrome")
        )
        boilerplate_depth, content_depth, article_depth, header_depth, title_depth = (
            self.path_maxima(self.depths * mask)
            for mask in (
                is_boilerplate,
                self.marked("content", "article", "main"),
                self.marked("article"),
                self.marked("header"),
                titles > 0,
            )
        )
        title_ancestor = self.path_maxima(
            np.where(titles > 0, np.arange(len(parents)), roots)
        )
        child_counts = np.bincount(parents, minlength=len(parents))
        max_child_chars = np.zeros(len(parents))
        np.maximum.at(max_child_chars, parents, chars * (self.depths > 0))
        paragraph_chars = np.bincount(
            parents, chars * self.marked("paragraph"), len(parents)
        )
        chars_before, titles_before = (
            (prefix_sums := np.cumsum(values) - values) - prefix_sums[roots]
            for values in (own_chars, self.marked("title"))
        )
        subtree = [
            chars,
            link_density,
            chars / (tags + 1),
            chars / (blocks + 1),
            controls,
            titles,
        ]
        columns = [
            *map(self.marked, NODE_FLAGS),
            *subtree,
            *(values[parents] for values in subtree),
            page_share,
            page_share[parents],
            articles,
            articles[roots] > 0,
            titles[roots] > 0,
            self.depths,
            boilerplate_depth > 0,
            np.sign(content_depth - boilerplate_depth),
            article_depth > 0,
            header_depth > 0,
            self.depths - title_depth,
            title_depth,
            link_density[title_ancestor],
            page_share[title_ancestor],
            np.bincount(parents, self.marked("title"), len(parents))[title_ancestor],
            self.path_maxima(is_boilerplate * (1 - page_share)),
            self.marked("title")[parents],
            self.marked("paragraph")[parents],
            self.marked("box")[parents],
            child_counts[parents],
            chars / (chars[parents] + 1),
            chars / (max_child_chars[parents] + 1),
            paragraph_chars / (chars + 1),
            self.path_maxima(paragraph_chars / (chars[roots] + 1)),
            chars_before / (chars[roots] + 1),
            titles_before,
            *(
                self.path_maxima(self.marked(hint) & is_boilerplate)
                for hint in ("comment", "side")
            ),
            self.path_maxima(is_boilerplate & ~self.marked("side")),
            *self._likeness(
                own_chars, chars, link_density, boilerplate_depth == 0, titles_before
            ),
        ]
        return np.array(columns, np.float32).T

    def _likeness(
        self,
        own_chars: np.ndarray,
        chars: np.ndarray,
        link_density: np.ndarray,
        outside_boilerplate: np.ndarray,
        titles_before: np.ndarray,
    ) -> list[np.ndarray]:
        """Return style-similarity and tree-distance features that need no semantic class names.

        A page's *lead* is the first prose block after the last title that is followed by prose,
        skipping a standalone tagline. Article blocks tend to share its style and be close to it.
        A node's *branch* is its highest ancestor that does not contain the lead; branches of
        comments or teasers have a high density of labels and links.
        """
        node_ids = np.arange(len(self.parents))
        is_text = self.marked("text")
        roots = np.flatnonzero(self.depths == 0)[self.pages]
        is_prose = own_chars - self.link_chars >= _MIN_PROSE_CHARS
        style_chars = np.bincount(self.styles, chars)[self.styles]
        lead_scores = (is_prose & outside_boilerplate) * (
            1 + 2 * titles_before + (style_chars > _MAX_TAGLINE_CHARS)
        )
        lead = np.lexsort((-lead_scores, self.pages))[roots]
        has_lead, titles, bylines, labels, blocks, lead_style_chars = map(
            self.subtree_sums,
            (
                node_ids == lead,
                self.marked("title"),
                self.signed * is_prose,
                is_text & ~is_prose,
                is_text,
            )
            + (own_chars * (self.styles == self.styles[lead]),),
        )
        lead_lca_depth, title_lca_depth = (
            self.path_maxima(self.depths * (n > 0)) for n in (has_lead, titles)
        )
        branch = self.path_maxima(np.where(has_lead[self.parents] > 0, node_ids, roots))
        starts_with_heading = np.append(self.marked("heading")[1:], False) & ~is_text
        block_stats = [
            bylines / np.maximum(blocks - labels, 1),
            labels / np.maximum(blocks, 1),
            lead_style_chars / (chars + 1),
            starts_with_heading,
            blocks,
        ]
        return [
            *block_stats,
            *(
                values[branch]
                for values in (*block_stats, link_density, self.marked("box"))
            ),
            np.bincount(self.styles)[self.styles],
            style_chars / (chars[roots] + 1),
            np.bincount(self.styles, has_lead)[self.styles],
            has_lead,
            lead_style_chars[roots] / (chars[roots] + 1),
            self.depths - lead_lca_depth,
            self.depths[lead] - lead_lca_depth,
            lead_lca_depth - title_lca_depth[lead],
            np.sign(node_ids - lead),
        ]


class _PageParser(HTMLParser):
    """Appends one page's nodes to ``rows`` (in ``DomNodes`` field order) and ``texts``."""

    def __init__(self, rows: list[list[int]], texts: list[str]) -> None:
        super().__init__()
        self.rows, self.texts = rows, texts
        self.open_blocks = [("", len(rows))]
        self.open_tags = Counter()
        self.run = []
        self.link_chars = 0
        self.inline_tags = 0
        self.in_link = False
        self.unseen_tag = None
        self.unseen_open = Counter()
        self.opening_tag = None
        self.signed = False
        self.styles = {}
        rows.append([len(rows), 0, 0, 0, 0, 0, 0, len(rows)])
        texts.append("")

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self.unseen_tag == tag and tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self.unseen_tag = None
        if self.unseen_tag:
            self.unseen_open[tag] += 1
            return
        hints, hidden = _parse_attributes(attributes)
        if tag in ("input", "button", "select", "textarea"):
            self.rows[self.open_blocks[-1][1]][_CONTROLS] += 1
        is_inline_boilerplate = (
            tag in ("span", "ins") and hints & ~_HINT_BITS["content"]
        )
        if is_inline_boilerplate:
            self._end_run()
        elif tag in _ROLE_BITS or tag == "hr":
            self._end_run()
            while self.open_blocks[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.open_tags[self.open_blocks.pop()[0]] -= 1

        if tag in NON_CONTENT_TAGS or (
            hidden and tag not in VOID_TAGS and tag not in ("html", "body")
        ):
            self.unseen_tag, self.unseen_open = tag, Counter([tag])
        elif tag in _ROLE_BITS or is_inline_boilerplate:
            role = _ROLE_BITS.get(tag, _ROLE_BITS["div"])
            style_key = tag, dict(attributes).get("class")
            self.open_blocks.append((tag, self._add(role | hints, 0, 1, "", style_key)))
            self.open_tags[tag] += 1
        else:
            self.inline_tags += 1
            self.in_link |= tag == "a"
            if tag == "br":
                self.run.append(" ")
            elif self.inline_tags == 1 and tag not in VOID_TAGS:
                self.opening_tag = None if "".join(self.run).strip() else tag

    def handle_endtag(self, tag: str) -> None:
        if tag == self.opening_tag:
            self.signed, self.opening_tag = (
                sum(map(len, self.run)) < _MIN_PROSE_CHARS,
                None,
            )
        if self.unseen_tag and self.unseen_open[tag]:
            self.unseen_open[tag] -= 1
            if not self.unseen_open[self.unseen_tag]:
                self.unseen_tag = None
        elif self.open_tags.get(tag):
            self._end_run()
            self.unseen_tag, self.in_link, closed_tag = None, False, None
            while closed_tag != tag:
                closed_tag = self.open_blocks.pop()[0]
                self.open_tags[closed_tag] -= 1
        elif tag == "a":
            self.in_link = False
        elif tag in ("p", "br"):
            self.run.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.unseen_tag:
            self.run.append(data)
            self.link_chars += self.in_link * len(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing the page, discarding any truncated trailing tag or comment."""
        if not re.match("<[!/?A-Za-z]", self.rawdata):
            super().close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self._add(
                1 << NODE_FLAGS.index("text"), self.link_chars, self.inline_tags, text
            )
        self.run, self.link_chars, self.inline_tags = [], 0, 0
        self.opening_tag, self.signed = None, False

    def _add(
        self, flags: int, link_chars: int, tags: int, text: str, style_key: tuple = ()
    ) -> int:
        parent = self.open_blocks[-1][1]
        depth = len(self.open_blocks)
        style = self.styles.setdefault(
            (self.rows[parent][_STYLE], style_key), len(self.rows)
        )
        self.rows.append(
            [parent, depth, flags, link_chars, tags, 0, self.signed, style]
        )
        self.texts.append(text)
        return len(self.rows) - 1


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    hints, hidden = 0, False
    for name, value in attributes:
        if name in _HINT_ATTRIBUTES:
            hints |= _get_hint_bits(value or "")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return hints, hidden


@lru_cache(maxsize=2**12)
def _get_hint_bits(value: str) -> int:
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", value)
    return sum({_HINT_BITS.get(word.lower(), 0) for word in words})
