"""Parse HTML pages into flattened DOM trees and compute node features for main text classification."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from tideloom.llm.page_marks import (
    CONTENT_MASK,
    HEADER_MASK,
    BOILERPLATE_MASK,
    FLAG_COUNT,
    TAG_BITS,
    get_caption_flags,
    name_marks,
    tokens,
)
from tideloom.llm.text_statistics import safe_ratio
from tideloom.llm.words import BoundedCache, run_starts

# Training label attribute: "yes" on main text elements and "no" on boilerplate nested inside them.
LABEL_ATTRIBUTE = "data-main-text"

# HTML element categories: void (no end tag), never rendered as text, and inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "annotation audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark math nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Classes and ids inside these elements control syntax highlighting and table styling, not page structure.
_STYLED_TAGS = ("pre", "code", "thead")
_HEADING_MASK = TAG_BITS["h1"] | TAG_BITS["h2"]
_ARTICLE_H1_MASK = TAG_BITS["h1"] | TAG_BITS["article"]
_MAX_CAPTION_LENGTH = 100
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check if an element is hidden. ``aria-hidden`` only counts on links; other elements may be behind a dialog."""
    is_decorative = tag == "a" and attributes.get("aria-hidden") == "true"
    return (
        "hidden" in attributes
        or is_decorative
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


class _Element(NamedTuple):
    """An open element on the parser stack. Elements without their own node use the parent's node index."""

    tag: str
    node: int
    hidden: bool
    block: bool


class DomForest(HTMLParser):
    """DOM nodes for a batch of pages in document order, so parents precede their children. Accepts any input text.

    A node is a page root, a block element, an inline element with a relevant attribute, or a text run between them.
    """

    def __init__(self, pages: Iterable[str]):
        super().__init__()
        self._rows: list[list[int]] = []
        self._marks_of = BoundedCache(name_marks)
        self._ids: dict[int, str] = {}
        self.pieces: dict[int, list[str]] = {}
        for page in pages:
            self._read(page)
        columns = np.array(self._rows, np.int64).reshape(-1, 7).T
        (
            self.parents,
            self.depths,
            self.marks,
            self.labels,
            self.blocks,
            self.characters,
            self.linked,
        ) = columns
        by_depth = np.argsort(self.depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.bincount(self.depths).cumsum()[:-1]
        )
        self._mark_by_captions_and_ids()

    def _read(self, page: str) -> None:
        self.reset()
        self._open = [_Element("", len(self._rows), hidden=False, block=True)]
        self._rows.append([len(self._rows), 0, 0, 0, 0, 0, 0])
        self._opened, self._run, self._block = Counter(), None, 0
        # HTMLParser fails on marked sections and overlong numeric references; browsers read comments and U+FFFD.
        self.feed(
            _OVERLONG_CHAR_REF_PATTERN.sub(
                "\ufffd", page.removeprefix("\ufeff").replace("<![", "<! [")
            )
        )
        self.close()

    def _add(self, flags: int, label: str | None = None) -> int:
        parent = self._open[-1].node
        _, depth, _, parent_label, *_ = self._rows[parent]
        self._rows.append(
            [
                parent,
                depth + 1,
                flags,
                parent_label if label is None else label == "yes",
                self._block,
                0,
                0,
            ]
        )
        return len(self._rows) - 1

    def _break_line(self) -> None:
        if not self._open[-1].hidden:
            self._run, self._block = None, self._block + 1

    def _pop(self) -> str:
        tag, node, _, is_block = self._open.pop()
        self._opened[tag] -= 1
        if node != self._open[-1].node:
            self._run, self._block = None, self._block + is_block
        return tag

    def _is_block(self, tag: str) -> bool:
        """Check if a tag is block-level. MathML content and custom elements inside a paragraph count as inline."""
        return not (
            tag in _INLINE_TAGS
            or tag in _NON_RENDERED_TAGS
            or self._opened["math"]
            or "-" in tag
            and self._opened["p"]
        )

    def _name_marks(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> tuple[int, str | None]:
        """Return the flags for an element's names (class, role, etc.) excluding its id, and the id if it has flags."""
        if not (attributes or "-" in tag) or any(map(self._opened.get, _STYLED_TAGS)):
            return 0, None
        names = [
            *map(attributes.get, ("class", "role", "itemprop")),
            "-" in tag and tag,
        ]
        names.append(tag in ("div", "section") and attributes.get("aria-label"))
        element_id = attributes.get("id") or ""
        return self._marks_of[" ".join(filter(None, names))], (
            element_id if self._marks_of[element_id] else None
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if (
            tag in ("html", "head", "body")
            or tag == "a"
            and "name" in attributes
            and "href" not in attributes
        ):
            return
        is_block = self._is_block(tag)
        innermost = self._open[-1]
        if (
            is_block
            and tag not in _VOID_TAGS
            and (
                not innermost.hidden
                or innermost.tag == "p"
                or innermost.tag in _IMPLIED_END_TAGS
            )
        ):
            if self._opened["p"] and tag not in ("button", "label"):
                self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if is_block:
            self._break_line()
        if tag in _VOID_TAGS:
            return
        _, node, is_hidden, _ = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in _NON_RENDERED_TAGS
            or bool(attributes)
            and _is_hidden(tag, attributes)
        )
        (flags, element_id), label = self._name_marks(
            tag, attributes, is_block
        ), attributes.get(LABEL_ATTRIBUTE)
        if not is_hidden and (is_block or flags or element_id or label):
            node, self._run = self._add(flags | TAG_BITS.get(tag, 0), label), None
            if element_id:
                self._ids[node] = element_id
        self._open.append(_Element(tag, node, is_hidden, is_block))
        self._opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._opened[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._break_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden:
            return
        n_chars = len(data.strip())
        if self._run is None and n_chars:
            self._run = self._add(0)
            self.pieces[self._run] = []
        if self._run is not None:
            self.pieces[self._run].append(data)
            self._rows[self._run][5] += n_chars
            self._rows[self._run][6] += n_chars if self._opened["a"] else 0
        elif data:
            self._break_line()

    def _mark_by_captions_and_ids(self) -> None:
        """Set flags from ids and captions (short texts that fill an element, or a heading that starts one).

        Known captions set flags as class names do. A multi-word id matching any other heading is ignored as an anchor.
        """
        parents = self.parents
        text_chars = self.below(self.characters)
        offsets = np.cumsum(self.characters) - self.characters
        is_caption = (
            (self.characters > 0)
            & (self.characters == text_chars[parents])
            & (text_chars <= _MAX_CAPTION_LENGTH)
        )
        for run in np.flatnonzero(is_caption).tolist():
            element = parents[run]
            caption = "".join(self.pieces[run]).strip()
            container = parents[element]
            is_heading = self.marks[element] & _HEADING_MASK
            is_leading_heading = (
                is_heading
                and offsets[container] == offsets[run]
                and self.depths[container]
            )
            flags = (
                get_caption_flags(caption)
                if is_heading or not self.marks[element]
                else 0
            )
            for node in (element, container) if is_leading_heading else (element,):
                if flags and not self.marks[node] & CONTENT_MASK:
                    self.marks[node] |= flags
                elif (
                    is_heading
                    and len(id_tokens := tokens(self._ids.get(node, ""))) > 1
                    and id_tokens == tokens(caption)
                ):
                    del self._ids[node]
        for node, element_id in self._ids.items():
            self.marks[node] |= self._marks_of[element_id]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values over each node's subtree."""
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            combine.at(totals, self.parents[level], totals[level])
        return totals

    def _above(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values over each node and its ancestors."""
        totals = values.copy()
        for level in self.levels:
            totals[level] = combine(totals[level], totals[self.parents[level]])
        return totals

    def _prose_features(
        self, roots: np.ndarray, region_flags: np.ndarray, subtree_flags: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each node's position relative to the page's prose (text outside links, headers and boilerplate).

        A short block or link list carries little signal on its own, but is main text if the article surrounds it.
        """
        parents, n_nodes = self.parents, len(self.parents)
        node_prose = (self.characters - self.linked) * (
            region_flags & (BOILERPLATE_MASK | HEADER_MASK) == 0
        )
        subtree_prose = self.below(node_prose)
        offsets = np.cumsum(node_prose) - node_prose
        page_share = safe_ratio(subtree_prose, subtree_prose[roots])
        columns = [page_share, page_share[parents]]
        for ancestors in (parents, roots):
            prose_before = offsets - offsets[ancestors]
            columns += [
                safe_ratio(prose_before, subtree_prose[roots]),
                safe_ratio(
                    subtree_prose[ancestors] - prose_before - subtree_prose,
                    subtree_prose[roots],
                ),
            ]

        # Body prose is the prose directly inside an element or its immediate children.
        direct_prose = np.bincount(parents, node_prose, n_nodes)
        body_prose = direct_prose + np.bincount(
            parents, direct_prose * (self.depths > 0), n_nodes
        )
        columns.append(
            safe_ratio(
                self._above(body_prose, np.maximum),
                self.below(body_prose, np.maximum)[roots],
            )
        )

        # Find the deepest elements containing over 50% of the prose, over 95%, and over 50% plus an <h1>.
        has_headline = subtree_flags & TAG_BITS["h1"] > 0
        for is_container in (
            page_share > 0.5,
            page_share > 0.95,
            (page_share > 0.5) & has_headline,
        ):
            depth = self.depths * (
                is_container & (np.bincount(parents, minlength=n_nodes) > 1)
            )
            max_depth = self.below(depth, np.maximum)[roots]
            columns += [max_depth - self._above(depth, np.maximum), max_depth > 0]
        return columns

    def features(self) -> np.ndarray:
        """Return one feature row per node: size, density, position, sibling statistics, and own and nearby flags."""
        parents, n_nodes = self.parents, len(self.parents)
        is_child = self.depths > 0
        roots = self._above(np.arange(n_nodes), np.minimum)
        text_chars = self.below(self.characters)
        link_chars = self.below(self.linked)
        subtree_sizes = self.below(np.ones(n_nodes))
        n_runs = self.below(self.characters > 0)
        longest_run = self.below(self.characters - self.linked, np.maximum)
        link_density = safe_ratio(link_chars, text_chars)
        page_share = safe_ratio(text_chars, text_chars[roots])
        n_siblings = np.bincount(parents, is_child, n_nodes)[parents] - 1
        offsets = np.cumsum(self.characters) - self.characters
        subtree_flags = self.below(self.marks, np.bitwise_or)
        is_headline = self.marks & TAG_BITS["h1"] > 0
        cumulative_headlines = np.cumsum(is_headline)
        n_headlines = self.below(is_headline)[roots]
        text_stats = [
            text_chars,
            safe_ratio(text_chars, subtree_sizes),
            safe_ratio(text_chars, n_runs),
            link_density,
            page_share,
            longest_run,
        ]
        columns = [
            *text_stats,
            *(values[parents] for values in text_stats),
            *(values[parents[parents]] for values in text_stats),
            self.depths,
            self.characters > 0,
            n_siblings,
            safe_ratio(text_chars[parents] - text_chars, n_siblings),
            safe_ratio(
                link_chars[parents] - link_chars, text_chars[parents] - text_chars
            ),
            safe_ratio(offsets - offsets[roots], text_chars[roots]),
            cumulative_headlines - cumulative_headlines[roots],
            self._above(link_density * (n_runs > 1), np.maximum),
        ]
        # A class or id on a wrapper around the headline or <main> describes the layout, not the content.
        is_wrapper = (
            (subtree_flags & (TAG_BITS["h1"] | TAG_BITS["main"]) > 0)
            & (n_runs > 2)
            & (page_share > 0.5)
        )
        is_wrapper |= (subtree_flags & _ARTICLE_H1_MASK == _ARTICLE_H1_MASK) & (
            self.below(is_headline) == n_headlines
        )
        region_flags = self._above(
            np.where(is_wrapper, self.marks & TAG_BITS["header"], self.marks),
            np.bitwise_or,
        )
        for flags in (self.marks, self._above(self.marks, np.bitwise_or), region_flags):
            columns += [flags >> bit & 1 > 0 for bit in range(FLAG_COUNT)]
            is_content, is_header, is_boilerplate = (
                flags & mask > 0
                for mask in (CONTENT_MASK, HEADER_MASK, BOILERPLATE_MASK)
            )
            columns += [
                is_content,
                is_header,
                is_boilerplate,
                2 * is_content - 1 * is_header - 4 * is_boilerplate,
            ]
        for flags in (
            subtree_flags,
            subtree_flags[parents],
            subtree_flags[parents[parents]],
            subtree_flags[roots],
        ):
            columns += [
                flags & TAG_BITS[tag] > 0 for tag in ("article", "main", "h1", "p")
            ]
        return np.array(
            columns + self._prose_features(roots, region_flags, subtree_flags),
            np.float32,
        ).T

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        """Join the selected text runs of each page, with single spaces between words and between blocks."""
        runs = np.flatnonzero(keep_mask & (self.characters > 0))
        pages: list[list[str]] = [[] for _ in self.roots]
        for run, page_index, starts_block in zip(
            runs, np.searchsorted(self.roots, runs) - 1, run_starts(self.blocks[runs])
        ):
            pages[page_index] += (
                [" ", *self.pieces[run]] if starts_block else self.pieces[run]
            )
        return [" ".join("".join(fragments).split()) for fragments in pages]
