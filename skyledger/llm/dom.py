"""Parse HTML pages, including malformed ones, into flat arrays of DOM nodes in document order.

Nodes are block elements that contain text, inline elements whose attributes indicate a role,
and the text runs between them. All other inline markup is only counted.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import Self
from zlib import crc32

import numpy as np

# HTML tags for each node kind. Custom elements outside a sentence are boxes; other unlisted tags are inline.
KIND_TAGS = {
    "page": "",
    "text": "",
    "inline": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote figure figcaption",
    "code": "pre",
    "box": "div center details hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "landmark": "nav menu header footer address aside dialog form fieldset search",
}
# Tags that imply each semantic role.
ROLE_TAGS = {
    "content": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset search button label select",
    "hidden": "template svg canvas object video audio datalist",
}
# Keywords in an element's class, id, role, itemprop or label that imply each semantic role.
ROLE_WORDS = {
    "content": "article blog body commentary content entry main post prose story text",
    "menu": "breadcrumb crumbs links menu nav navbar navigation pager pagination skip subnav toc toolbar topnav",
    "header": "banner brand head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommend related side sidebar teaser trending widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot adunit advert commercial promo sponsor",
    "form": "form login newsletter register search signin signup subscribe",
    "comment": "comment discussion disqus feedback reactions replies reply respond responses reviews",
    "share": "author byline meta share sharing social tags",
    "hidden": "hidden offscreen",
}
KINDS = {name: i for i, name in enumerate(KIND_TAGS)}
ROLES = {name: 1 << i for i, name in enumerate(ROLE_WORDS)}

_TAG_TO_KIND = {
    tag: KINDS[kind] for kind, tags in KIND_TAGS.items() for tag in tags.split()
}
_TAG_TO_ROLE = {
    tag: ROLES[role] for role, tags in ROLE_TAGS.items() for tag in tags.split()
}
_WORD_TO_ROLE = {
    word: ROLES[role] for role, words in ROLE_WORDS.items() for word in words.split()
}
_PAGE, _TEXT, _INLINE, _BOX = (
    KINDS[kind] for kind in ("page", "text", "inline", "box")
)

# Void elements (no end tag), page-level elements, and elements that implicitly close an open one of their group.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_LEVEL_TAGS = frozenset(("html", "head", "body"))
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_HEADINGS = (KINDS["headline"], KINDS["heading"])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s>]){_ATTRIBUTES}(?<!/)>
            .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | !(?=--).*?(?:--!?>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# CSS classes that describe an article's topic, neighbouring elements or responsive styling rather than a role.
_IGNORED_CLASS = re.compile(
    r"(?<!\S)(?:(?:tag|category|overflow|has|no|with|without)[-_]|hidden-(?:xs|sm|md|lg|print)|[\w-]++:)\S*+"
)
# These attributes identify a container even when class names are generated.
# Labels longer than _LABEL_WORDS are treated as captions and ignored.
_LABEL_ATTRIBUTES = (
    "aria-label",
    "data-component",
    "data-module",
    "data-role",
    "data-testid",
)
_LABEL_WORDS = 2
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_ROLE_WORD = re.compile(
    "|".join(
        sorted((word for word in _WORD_TO_ROLE if len(word) > 4), key=len, reverse=True)
    )
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*+")


@lru_cache(1 << 14)
def _infer_roles(names: str) -> tuple[int, int]:
    """Return the role bitmask implied by an element's names, and a hash shared by elements of the same template."""
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    roles = 0
    for word in words:
        for keyword in (
            [word] if word in _WORD_TO_ROLE else _LONG_ROLE_WORD.findall(word)
        ):
            roles |= _WORD_TO_ROLE[keyword]
    return roles, crc32("".join(words[:1]).encode()) >> 8


def _normalize_letters(text: str) -> str:
    return "".join(_NAME_WORD.findall(text)).lower()


def _may_be_title_slug(element_id: str) -> bool:
    """Return whether an id could be a section title slug, like `legal-status`, rather than only role keywords."""
    roles = [_infer_roles(word)[0] for word in _NAME_WORD.findall(element_id)]
    return not all(roles) and ROLES["comment"] not in roles


class _DomBuilder:
    """Accumulates the nodes of successive pages in `rows`, one list per node in the order of `Dom`'s array fields."""

    PARENT, END, DEPTH, KIND, ROLES, TAGS, FIELDS = 0, 1, 2, 3, 4, 8, 9

    def __init__(self):
        self.rows, self.texts, self.line = [], [], 0
        self.run, self.run_links, self.run_tags = [], 0, 0
        # One entry per open element: (tag, nearest node, stack index of the nearest block element).
        self.stack: list[tuple[str, int, int]] = []
        self.open_at: dict[str, list[int]] = defaultdict(list)
        # Normalized id of a newly opened section with no other attributes. Cleared once its first text is read.
        self.anchor = ""

    def add_page(self, html: str) -> None:
        root = self._add_node(-1, _PAGE)
        self.stack, self.open_at, self.anchor = [("", root, 0)], defaultdict(list), ""
        tokens = iter(_MARKUP.split(html))
        self._add_text(next(tokens))
        for _, slash, tag, attributes, text in zip(*[tokens] * 5, strict=True):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)
        self._end_line()
        self.rows[root][self.END] = len(self.rows)

    def _add_node(
        self, parent: int, kind: int, roles: int = 0, template: int = 0, text: str = ""
    ) -> int:
        node = len(self.rows)
        depth = self.rows[parent][self.DEPTH] + 1 if parent >= 0 else 0
        counts = (self.run_links, self.run_tags, 0) if text else (0, 1, 0)
        self.rows.append(
            [parent, node + 1, depth, kind, roles, template, self.line, *counts]
        )
        self.texts.append(text)
        return node

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self.run.append(text)
        if self.open_at["a"]:
            self.run_links += len(text.strip())

    def _end_run(self) -> None:
        if self.run:
            text = "".join(self.run)
            if text.strip():
                self._add_node(self.stack[-1][1], _TEXT, text=text)
                if self.anchor:
                    self._compare_anchor(text)
                self.run, self.run_links, self.run_tags = [], 0, 0
            else:
                # Keep one whitespace character, as it may separate two inline nodes on the same line.
                self.run = [text[:1]]

    def _compare_anchor(self, first_text: str) -> None:
        """Clear a section's roles if its id is just a slug of its heading."""
        heading = self.rows[self.stack[-1][1]]
        section = self.rows[heading[self.PARENT]]
        is_title = (
            heading[self.KIND] in _HEADINGS and section[self.KIND] == KINDS["section"]
        )
        if is_title and _normalize_letters(first_text) == self.anchor:
            section[self.ROLES] = 0
        self.anchor = ""

    def _end_line(self) -> None:
        self._end_run()
        self.line, self.run_tags = self.line + 1, 0

    def _stated_roles(self, kind: int, attributes: str) -> tuple[int, int]:
        """Return the role bitmask and template hash from a start tag's attributes; see `_infer_roles`.

        URLs, titles and captions are ignored, as are heading ids (which repeat the heading text) and
        syntax highlighting classes in source code.
        """
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE.findall(attributes))
        }
        block_kind = (
            _TAG_TO_KIND.get(self.stack[self.stack[-1][2]][0])
            if kind == _INLINE
            else kind
        )
        names = [
            _IGNORED_CLASS.sub("", attrs.get("class", "")),
            attrs.get("role"),
            attrs.get("itemprop"),
        ]
        names.insert(1, None if block_kind in _HEADINGS else attrs.get("id"))
        if kind in (_BOX, KINDS["section"]):
            names += [
                label
                for name in _LABEL_ATTRIBUTES
                if (label := attrs.get(name, "")).count(" ") < _LABEL_WORDS
            ]
            names += ["ad" for name in attrs if f"{name}-".startswith("data-ad-")]
        is_code = kind == _INLINE and (self.open_at["pre"] or self.open_at["code"])
        roles, template = _infer_roles("" if is_code else " ".join(filter(None, names)))
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            roles |= ROLES["hidden"]
        elif (
            roles
            and kind == KINDS["section"]
            and attrs.keys() == {"id"}
            and _may_be_title_slug(attrs["id"])
        ):
            self.anchor = _normalize_letters(attrs["id"])
        return roles, template

    def _in_sentence(self) -> bool:
        block_kind = _TAG_TO_KIND.get(self.stack[self.stack[-1][2]][0])
        return block_kind in (KINDS["paragraph"], *_HEADINGS) or bool(
            self.run and not self.run[-1].isspace()
        )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _PAGE_LEVEL_TAGS
            or attributes.endswith((" /", '"/'))
            or attributes == "/"
        ):
            if tag in ("br", "hr") or tag in _TAG_TO_KIND:
                self._end_line()
            self.rows[self.stack[-1][1]][
                self.FIELDS if tag == "input" else self.TAGS
            ] += 1
            return
        kind = _TAG_TO_KIND.get(
            tag, _BOX if "-" in tag and not self._in_sentence() else _INLINE
        )
        roles, template = self._stated_roles(kind, attributes) if attributes else (0, 0)
        roles |= _TAG_TO_ROLE.get(tag, 0)
        if kind != _INLINE:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[block_index := self.stack[-1][2]][0] == implied_end_tag:
                    self._close_from(block_index)
            self._end_line()
        elif tag == "a":
            self._end_tag("a")
        _, node, block_index = self.stack[-1]
        if kind != _INLINE or roles & ~ROLES["content"]:
            self._end_run()
            node = self._add_node(node, kind, roles, template)
        else:
            self.run_tags += 1
        self.open_at[tag].append(len(self.stack))
        self.stack.append(
            (tag, node, block_index if kind == _INLINE else len(self.stack))
        )

    def _end_tag(self, tag: str) -> None:
        """Close an element and its open descendants. An inline element's end tag cannot close a block."""
        if open_indices := self.open_at.get(tag):
            stack_index = open_indices[-1]
            if (
                self.stack[stack_index][2] == stack_index
                or stack_index > self.stack[-1][2]
            ):
                self._close_from(stack_index)
            else:
                self.stack[open_indices.pop()] = ("", *self.stack[stack_index][1:])
        elif tag in ("p", "br"):
            self._end_line()

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            tag, node, block_index = self.stack[-1]
            parent = self.stack[-2][1]
            if node != parent:
                self._end_run()
                if block_index == len(self.stack) - 1:
                    self._end_line()
                self.rows[node][self.END] = len(self.rows)
                if node == len(self.rows) - 1:
                    empty_node = self.rows.pop()
                    self.texts.pop()
                    self.rows[parent][self.TAGS] += empty_node[self.TAGS]
                    self.rows[parent][self.FIELDS] += empty_node[self.FIELDS]
            self.stack.pop()
            if tag:
                self.open_at[tag].pop()


@dataclass(frozen=True)
class Dom:
    """DOM nodes for a batch of pages in preorder, so the subtree of node i spans [i, end[i]).

    Text runs with the same `line` form one block. `link_chars`, `tags` and `fields` are per-node counts,
    not subtree totals.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    roles: np.ndarray
    template: np.ndarray
    line: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    fields: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Self:
        """Parse one or more HTML pages in linear time, skipping scripts, styles and comments."""
        builder = _DomBuilder()
        for html in pages:
            builder.add_page(html)
        return cls(builder.texts, *np.array(builder.rows, np.int32).T.copy())

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.kind == _PAGE) - 1

    def is_kind(self, *kinds: str) -> np.ndarray:
        """Return a boolean mask of the nodes matching any of `kinds`."""
        return np.isin(self.kind, [KINDS[kind] for kind in kinds])

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text from the nodes in `mask`, with one line per block and whitespace collapsed."""
        page_ids = self.page.tolist()
        line_ids = self.line.tolist()
        lines_by_page = [[] for _ in range(page_ids[-1] + 1)]
        text_nodes = np.flatnonzero(mask & (self.kind == _TEXT)).tolist()
        for (page_id, _), nodes in groupby(
            text_nodes, lambda node: (page_ids[node], line_ids[node])
        ):
            lines_by_page[page_id].append(
                " ".join("".join(map(self.texts.__getitem__, nodes)).split())
            )
        return ["\n".join(lines) for lines in lines_by_page]
