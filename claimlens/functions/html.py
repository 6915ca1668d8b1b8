"""Per-page HTML reading for captured register pages.

A captured page is read once into a light element tree (a single-regex
tokenizer that never fails on broken markup), and the parts every
extraction job needs are returned as plain values. This module holds no Spark
code; claimlens.operators.extract runs it inside executors on Arrow batches.

Text follows what a browser shows: descendant text in document order, a line
break at each <br> and at the end of each block element, entities decoded,
scripts and styles skipped. Stripping removes all leading and trailing
whitespace, no-break spaces included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from claimlens import layout

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK = frozenset(
    (
        "address article aside blockquote details dialog dd div dl dt fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main nav ol p pre section "
        "table ul tr"
    ).split()
)
SKIP = frozenset(("script", "style"))

_HTML_END = re.compile(r"</html\s*>", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "attrs", "children", "kids", "parent", "closed", "_text")

    def __init__(self, tag: str, attrs, parent: Node | None):
        self.tag = tag
        self.attrs = {k: ("" if v is None else v) for k, v in attrs} if attrs else {}
        self.children: list = []
        self.kids: list[Node] = []
        self.parent = parent
        self.closed = False
        self._text: str | None = None

    @property
    def id(self) -> str | None:
        return self.attrs.get("id")

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def elements(self) -> list[Node]:
        return self.kids

    def append(self, child: Node) -> None:
        self.children.append(child)
        self.kids.append(child)

    def descendants(self):
        stack = self.kids[::-1]
        while stack:
            n = stack.pop()
            yield n
            if n.kids:
                stack.extend(n.kids[::-1])

    def text(self) -> str:
        """Text of the element, read with a loop: broken pages can nest elements very deeply."""
        if self._text is None:
            parts: list[str] = []
            stack: list = self.children[::-1]
            while stack:
                c = stack.pop()
                if isinstance(c, str):
                    parts.append(c)
                elif c.tag == "br":
                    parts.append("\n")
                elif c.tag not in SKIP:
                    if c.tag in BLOCK:
                        stack.append("\n")
                    stack.extend([c._text] if c._text is not None else c.children[::-1])
            self._text = "".join(parts)
        return self._text


# One token of markup: a comment, a declaration or processing instruction, an
# end tag (group 1: name) or a start tag (group 2: name, group 3: attributes,
# with a trailing "/" when self-closing). Possessive repeats keep unclosed
# quotes and tags at the end of truncated pages from backtracking.
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|![^>]*+>?"
    r"|\?[^>]*+>?"
    r"|/([a-zA-Z][^\s/>]*+)[^>]*+>"
    r"|([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>)",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in SKIP}
_IMPLIED = frozenset(("li", "p", "td", "th", "tr", "option"))


def _attrs(src: str) -> list[tuple[str, str]]:
    return [(name.lower(), unescape(a or b or c)) for name, a, b, c in _ATTR.findall(src)]


def _build(html: str) -> tuple[Node, dict[str, Node]]:
    """Element tree and first-occurrence id index of a page, tolerant of broken markup."""
    root = Node("#document", (), None)
    root.closed = True
    stack = [root]
    open_tags: defaultdict[str, int] = defaultdict(int)
    ids: dict[str, Node] = {}

    pos, n = 0, len(html)
    search = _TOKEN.search
    while pos < n:
        m = search(html, pos)
        at, after = m.span() if m else (n, n)
        if pos < at:
            stack[-1].children.append(unescape(html[pos:at]))
        pos = after
        if m is None:
            break
        end_name, start, attr_src = m.groups()
        if start is not None:
            tag = start.lower()
            cur = stack[-1]
            if tag in _IMPLIED and cur.tag == tag:
                open_tags[stack.pop().tag] -= 1
            elif tag in ("td", "th") and cur.tag in ("td", "th"):
                open_tags[stack.pop().tag] -= 1
            elif tag == "tr" and cur.tag in ("td", "th"):
                open_tags[stack.pop().tag] -= 1
                if stack[-1].tag == "tr":
                    open_tags[stack.pop().tag] -= 1
            parent = stack[-1]
            node = Node(tag, _attrs(attr_src) if attr_src else (), parent)
            parent.append(node)
            if "id" in node.attrs:
                ids.setdefault(node.attrs["id"], node)
            if tag in VOID or attr_src.rstrip().endswith("/"):
                node.closed = True
                continue
            stack.append(node)
            open_tags[tag] += 1
            if tag in SKIP:
                close = _RAW_END[tag].search(html, pos)
                stop = close.start() if close else n
                if pos < stop:
                    node.children.append(html[pos:stop])
                pos = close.end() if close else n
                if close:
                    node.closed = True
                    open_tags[stack.pop().tag] -= 1
        elif end_name is not None:
            tag = end_name.lower()
            while open_tags[tag]:  # a stray end tag closes nothing
                node = stack.pop()
                open_tags[node.tag] -= 1
                if node.tag == tag:
                    node.closed = True
                    break
    return root, ids


class Document:
    """A parsed page or fragment."""

    def __init__(self, html: str):
        self.html = html
        self.root, self.ids = _build(html)

    def by_id(self, value: str) -> Node | None:
        return self.ids.get(value)

    def first_element(self) -> Node | None:
        return self.root.kids[0] if self.root.kids else None

    def fragment_truncated(self) -> bool:
        top = self.first_element()
        return top is None or not top.closed

    def page_truncated(self) -> bool:
        return _HTML_END.search(self.html) is None

    def outermost_containing(self, needle: str) -> Node | None:
        """First element in document order whose text contains needle.

        Any element whose text contains needle has ancestors that do too, so the
        first match is the outermost one and the search can skip subtrees.
        """
        for n in self.root.kids:
            if n.tag not in SKIP and needle in n.text():
                return n
        return None

    def first_with_id_containing(self, part: str, within: Node | None = None) -> Node | None:
        scope = within.descendants() if within is not None else self.root.descendants()
        for n in scope:
            nid = n.id
            if nid is not None and part in nid:
                return n
        return None


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip()


def node_value(n: Node) -> str:
    """The value attribute when non-blank after stripping, else the stripped text."""
    v = n.attrs.get("value")
    if v is not None and v.strip():
        return v.strip()
    return n.text().strip()


def _child_divs(n: Node) -> list[Node]:
    return [c for c in n.elements() if c.tag == "div"]


def _has_class(n: Node, cls: str) -> bool:
    return cls in n.classes()


# Page-level checks, in output order. Each is (field, ordered selectors).
PROFILE_FIELDS = (
    ("principal_debtor", "entePrincipal"),
    ("debtor", "enteDevedor"),
    ("payment_regime", "regimePagamento"),
    ("small_claim_law", "leiPequenoValor"),
)
PAGE_CHECKS = tuple(f for f, _ in PROFILE_FIELDS) + ("footer", "grid", "header_row", "notice")


def _footer(doc: Document) -> tuple[int | None, Node | None]:
    grid = doc.by_id("resultado")
    if grid is None:
        return None, None
    for n in grid.descendants():
        if n.tag == "div" and _has_class(n, "ui-datatable-footer"):
            return 1, n
    divs = _child_divs(grid)
    if len(divs) >= 5:
        return 2, divs[4]
    if len(divs) >= 3:
        return 3, divs[2]
    return None, None


def _notice(doc: Document) -> tuple[int | None, Node | None]:
    box = doc.by_id("j_idt23")
    if box is not None:
        divs = _child_divs(box)
        if divs:
            for ul in divs[0].elements():
                if ul.tag != "ul":
                    continue
                for li in ul.elements():
                    if li.tag != "li":
                        continue
                    for span in li.elements():
                        if span.tag == "span":
                            return 1, span
    n = doc.outermost_containing(layout.UNAVAILABLE_NOTICE)
    return (2, n) if n is not None else (None, None)


def _debtor_from_text(doc: Document) -> str:
    lines = doc.root.text().split("\n")
    for i, line in enumerate(lines[:-1]):
        if layout.DEBTOR_TEXT_LABEL in line.casefold():
            nxt = lines[i + 1].strip()
            if nxt:
                return nxt
    return ""


def _detail_button(doc: Document, tr: Node, row_pos: int) -> bool:
    """Whether any detail-button selector finds an element: the row's id, an id
    containing ':idAndamento' in the row, or a link in the row reading 'andamento'."""
    if doc.by_id(f"resultado:{row_pos}:idAndamento") is not None:
        return True
    stack = [(n, False) for n in tr.elements()]
    while stack:
        n, in_link = stack.pop()
        nid = n.id
        if nid is not None and ":idAndamento" in nid:
            return True
        if n.tag == "a" and not in_link and "andamento" in n.text().casefold():  # holds the text of links inside it
            return True
        stack.extend((k, in_link or n.tag == "a") for k in n.elements())
    return False


def read_list_page(html: str, page_no: int | None) -> dict:
    """Everything the jobs read from one list page."""
    doc = Document(html)
    checks = []
    for field, element_id in PROFILE_FIELDS:
        n = doc.by_id(element_id)
        checks.append((field, 1 if n is not None else None, n))
    rank, n = _footer(doc)
    checks.append(("footer", rank, n))
    grid = doc.by_id("resultado")
    checks.append(("grid", 1 if grid is not None else None, grid))
    head = doc.by_id("resultado_head")
    checks.append(("header_row", 1 if head is not None else None, head))
    rank, n = _notice(doc)
    checks.append(("notice", rank, n))

    headers = None
    if head is not None:
        headers = [th.text().strip() for th in head.descendants() if th.tag == "th"]

    rows = None
    empty_message = False
    body = doc.by_id("resultado_data")
    if body is not None:
        rows = []
        base = ((page_no or 1) - 1) * layout.PAGE_SIZE
        for tr in body.elements():
            if tr.tag != "tr":
                continue
            tds = [c for c in tr.elements() if c.tag == "td"]
            if not tds:
                continue
            texts = [td.text().strip() for td in tds]
            if len(texts) == 1 and texts[0] == layout.EMPTY_LIST_MESSAGE:
                empty_message = True
                continue
            expander = any(d.tag in ("div", "a", "span") for d in tds[0].descendants())
            rows.append(
                {
                    "cells": texts[1:],
                    "has_expander": expander,
                    "has_detail_button": _detail_button(doc, tr, base + len(rows)),
                }
            )

    pag = doc.by_id("resultado_paginator_top") or doc.by_id("resultado_paginator_bottom")
    if pag is None:
        is_last = True
    else:
        nxt = next((d for d in pag.descendants() if _has_class(d, "ui-paginator-next")), None)
        is_last = nxt is None or _has_class(nxt, "ui-state-disabled")

    return {
        "truncated": doc.page_truncated(),
        "has_grid": grid is not None,
        "has_notice": layout.UNAVAILABLE_NOTICE in doc.root.text(),
        "empty_message": empty_message,
        "is_last": is_last,
        "checks": [
            {"field": f, "rank": r, "value": node_value(n) if n is not None else None}
            for f, r, n in checks
        ],
        "debtor_fallback": _debtor_from_text(doc),
        "headers_raw": headers,
        "grid_rows": rows,
    }


def read_subtable(html: str, row_pos: int | None) -> dict:
    doc = Document(html)
    rank, box = None, None
    for r, element_id in enumerate(
        (f"resultado:{row_pos}:j_idt45_content", f"resultado:{row_pos}:j_idt46:display"), 1
    ):
        box = doc.by_id(element_id)
        if box is not None:
            rank = r
            break
    headers = rows = None
    if box is not None:
        scope = next((d for d in box.descendants() if d.tag == "table"), box)
        headers = [t for t in (th.text().strip() for th in scope.descendants() if th.tag == "th") if t]
        rows = []
        for tr in scope.descendants():
            if tr.tag != "tr":
                continue
            tds = [td.text().strip() for td in tr.elements() if td.tag == "td"]
            if tds:
                rows.append(tds)
    return {
        "truncated": doc.fragment_truncated(),
        "container_rank": rank,
        "sub_headers": headers,
        "sub_rows": rows,
    }


def _first_found(*candidates) -> tuple[int | None, Node | None]:
    for rank, find in enumerate(candidates, 1):
        n = find()
        if n is not None:
            return rank, n
    return None, None


def read_detail(html: str) -> dict:
    doc = Document(html)
    dialog = doc.by_id("frm_detalhe")
    panel_rank, panel = _first_found(
        lambda: doc.by_id("frm_detalhe:j_idt91:j_idt104"),
        lambda: doc.first_with_id_containing(":j_idt104", dialog) if dialog is not None else None,
        lambda: doc.outermost_containing("Credor Principal:"),
    )
    benef_rank, benef = _first_found(
        lambda: doc.by_id("frm_detalhe:j_idt91:crontrol_lblBeneficiario"),
        lambda: doc.first_with_id_containing("Beneficiario"),
        lambda: doc.outermost_containing("Beneficiários"),
    )

    def close_in_title():
        box = doc.by_id("frm_detalhe:j_idt91:j_idt100")
        if box is None:
            return None
        return next((d for d in box.descendants() if d.tag == "span"), None)

    def close_by_class():
        for d in doc.root.descendants():
            cls = d.classes()
            if "ui-dialog-titlebar-close" in cls or "ui-icon-closethick" in cls:
                return d
        return None

    close_rank, _ = _first_found(close_in_title, close_by_class)
    detail_text = ""
    if panel is not None:
        detail_text = panel.text().split(layout.DETAIL_CUT_MARKER, 1)[0].strip()
    return {
        "truncated": doc.fragment_truncated(),
        "panel_rank": panel_rank,
        "detail_text": detail_text,
        "benef_rank": benef_rank,
        "beneficiaries": benef.text().strip() if benef is not None else "",
        "close_rank": close_rank,
    }


def read_catalog(html: str) -> dict:
    doc = Document(html)
    panel = doc.by_id("entidade_devedora_panel")
    items = None
    if panel is not None:
        ul = next((c for c in panel.elements() if c.tag == "ul"), None)
        items = [] if ul is None else [li.text().strip() for li in ul.elements() if li.tag == "li"]
    return {"truncated": doc.fragment_truncated(), "catalog_items": items}


def read_capture(kind: str | None, html: str | None, page_no: int | None, row_pos: int | None) -> dict:
    """Dispatch on the capture kind; unknown kinds and missing markup give nothing."""
    if html is None:
        return {"truncated": True}
    if kind == "list":
        return read_list_page(html, page_no)
    if kind == "subtable":
        return read_subtable(html, row_pos)
    if kind == "detail":
        return read_detail(html)
    if kind == "catalog":
        return read_catalog(html)
    return {"truncated": False}
