"""One parse per captured page, inside ``mapInArrow``.

Spark has no HTML reader (``xpath`` rejects ordinary HTML such as ``<br>``), so this is the one
step that runs Python: the standard library's ``html.parser`` turns each page into a small
element tree, and a handful of lookups pull out the raw texts and grid cells the register's
pages hold. Everything after this - cleaning, dates, parties, feature, events, tags - is done
by native Spark expressions on the returned columns.

Visibility without a browser: an element is not visible when it or an ancestor has a
``hidden`` attribute or an inline ``display:none`` / ``visibility:hidden`` style, or when its
text is blank.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from trademill.functions.text import WHITE_CHARACTERS

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    """An element: its tag, attributes, children (elements and text, in order) and parent.

    ``hidden`` says whether its markup or an ancestor's hides it. Equal start tags share ``attrs``.
    """

    __slots__ = ("tag", "attrs", "children", "parent", "hidden")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None, hidden: bool = False):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        self.hidden = hidden

    def get(self, name: str) -> str:
        return self.attrs.get(name) or ""

    def classes(self) -> list[str]:
        return self.get("class").split()

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self) -> Iterator[Node]:
        """This element and its descendants, in document order."""
        stack: list[Node] = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def text(self) -> str:
        if not self.children:
            return ""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class PlainRow(Node):
    """A table row without attributes whose cells hold text only, kept as a list of texts.

    Grids are mostly such rows. The cells become elements only for whoever asks for ``children``.
    """

    __slots__ = ("cell_tag", "texts")

    def __init__(self, cell_tag: str, texts: list[str], parent: Node):
        self.tag = "tr"
        self.attrs = {}
        self.parent = parent
        self.hidden = parent.hidden
        self.cell_tag = cell_tag
        self.texts = texts

    @property
    def children(self) -> list[Node | str]:
        cells: list[Node | str] = []
        for text in self.texts:
            cell = Node(self.cell_tag, {}, self, self.hidden)
            if text:
                cell.children.append(text)
            cells.append(cell)
        return cells


_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class StartTag(NamedTuple):
    """What a start tag says by itself; ``roles`` are the names of the lookups that it answers."""

    tag: str
    attrs: dict[str, str]
    hides: bool
    roles: tuple[str, ...]
    is_open: bool  #: whether content may follow


@lru_cache(maxsize=1 << 10)
def _role_tests(tag: str) -> list[tuple[str, Callable[[dict[str, str]], bool]]]:
    """The roles that an element of this tag can have."""
    return [(name, test) for name, (only, test) in ROLES.items() if only in (None, tag)]


def _start_tag(tag: str, attrs: list[tuple[str, str | None]], closed: bool) -> StartTag:
    values = {k: (v if v is not None else "") for k, v in attrs}
    hides = "hidden" in values or "style" in values and bool(_HIDDEN_STYLE.search(values["style"]))
    # No lookup goes by a link's address.
    roles = tuple(name for name, test in _role_tests(tag) if test(values)) if values.keys() - {"href"} else ()
    return StartTag(tag, values, hides, roles, not closed and tag not in _VOID)


class _Tree:
    """The element tree; ``nodes`` lists elements in document order (creation order), ``by_role`` the same
    per role, so lookups never walk the whole tree again. The cells of plain rows are not listed: lookups
    test attributes, and these have none."""

    def __init__(self) -> None:
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.nodes: list[Node] = []
        self.by_role: dict[str, list[Node]] = {}

    def close_siblings(self, tag: str) -> None:
        """Cells and rows close an open sibling cell or row, as browsers do."""
        stack = self.stack
        if tag == "td" or tag == "th":
            if stack[-1].tag in ("td", "th"):
                stack.pop()
        elif tag == "tr":
            while stack[-1].tag in ("td", "th", "tr") and len(stack) > 1:
                stack.pop()

    def open(self, start: StartTag) -> None:
        tag, attrs, hides, roles, is_open = start
        self.close_siblings(tag)
        parent = self.stack[-1]
        node = Node(tag, attrs, parent, hides or parent.hidden)
        parent.children.append(node)
        self.nodes.append(node)
        for role in roles:
            self.by_role.setdefault(role, []).append(node)
        if is_open:
            self.stack.append(node)

    def close(self, tag: str) -> None:
        stack = self.stack
        if stack[-1].tag == tag:
            stack.pop()
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return


class _TreeBuilder(HTMLParser):
    """Builds the tree of any page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree = _Tree()

    def handle_starttag(self, tag, attrs):
        self.tree.open(_start_tag(tag, attrs, False))

    def handle_startendtag(self, tag, attrs):
        self.tree.open(_start_tag(tag, attrs, True))

    def handle_endtag(self, tag):
        self.tree.close(tag)

    def handle_data(self, data):
        self.tree.stack[-1].children.append(data)


class _TagReader(HTMLParser):
    """Reads a single start tag."""

    found: StartTag | None = None

    def handle_starttag(self, tag, attrs):
        self.found = _start_tag(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self.found = _start_tag(tag, attrs, True)


# Whole plain rows; or a start tag and its name, with the text up to its end tag where only text lies between;
# or any other tag.
_MARKUP = re.compile(
    r"((?:<tr>(?:(?:<td>[^<>]*+</td>)++|(?:<th>[^<>]*+</th>)++)</tr>)++)"
    r"|(<([A-Za-z][A-Za-z0-9]*+)[^<>]*+>)(?:([^<]*+)</\3>)?+"
    r"|(<[^<>]*+>)"
)
_ATTRIBUTE = re.compile(r"([A-Za-z][\w:.-]*)=\"([^\"]*)\"", re.ASCII)
_PLAIN_START = re.compile(r"<([A-Za-z][A-Za-z0-9]*)(?:[ \t\r\n]+[A-Za-z][\w:.-]*=\"[^\"]*\")*[ \t\r\n]*/?>", re.ASCII)
# Addresses mostly differ, so links are read anew each time.
_LINK = re.compile(r"<a href=\"([^\"&]*)\">")
_PLAIN_END = re.compile(r"</([A-Za-z][A-Za-z0-9]*)>")
_SILENT = re.compile(r"<!doctype [^<>]*>|<!--(?:[^<>-]|-(?!-))*-->", re.I)
# Elements whose content is no markup; parsers differ in how they end.
_TEXT_ONLY = frozenset("script style title textarea xmp iframe noembed noframes noscript plaintext".split())
_SPECIAL = _TEXT_ONLY | {"td", "th", "tr"}


@lru_cache(maxsize=1 << 14)
def _plain_tag(markup: str) -> StartTag | str | None:
    """A start tag, the name that an end tag closes ("" for what has no effect), or None if it is not plainly written."""
    if link := _LINK.fullmatch(markup):
        return _start_tag("a", [("href", link[1])], False)
    if end := _PLAIN_END.fullmatch(markup):
        return end[1].lower()
    if _SILENT.fullmatch(markup):
        return ""
    plain = _PLAIN_START.fullmatch(markup)
    if not plain:
        return None
    if "&" not in markup:
        return _start_tag(plain[1].lower(), [(k.lower(), v) for k, v in _ATTRIBUTE.findall(markup)], markup.endswith("/>"))
    reader = _TagReader()
    reader.feed(markup)
    return reader.found


def _plain_tree(html: str) -> _Tree | None:
    """The tree of a page of plainly written tags, the same as ``_TreeBuilder`` makes; None for any other page.

    Pages of one site repeat their tags, so each different tag is read once and then looked up. Plain rows,
    and an element that holds nothing but text, are taken as a whole.
    """
    parts = _MARKUP.split(html)
    texts = parts[::6]
    if "&" in texts[-1] or "<" in "".join(texts):
        return None
    tree = _Tree()
    stack, nodes, by_role = tree.stack, tree.nodes, tree.by_role
    top = stack[-1]
    in_title = False
    # Runs for every tag of every page, so ``_Tree.open`` and ``close`` are written out for the usual tags.
    for text, rows, start, inner, other in zip(texts, parts[1::6], parts[2::6], parts[4::6], parts[5::6]):
        if text:
            top.children.append(unescape(text) if "&" in text else text)
        if in_title and (other is None or _plain_tag(other) != "title"):
            return None
        if start is not None:
            found = _plain_tag(start)
            if found is None:
                return None
            tag, attrs, hides, roles, is_open = found
            if tag in _SPECIAL:
                if tag in _TEXT_ONLY:
                    if tag != "title" or not is_open:
                        return None
                    in_title = inner is None
                else:
                    tree.close_siblings(tag)
                    top = stack[-1]
            node = Node(tag, attrs, top, hides or top.hidden)
            top.children.append(node)
            nodes.append(node)
            for role in roles:
                if role in by_role:
                    by_role[role].append(node)
                else:
                    by_role[role] = [node]
            if inner is None:
                if is_open:
                    stack.append(node)
                    top = node
            elif is_open:
                if inner:
                    node.children.append(unescape(inner) if "&" in inner else inner)
            else:
                if inner:
                    top.children.append(unescape(inner) if "&" in inner else inner)
                tree.close(tag)
                top = stack[-1]
        elif rows is not None:
            tree.close_siblings("tr")
            top = stack[-1]
            for row in rows[4:-5].split("</tr><tr>"):
                cell_tag = row[1:3]
                cells = row[4:-5].split(f"</{cell_tag}><{cell_tag}>")
                plain = PlainRow(cell_tag, [unescape(cell) for cell in cells] if "&" in row else cells, top)
                top.children.append(plain)
                nodes.append(plain)
        else:
            found = _plain_tag(other)
            if found is None:
                return None
            in_title = False
            if found:
                if top.tag == found:
                    stack.pop()
                else:
                    tree.close(found)
                top = stack[-1]
    if in_title:
        return None
    if texts[-1]:
        top.children.append(texts[-1])
    return tree


def parse_html(html: str) -> Node:
    return _build(html).root


def _build(html: str) -> _Tree:
    tree = _plain_tree(html)
    if tree is None:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        tree = builder.tree
    return tree


# All that Python or Unicode takes for white space or a separator, and the byte-order mark.
_WHITE = "\x1c\x1d\x1e\x1f\x85" + WHITE_CHARACTERS


def strip_white(text: str) -> str:
    """Strip Unicode white space and separators at both ends."""
    return text.strip(_WHITE)


def visible_text(node: Node | None) -> str | None:
    """The element's untrimmed text, or None when absent or not visible."""
    if node is None or node.hidden:
        return None
    text = node.text()
    return text if strip_white(text) else None


def is_visible(node: Node) -> bool:
    """Whether the element has a visible text; reads no further than the first one."""
    stack: list[Node | str] = [] if node.hidden else [node]
    while stack:
        part = stack.pop()
        if not isinstance(part, str):
            stack.extend(reversed(part.children))
        elif strip_white(part):
            return True
    return False


class Page:
    """Lookups over one parsed page."""

    def __init__(self, html: str):
        built = _build(html)
        self.root = built.root
        self.all = built.nodes
        self.by_role = built.by_role

    def tagged(self, tag: str | None) -> list[Node]:
        """Elements with this tag (all elements for None), in document order."""
        return self.all if tag is None else [n for n in self.all if n.tag == tag]

    def release(self) -> None:
        """Take the tree apart, which frees its memory at once instead of at the next search for cycles."""
        for node in self.all:
            node.parent = None

    def having(self, role: str) -> list[Node]:
        """Elements that answer one of the ``ROLES``, in document order."""
        return self.by_role.get(role, [])

    def find(self, pred, within: Node | None = None, tag: str | None = None) -> list[Node]:
        nodes = self.tagged(tag) if within is None else list(within.iter())
        return [n for n in nodes if pred(n)]

    def first_visible(self, nodes: list[Node]) -> str | None:
        for n in nodes:
            t = visible_text(n)
            if t is not None:
                return t
        return None

    def field(self, tag: str | None, attrs: tuple[str, ...], suffixes: tuple[str, ...]) -> str | None:
        def pred(n: Node) -> bool:
            for a in attrs:
                value = n.attrs.get(a)
                if value and value.endswith(suffixes):
                    return True
            return False

        return self.first_visible(self.find(pred, tag=tag))

    def data_child(self, id_suffixes: tuple[str, ...], tag: str | None = None) -> str | None:
        return self.first_data([n for n in self.tagged(tag) if (n.attrs.get("id") or "").endswith(id_suffixes)])

    def first_data(self, nodes: list[Node]) -> str | None:
        """The first visible text of a ``div.data`` directly below one of ``nodes``."""
        return self.first_visible([c for n in nodes for c in n.elements() if c.tag == "div" and "data" in c.classes()])


def row_cells(row: Node) -> list[str]:
    if isinstance(row, PlainRow):
        return row.texts
    return [c.text() for c in row.elements() if c.tag in ("td", "th")]


def party_grid_rows(table: Node) -> list[Node]:
    """Data rows of a party or class grid: no pager subtree, no rows holding a ``th``."""
    rows = []
    stack = [table]
    while stack:
        node = stack.pop()
        if isinstance(node, PlainRow):
            if node.cell_tag != "th":
                rows.append(node)
            continue
        if node.tag == "tr" and node is not table:
            if "gridview_pager" in node.classes():
                continue
            if not any(d.tag == "th" for d in node.iter()):
                rows.append(node)
        stack.extend(reversed(node.elements()))
    return rows


def direct_grid_rows(table: Node, sorted_headers: list[Node]) -> list[Node]:
    """Direct ``tbody`` rows of a document or history grid, without those that hold a sorted header.

    Rows written straight under the table count as ``tbody`` rows, as a browser would place them.
    """
    candidates: list[Node] = []
    for child in table.elements():
        if child.tag == "tbody":
            candidates.extend(r for r in child.elements() if r.tag == "tr")
        elif child.tag == "tr":
            candidates.append(child)
    headers = set()
    for node in sorted_headers:
        while node is not None and node is not table:
            headers.add(id(node))
            node = node.parent
    return [r for r in candidates if id(r) not in headers and "gridview_pager" not in r.classes()]


def find_table(page: Page, match) -> Node | None:
    for n in page.tagged("table"):
        table_id = n.attrs.get("id")
        if table_id and match(table_id):
            return n
    return None


TEXT_FIELDS: dict[str, tuple[str | None, tuple[str, ...], tuple[str, ...]]] = {
    # column: (tag, attributes checked, attribute endings) - the detail page's field elements.
    "raw_application_number": ("span", ("id", "name"), ("txtAppNr",)),
    "raw_registration_number": ("span", ("id", "name"), ("txtRegNr",)),
    "raw_application_type": ("span", ("name",), ("txtCaseType",)),
    "raw_journal_number": ("span", ("name",), ("txtJournalNumber",)),
    "raw_psa_reference": ("span", ("name",), ("txtPSARefNb",)),
    "raw_status_date": ("span", ("name",), ("txtDtLegalStatus",)),
    "raw_application_date": ("span", ("name",), ("txtDtSubmittedDate",)),
    "raw_publication_date": ("span", ("name",), ("txtDtPublication",)),
    "raw_registration_date": ("span", ("name",), ("txtDtRegistration",)),
    "raw_issue_date": ("span", ("name",), ("txtDtCertificate",)),
    "raw_expiry_date": ("span", ("name",), ("txtDtExpiration",)),
    "raw_colors_claimed": (None, ("id",), ("_txtColorclaim",)),
    "raw_disclaimer": ("span", ("name",), ("txtDisclaimer", "txtVoluntaryDisclaimer")),
}

# Child ``div.data`` of an element whose id ends with one of these.
DATA_FIELDS: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "raw_characters": (None, ("_divTMName",)),
    "raw_feature": ("div", ("ctrlTM_divTMType", "ctrlIRD_divTMNature")),
    "raw_transliteration": (None, ("_divTransliteration",)),
    "raw_translation": (None, ("_divTMNameTranslation",)),
}

# Party and class grids: table id test.
_PARTY_GRIDS = {
    "applicants": lambda i: "_ctrlApplicant_ctrlApplicant_" in i,
    "representatives": lambda i: "_ctrlApplicant_ctrlAgent_" in i,
    "correspondents": lambda i: "_ctrlApplicant_ctrlAddressForService" in i,
    "owners": lambda i: "_ctrlApplicant_ctrlOwner_" in i,
    "classifications": lambda i: i.endswith("_ctrlClassif_gvClassifications"),
}

_DOCUMENTS_TABLE = "MainContent_ctrlDocumentList_gvDocuments"
_HISTORY_TABLE = "MainContent_ctrlHistoryList_gvHistory"

_HIT_ID = re.compile(r"lnkBtnCaseBrowser_(\d+)$")


def _id(test: Callable[[str], object]) -> Callable[[dict[str, str]], bool]:
    return lambda attrs: bool(attrs.get("id")) and bool(test(attrs["id"]))


def _ends(names: tuple[str, ...], ends: tuple[str, ...]) -> Callable[[dict[str, str]], bool]:
    return lambda attrs: any(attrs.get(name, "").endswith(ends) for name in names)


def _class(name: str) -> Callable[[dict[str, str]], bool]:
    return lambda attrs: name in attrs.get("class", "").split()


# All lookups that a start tag answers by itself: the tag (None for any) and a test of its attributes.
ROLES: dict[str, tuple[str | None, Callable[[dict[str, str]], bool]]] = {
    "dialog": ("div", _id(lambda i: i == "msgDialogModal")),
    "dialog_header": ("div", _class("modal-header")),
    "dialog_body": (None, _class("modal-body")),
    "main_tab": ("div", _id(lambda i: i == "MainContent_divMainTab")),
    "items_header": (None, _ends(("id",), ("hdrNbItems",))),
    "hit": ("a", _id(_HIT_ID.search)),
    "pager": ("tr", _class("gridview_pager")),
    "sorted_header": ("th", _class("headersorteddown")),
    "current_status": ("span", _ends(("id",), ("lblCurrentStatus",))),
    "status_label": ("label", _id(lambda i: "_lblStatus" in i)),
    **{name: (tag, _ends(attrs, ends)) for name, (tag, attrs, ends) in TEXT_FIELDS.items()},
    **{name: (tag, _ends(("id",), ends)) for name, (tag, ends) in DATA_FIELDS.items()},
    **{name: ("table", _id(match)) for name, match in _PARTY_GRIDS.items()},
    "documents": ("table", _id(lambda i: i == _DOCUMENTS_TABLE)),
    "histories": ("table", _id(lambda i: i == _HISTORY_TABLE)),
}

_CELL_GRID = ArrayType(ArrayType(StringType()))

PAGE_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("no_results_text", StringType()),
        StructField("error_dialog", BooleanType()),
        StructField("dialog_message", StringType()),
        StructField("main_tab_visible", BooleanType()),
        StructField("items_header", StringType()),
        StructField(
            "hits_listed",
            ArrayType(StructType([StructField("n", IntegerType()), StructField("text", StringType())])),
        ),
        StructField(
            "pager_links",
            ArrayType(StructType([StructField("text", StringType()), StructField("href", StringType())])),
        ),
        StructField("pager_span", StringType()),
        *[StructField(c, StringType()) for c in TEXT_FIELDS],
        StructField("raw_status", StringType()),
        *[StructField(c, StringType()) for c in DATA_FIELDS],
        *[StructField(g, _CELL_GRID) for g in _PARTY_GRIDS],
        StructField("documents", _CELL_GRID),
        StructField("doc_links", ArrayType(StringType())),
        StructField("histories", _CELL_GRID),
    ]
)
_PAGE_FIELDS = PAGE_SCHEMA.names
#: The fields and grids of a detail page.
DETAILS = (*TEXT_FIELDS, "raw_status", *DATA_FIELDS, *_PARTY_GRIDS, "documents", "doc_links", "histories")


def _status(page: Page) -> str | None:
    primary = page.first_visible(page.having("current_status"))
    if primary is not None:
        return primary
    # Fallback: the first div sibling after the parent of a status label, if it is visible.
    for label in page.having("status_label"):
        parent = label.parent
        if parent is None or parent.parent is None:
            continue
        siblings = parent.parent.elements()
        idx = next(i for i, s in enumerate(siblings) if s is parent)
        value = next((visible_text(s) for s in siblings[idx + 1 :] if s.tag == "div"), None)
        if value is not None:
            return value
    return None


def _dialog_bodies(page: Page, header: Node) -> list[Node]:
    """The bodies of the dialog that ``header`` belongs to: those in its nearest ancestor with any."""
    around = header.parent
    while around is not None:
        bodies = page.find(lambda n: "modal-body" in n.classes(), around)
        if bodies:
            return bodies
        around = around.parent
    return []


def extract_page(html: str | None, details: Collection[str] = DETAILS) -> dict:
    """All raw texts and grids of one page; empty dict fields for a NULL or empty page.

    What classifies the page and lists its hits is always read, of the detail fields and grids only
    those named in ``details``; the others stay empty.
    """
    out: dict = dict.fromkeys(_PAGE_FIELDS)
    out["error_dialog"] = False
    out["main_tab_visible"] = False
    if not html:
        return out
    page = Page(html)
    title = next((n for n in page.all if n.tag == "title"), None)
    out["title"] = title.text() if title is not None else None

    dialogs = page.having("dialog")
    bodies = [b for d in dialogs for b in page.find(lambda n: "modal-body" in n.classes(), d)]
    if bodies:
        out["no_results_text"] = bodies[0].text()
    error, failed = False, []
    for header in page.having("dialog_header"):
        for t in page.find(lambda n: n.tag == "h5" and "modal-title" in n.classes(), header):
            if strip_white(t.text()) == "Error":
                error = True
                failed = failed or _dialog_bodies(page, header)
    out["error_dialog"] = error
    bodies = failed or bodies
    if not bodies:
        bodies = page.having("dialog_body")
    out["dialog_message"] = bodies[0].text() if bodies else None

    tabs = page.having("main_tab")
    out["main_tab_visible"] = any(is_visible(t) for t in tabs)

    headers = page.having("items_header")
    out["items_header"] = headers[0].text() if headers else None

    hits = []
    for a in page.having("hit"):
        hits.append({"n": int(_HIT_ID.search(a.get("id")).group(1)), "text": a.text()})
    out["hits_listed"] = hits

    pager_rows = page.having("pager")
    if pager_rows and not out["main_tab_visible"]:
        out["pager_links"] = [
            {"text": a.text(), "href": a.get("href")} for row in pager_rows for a in page.find(lambda n: n.tag == "a", row)
        ]
        spans = [span for row in pager_rows for span in page.find(lambda n: n.tag == "span", row)]
        out["pager_span"] = spans[0].text() if spans else None
    else:
        out["pager_links"] = []

    if tabs and details:
        _read_details(page, out, details)
    page.release()
    return out


def _read_details(page: Page, out: dict, wanted: Collection[str]) -> None:
    """Add the detail fields and grids that are wanted."""
    for col in wanted:
        if col in TEXT_FIELDS:
            out[col] = page.first_visible(page.having(col))
        elif col in DATA_FIELDS:
            out[col] = page.first_data(page.having(col))
        elif col in _PARTY_GRIDS:
            table = next(iter(page.having(col)), None)
            out[col] = [row_cells(r) for r in party_grid_rows(table)] if table is not None else []
    if "raw_status" in wanted:
        out["raw_status"] = _status(page)
    headers = page.having("sorted_header")
    if "documents" in wanted or "doc_links" in wanted:
        docs = next(iter(page.having("documents")), None)
        doc_rows = direct_grid_rows(docs, headers) if docs is not None else []
        out["documents"] = [row_cells(r) for r in doc_rows]
        out["doc_links"] = [_row_link(r) for r in doc_rows]
    if "histories" in wanted:
        hist = next(iter(page.having("histories")), None)
        out["histories"] = [row_cells(r) for r in direct_grid_rows(hist, headers)] if hist is not None else []


def _row_link(row: Node) -> str | None:
    """The address of the first link directly in a cell of the row."""
    for cell in row.elements():
        if cell.tag != "td":
            continue
        anchors = [a for a in cell.elements() if a.tag == "a"]
        if anchors:
            return anchors[0].get("href") if "href" in anchors[0].attrs else None
    return None


# Pages parsed per slice of an Arrow batch; bounds the Python memory of one parse step
# (page text plus element trees) whatever batch size the session uses.
PAGES_PER_SLICE = 500


def _extract_batches(batches: Iterator[pa.RecordBatch], keep: list[str], details: Collection[str]) -> Iterator[pa.RecordBatch]:
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in PAGE_SCHEMA.fields]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_SLICE):
            part = batch.slice(start, PAGES_PER_SLICE)
            htmls = part.column(part.schema.get_field_index("html")).to_pylist()
            parsed = pa.RecordBatch.from_pylist([extract_page(h, details) for h in htmls], schema=arrow_schema)
            cols = [part.column(part.schema.get_field_index(k)) for k in keep]
            yield pa.RecordBatch.from_arrays(cols + parsed.columns, names=keep + arrow_schema.names)


def _arrow_type(dt):
    """The Arrow type of a Spark type used in ``PAGE_SCHEMA``."""
    if isinstance(dt, StringType):
        return pa.string()
    if isinstance(dt, BooleanType):
        return pa.bool_()
    if isinstance(dt, IntegerType):
        return pa.int32()
    if isinstance(dt, ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


# Pages of an input up to this estimated size are spread over all cores before the parse.
SMALL_INPUT_BYTES = 1 << 30


def spread(src: DataFrame) -> DataFrame:
    """Spread a small input, which may come from one file split, so that a Python step over it runs
    on every core. A larger one has splits enough and is used where it is read."""
    size = src._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return src.repartition(src.sparkSession.sparkContext.defaultParallelism) if size <= SMALL_INPUT_BYTES else src


def parse_pages(captures: DataFrame, keep: list[str] | None = None, details: Collection[str] = DETAILS) -> DataFrame:
    """Parse the ``html`` column of each row; keep the named columns next to the parsed ones.

    The HTML column itself is dropped here, so nothing wide is shuffled later. A large input
    arrives in many file splits and is parsed where it is read; a small one is first spread over
    all cores. Of the detail fields and grids only those in ``details`` are read; the others are NULL. Jobs that
    classify pages or read result lists need none.
    """
    keep = keep or [c for c in captures.columns if c not in ("html", "screenshot")]
    src = spread(captures.select(*keep, "html"))
    out_schema = StructType([src.schema[k] for k in keep] + PAGE_SCHEMA.fields)
    return src.mapInArrow(lambda it: _extract_batches(it, keep, details), out_schema)
