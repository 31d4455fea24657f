"""Extraction from stored HTML pages, run per partition with ``mapInPandas``.

Each function takes a page's html and returns plain Python rows; the Spark side
(:mod:`lotwise.operators.pages`) turns a pages table into rows with them, and does every filter, join and
de-duplication with DataFrame operations. Parsing uses the standard library's ``html.parser``; entities are decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content, and elements closed implicitly by a sibling of the same kind.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_SELF_CLOSING_SIBLINGS = {"li", "tr", "td", "th", "p", "option"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        mine = self.classes()
        return all(n in mine for n in names)

    def elements(self):
        """Descendant elements in document order, however deeply they are nested."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, Node):
                yield child
                waiting += child.children[::-1]

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs):
        for el in self.elements():
            if tag and el.tag != tag:
                continue
            if classes and not el.has_classes(*classes):
                continue
            if any(el.attrs.get(k) != v for k, v in attrs.items()):
                continue
            yield el

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs) -> "Node | None":
        return next(self.find_all(tag, classes, **attrs), None)

    def strings(self):
        """Text nodes below this element, in document order, without scripts and styles."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if not isinstance(child, Node):
                yield child
            elif child.tag not in ("script", "style"):
                waiting += child.children[::-1]

    def text(self, sep: str = "") -> str:
        """Text nodes, each stripped, empty ones dropped, joined with ``sep``."""
        return sep.join(s.strip() for s in self.strings() if s.strip())

    def raw_text(self) -> str:
        """All text below this element, as it stands."""
        return "".join(self.strings())

    def ancestor(self, tag: str, classes: tuple[str, ...] = ()) -> "Node | None":
        node = self.parent
        while node is not None:
            if node.tag == tag and node.has_classes(*classes):
                return node
            node = node.parent
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1]
        if tag in _SELF_CLOSING_SIBLINGS and top.tag == tag and len(self.stack) > 1:
            self.stack.pop()
            top = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, top)
        top.children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        top = self.stack[-1]
        top.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, top))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


AD_FIELDS = ["listing_id", "title", "price", "color", "year", "mileage", "fuel", "engine", "transmission", "city", "last_updated"]


def listing_ads(html: str | None) -> list[dict]:
    """One dict per ad of a result page, with ``pos``, the ad's place among the page's ``li[data-listing-id]``.

    An ad is an ``li[data-listing-id]`` inside ``ul.search-results`` holding an ``a.car-name.ad-detail-path`` title
    link; other items are skipped but keep their place. Fields are searched inside the ad only; absent ones are ''.
    """
    root = parse(html)
    out = []
    items = [li for li in root.find_all("li") if "data-listing-id" in li.attrs]
    for pos, li in enumerate(items):
        if li.ancestor("ul", ("search-results",)) is None:
            continue
        link = li.find("a", ("car-name", "ad-detail-path"))
        if link is None:
            continue
        row = dict.fromkeys(AD_FIELDS, "")
        row["pos"] = pos
        row["listing_id"] = li.attrs.get("data-listing-id", "")
        row["title"] = link.text(" ").replace("for Sale", "").strip()
        title_row = link.ancestor("div", ("search-title-row",))
        price = title_row.find(classes=("price-details",)) if title_row is not None and _inside(title_row, li) else None
        if price is not None:
            row["price"] = price.text(" ")
            row["color"] = " ".join(c for c in price.classes() if c != "price-details").replace("-", " ")
        details = li.find("ul", ("search-vehicle-info-2",))
        if details is not None:
            values = [item.text("") for item in details.children if isinstance(item, Node) and item.tag == "li"]
            for name, value in zip(["year", "mileage", "fuel", "engine", "transmission"], values):
                row[name] = value
        info = li.find("ul", ("search-vehicle-info", "fs13"))
        if info is not None:
            first = info.find("li")
            if first is not None:
                row["city"] = first.text("")
        bottom = li.find("div", ("search-bottom", "clearfix"))
        dated = bottom.find(classes=("pull-left", "dated")) if bottom is not None else None
        if dated is not None:
            row["last_updated"] = dated.text("")
        out.append(row)
    return out


def _inside(node: Node, container: Node) -> bool:
    while node is not None:
        if node is container:
            return True
        node = node.parent
    return False


def _resolve(base_url: str, href: str | None) -> str | None:
    """The absolute address of a link; None without one, or where it is malformed."""
    try:
        return urljoin(base_url, href) if href is not None else None
    except ValueError:
        return None


def anchors(html: str | None, base_url: str) -> list[dict]:
    """Every ``a`` element of a page in document order, with its resolved url and the context the jobs filter on.

    ``in_browse``: inside ``li`` of ``ul.browse-listing`` within the element whose id is ``browesBTSlider``.
    ``in_resource``: inside a ``div.resource-actions``.
    """
    root = parse(html)
    out = []
    for pos, a in enumerate(root.find_all("a")):
        href = a.attrs.get("href")
        li = a.ancestor("li")
        ul = li.ancestor("ul", ("browse-listing",)) if li is not None else None
        in_browse = ul is not None and any(n.attrs.get("id") == "browesBTSlider" for n in _ancestors(ul))
        out.append(
            {
                "pos": pos,
                "href": href,
                "url": _resolve(base_url, href),
                "title": a.attrs.get("title"),
                "rel": a.attrs.get("rel"),
                "in_browse": in_browse,
                "in_resource": a.ancestor("div", ("resource-actions",)) is not None,
            }
        )
    return out


def _ancestors(node: Node):
    node = node.parent
    while node is not None:
        yield node
        node = node.parent


def price_table(html: str | None) -> list[list[str]] | None:
    """Cell texts of each row of the first ``tbody`` of a ``table.uk-table`` inside a ``section.accordSec``.

    None when the page has no such table (a maintenance page, say).
    """
    root = parse(html)
    for section in root.find_all("section", ("accordSec",)):
        for table in section.find_all("table", ("uk-table",)):
            body = table.find("tbody")
            if body is not None:
                return [[td.raw_text().strip() for td in tr.find_all("td")] for tr in body.find_all("tr")]
    return None
