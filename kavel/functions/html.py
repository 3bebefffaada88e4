"""The parts of captured pages that the jobs use.

Spark cuts a page down before Python sees it: head, scripts, styles, comments and
everything before the first ``div`` or ``section`` go, and of a title read only
the title element is left.  What remains is read by the standard library's
parser, which notes the elements; the parts are then picked by where they stand.

"Text" of an element is its first direct child text node, entities decoded and
untrimmed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kavel.sources.partitions import spread

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element that ends when one of the named elements begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "p": set("p address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
             "section table ul".split()),
}
#: Parts of a page in which a tag is only text.
NO_MARKUP = r"(?is)<!--.*?(?:--!?>|\z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)"
TITLE_ELEMENT = r"(?is)<title(?=[\s/>]).*?(?:</title|\z)"
CONTENT = r"(?is)<(?:div|section)\b.*"
#: So many pages are read before their parts are handed on.
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class PageLayout:
    """Where the parts of a page stand: class sets and ids of the containers."""

    result_block: frozenset = frozenset({"flex", "flex-col", "gap-3", "mt-4"})
    about_id: str = "about"
    postcode_class: frozenset = frozenset({"text-neutral-40"})
    neighbourhood_class: frozenset = frozenset({"ml-2", "text-secondary-70"})
    history_section: frozenset = frozenset({"mt-6", "border-b", "border-neutral-20"})
    features_id: str = "features"


DEFAULT_LAYOUT = PageLayout()


@dataclass(eq=False)
class Element:
    """An element with the elements around it, outermost first."""

    tag: str
    attributes: dict[str, str]
    around: tuple[Element, ...]
    at: int
    end: int | None = None  # where the elements within it end
    text: str | None = None
    classes: frozenset = field(init=False)

    def __post_init__(self):
        self.classes = frozenset(self.attributes.get("class", "").split())

    def inside(self, *tests) -> bool:
        """Whether elements around this one pass the tests, each further in than the one before."""
        outer = iter(self.around)
        return all(any(test(e) for e in outer) for test in tests)


class Page(HTMLParser):
    """The elements of a page in document order, and the parts picked from them."""

    def __init__(self, html: str, layout: PageLayout = DEFAULT_LAYOUT):
        super().__init__()
        self.layout, self.elements, self.open = layout, [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open and tag in ENDED_BY.get(self.open[-1].tag, ()):
            self._end()
        attributes: dict[str, str] = {}
        for name, value in attrs:
            attributes.setdefault(name, value or "")
        self.elements.append(Element(tag, attributes, tuple(self.open), len(self.elements)))
        self.open.append(self.elements[-1])
        if tag in VOID:
            self._end()

    def handle_endtag(self, tag: str) -> None:
        if tag in (e.tag for e in self.open):
            while self._end().tag != tag:
                pass

    def _end(self) -> Element:
        self.open[-1].end = len(self.elements)
        return self.open.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].text is None:
            self.open[-1].text = data

    def first_text(self, *tests) -> str | None:
        return next((e.text for e in self.elements if e.text is not None and all(t(e) for t in tests)), None)

    @property
    def title(self) -> str | None:
        return next((e.text for e in self.elements if e.tag == "title"), None)

    @property
    def hrefs(self) -> list[str]:
        block = lambda e: e.tag == "div" and self.layout.result_block <= e.classes
        return [e.attributes["href"] for e in self.elements if e.tag == "a" and "href" in e.attributes and e.inside(block)]

    @cached_property
    def about(self) -> dict[str, str | None]:
        box = lambda e: e.tag == "div" and e.attributes.get("id") == self.layout.about_id
        return {
            "Titel": self.first_text(lambda e: e.tag == "span" and e.inside(box, lambda o: o.tag == "h1")),
            "Postcode": self.first_text(
                lambda e: e.tag == "span" and self.layout.postcode_class <= e.classes and e.inside(box)),
            "Buurt": self.first_text(
                lambda e: e.tag == "a" and self.layout.neighbourhood_class <= e.classes and e.inside(box)),
        }

    @property
    def history(self) -> list[tuple[str, str | None]]:
        section = lambda e: e.tag == "section" and self.layout.history_section <= e.classes
        rows = [e for e in self.elements if e.tag == "div" and e.inside(section, lambda o: o.tag == "dl")]
        return labelled((self._first(row, "dt"), self._first(row, "dd")) for row in rows)

    @property
    def features(self) -> list[tuple[str, str | None]]:
        """The first label of each feature list with the list's first text."""
        return labelled((self._first(row, "dt"), span_text(row, self._within(row))) for row in self._feature_lists())

    @property
    def features_all(self) -> list[tuple[str, str | None]]:
        """Every label of the feature lists with the first text between it and the next one."""
        found = []
        for row in self._feature_lists():
            labels = [e for e in self._within(row) if e.tag == "dt"]
            ends = [*(e.at for e in labels[1:]), row.end]
            found += [(e.text, span_text(row, self.elements[e.at:end])) for e, end in zip(labels, ends)]
        return labelled(found)

    def _feature_lists(self) -> list[Element]:
        section = lambda e: e.tag == "section" and e.attributes.get("id") == self.layout.features_id
        return [e for e in self.elements if e.tag == "dl" and e.inside(section, lambda o: o.tag == "div")]

    def _within(self, row: Element) -> list[Element]:
        return self.elements[row.at + 1:row.end]

    def _first(self, row: Element, tag: str) -> str | None:
        return next((e.text for e in self._within(row) if e.tag == tag), None)


def span_text(row: Element, elements: list[Element]) -> str | None:
    """The first text of a span that stands in a ``dd`` of the list ``row``."""
    return next((e.text for e in elements if e.tag == "span" and e.text is not None
                 and e.inside(lambda o: o is row, lambda o: o.tag == "dd")), None)


def labelled(pairs: Iterable[tuple[str | None, str | None]]) -> list[tuple[str, str | None]]:
    return [pair for pair in pairs if pair[0]]


def content(html: str = "html") -> Column:
    """A page from its first ``div`` or ``section`` on; comments leave an empty one, which still parts two texts."""
    return F.regexp_substr(F.regexp_replace(html, NO_MARKUP, "<!---->"), F.lit(CONTENT))


def title_element(html: str = "html") -> Column:
    """Only the first title element of a page."""
    return F.regexp_substr(F.regexp_replace(html, NO_MARKUP, ""), F.lit(TITLE_ELEMENT))


PAIR = StructType([StructField("key", StringType()), StructField("value", StringType())])
PAIRS = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
#: What can be read of a page, as Spark and Arrow types.
PARTS = {
    "title": (StringType(), pa.string()), "hrefs": (ArrayType(StringType()), pa.list_(pa.string())),
    **dict.fromkeys(("Titel", "Postcode", "Buurt"), (StringType(), pa.string())),
    **dict.fromkeys(("history", "features", "features_all"), (ArrayType(PAIR), PAIRS)),
}


def part(page: Page, name: str):
    if name in ("Titel", "Postcode", "Buurt"):
        return page.about[name]
    value = getattr(page, name)
    return [{"key": k, "value": v} for k, v in value] if PARTS[name][1] == PAIRS else value


def read_batches(batches: Iterable[pa.RecordBatch], keep: list[str], parts: list[str],
                 layout: PageLayout = DEFAULT_LAYOUT) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns of the pages with their ``parts``.

    The elements of a page take many times its size, so each page is let go
    before the next one is read, and the parts are handed on every few pages.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            some = batch.select([*keep, "html"]).slice(start, PAGES_AT_ONCE)
            read = [picked(html.as_py() or "", parts, layout) for html in some.column("html")]
            arrays = [pa.array(values, PARTS[p][1]) for p, values in zip(parts, zip(*read))]
            yield pa.RecordBatch.from_arrays([*(some.column(name) for name in keep), *arrays], names=[*keep, *parts])


def picked(html: str, parts: list[str], layout: PageLayout) -> list:
    page = Page(html, layout)
    return [part(page, p) for p in parts]


def read_parts(df: DataFrame, parts: list[str], layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``df`` with the named ``parts`` in place of the page fragment ``html``; a null one has no text and no pairs."""
    df = spread(df)
    keep = [f for f in df.schema.fields if f.name != "html"]
    schema = StructType(keep + [StructField(p, PARTS[p][0]) for p in parts])
    names = [f.name for f in keep]
    return df.mapInArrow(lambda batches: read_batches(batches, names, parts, layout), schema)
