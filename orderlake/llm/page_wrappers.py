"""Main text of web pages by wrappers inferred from all pages of a host.

A wrapper is a union-free regular expression over a host's pages: tags in order,
groups that repeat, groups that are optional, and text slots. It grows by
aligning one page after another: what only some pages have becomes optional, equal
neighbours become one repeated group, and text that differs becomes a slot, while
text that stays the same belongs to the site.
Wrappers align with each other in the same way, so parts of a host are folded where
they lie and only their wrappers meet. Among the groups that a page has, the wrapper
tells which one holds the article, so pages of several templates can share a host.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.arrow_text import text_slices
from orderlake.sources.storage import reliable_checkpoint

_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NO_TEXT = set(
    "head title script style noscript template svg math iframe object audio video canvas form button"
    " select textarea option nav footer aside menu dialog".split()
)
# Words in a class or id that mark what is not the article.
_ASIDE = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|"
    r"footer|masthead|site-?header|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|respond|disqus|related|recommended|share|social|tags|pagination|widget)(?:$|[-_ ])"
)
# These hold the page or the article whatever their classes say; an article can be a reader's comment.
_HOLDS_TEXT = set("html body main article".split())
_COMMENT = re.compile(r"(?:^| )comment(?:-body)?(?:$| )")
_WRAPS_PAGE = 0.8  # a form or marked group with more of the page's text than this is no aside
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PERIOD = 6  # tags in the longest sequence whose repeats are folded
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main nav ol pre section table ul".split()
)
_WRAPPER_BYTES = 32 << 20  # wrappers up to this size in all go to every task
_HOSTS_HELD = 2_000  # wrappers that a task holds before it passes them on
_AGREEING = 10  # different pages that must repeat a text before it counts as the site's
_DEPTH = 100  # groups nested deeper count as part of the one at this depth

# A group of a wrapper or page: name, whether it repeats, whether it is optional,
# the groups inside, and number of text characters (all pages together).
Group = list

# A text with the names of the groups around it.
Block = tuple[tuple[str, ...], str]

# What a host's pages have at each place with text, by the names that lead there:
# number of pages, characters, digests of the texts that all these pages have (none
# once they differ: a slot), and digests of some of the pages, each content once.
Places = dict[str, list]


class _Reader(HTMLParser):
    """Builds the groups of one page and remembers its text blocks with their place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root: Group = ["", False, False, [], 0]
        self.open: list[tuple[str, Group]] = [("", self.root)]
        self._tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self._text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.open[-1][1][4] += len(text)
            self.blocks.append((tuple(group[0] for _, group in self.open[1 : _DEPTH + 1]), text))

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _INLINE or tag in _VOID:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        ended = _CLOSES_ITSELF.get(tag, {"p"} if tag in _ENDS_PARAGRAPH else set())
        if self.open[-1][0] in ended:
            self._close()
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        name = f"{tag} {re.sub(r'[0-9]+', '', marks.lower())}".strip()
        group: Group = [name, False, False, [], 0]
        if len(self.open) <= _DEPTH:
            self.open[-1][1][3].append(group)
        else:
            group = self.open[-1][1]
        self.open.append((tag, group))
        self._tags[tag] += 1

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self._tags[tag] -= 1
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID:
            return
        self.end_block()
        if self._tags[tag]:
            while self._close() != tag:
                pass


def read_page(html: str) -> tuple[Group, list[Block]]:
    """The groups of a page, repeats folded, and its text blocks with the names around them."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return _fold(reader.root), reader.blocks


def _folded(parts: Iterable[Group]) -> list[Group]:
    """Groups in order, with repeats of one group or of a short sequence made one."""
    inside: list[Group] = []
    for part in parts:
        inside.append(part)
        for width in range(1, min(_PERIOD, len(inside) // 2) + 1):
            before, last = inside[-2 * width : -width], inside[-width:]
            if all(a[0] == b[0] for a, b in zip(before, last, strict=True)):
                inside[-2 * width :] = map(align, before, last)
                for group in inside[-width:]:
                    group[1] = True
                break
    return inside


def _fold(group: Group) -> Group:
    """The group with repeats inside made repeated groups."""
    return [*group[:3], _folded(map(_fold, group[3])), group[4]]


def align(left: Group, right: Group) -> Group:
    """The least general group that covers both; they have the same name."""
    names = [[part[0] for part in side[3]] for side in (left, right)]
    inside: list[Group] = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            inside.extend(map(align, left[3][a:b], right[3][c:d]))
        else:
            inside.extend([name, many, True, parts, size] for name, many, _, parts, size in left[3][a:b] + right[3][c:d])
    return [left[0], left[1] or right[1], left[2] or right[2], _folded(inside), left[4] + right[4]]


def expression(group: Group) -> str:
    """The wrapper written as a regular expression over tags, with # for text."""
    inside = " ".join(filter(None, ["#" if group[4] else "", *map(expression, group[3])]))
    text = f"<{group[0]}> {inside} </{group[0].split(' ')[0]}>" if group[0] else inside
    return f"({text}){'*' if group[1] and group[2] else '+' if group[1] else '?'}" if group[1] or group[2] else text


def _is_aside(name: str) -> bool:
    tag, _, marks = name.partition(" ")
    if tag in _HOLDS_TEXT:
        return tag == "article" and bool(_COMMENT.search(marks))
    return tag in _NO_TEXT or bool(marks and _ASIDE.search(marks))


def without_asides(blocks: list[Block]) -> list[Block]:
    """Blocks outside menus, forms, notices and the like.

    A form or a group with such a class that holds nearly the whole page is its frame.
    """
    sizes: Counter[tuple[str, ...]] = Counter()
    asides = []
    for around, text in blocks:
        own = [around[: i + 1] for i, name in enumerate(around) if _is_aside(name)]
        asides.append(own)
        sizes.update(dict.fromkeys(own, len(text)))
    most = _WRAPS_PAGE * sum(len(text) for _, text in blocks)

    def is_frame(place: tuple[str, ...]) -> bool:
        tag = place[-1].split(" ")[0]
        return sizes[place] > most and (tag == "form" or tag not in _NO_TEXT)

    return [block for block, own in zip(blocks, asides, strict=True) if all(map(is_frame, own))]


def without_constants(blocks: list[Block], places: Places) -> list[Block]:
    """Blocks other than texts that the host's pages repeat at their place.

    A repeated heading stays if it has text of the page under it.
    """
    kept: list[Block] = []
    for around, text in reversed(blocks):
        heads = around and around[-1].split(" ")[0] in _HEADINGS and kept and kept[-1][0][: len(around) - 1] == around[:-1]
        if (heads and under == kept[-1]) or not _is_constant(around, text, places):
            kept.append((around, text))
        under = (around, text)
    return kept[::-1]


def read_places(blocks: list[Block]) -> Places:
    """The places with text of one page."""
    places: Places = {}
    for around, text in blocks:
        place = places.setdefault("\n".join(around), [1, 0, set(), []])
        place[1] += len(text)
        place[2].add(xxh64_intdigest(text))
    page = xxh64_intdigest("\n".join(text for _, text in blocks))
    for place in places.values():
        place[2:] = list(place[2]), [page]
    return places


def join_places(left: Places, right: Places) -> Places:
    """The places of both. A text that one side lacks at a place is no constant there."""
    for name, (pages, size, constant, seen) in right.items():
        if name not in left:
            left[name] = [pages, size, constant, seen]
            continue
        own = left[name]
        own[0] += pages
        own[1] += size
        own[2] = list(set(own[2]).intersection(constant)) if own[2] and constant else []
        own[3] = sorted({*own[3], *seen})[:_AGREEING] if own[2] else []
    return left


def _is_constant(around: tuple[str, ...], text: str, places: Places) -> bool:
    _, _, constant, seen = places["\n".join(around)]
    return len(seen) >= _AGREEING and xxh64_intdigest(text) in constant


def _main_place(blocks: list[Block], wrapper: Group, places: Places) -> tuple[str, ...]:
    """Names that lead to the innermost group with nearly all text of such pages.

    Only places that this page has count, each with its mean size over the host's
    pages. The group must also hold most of the page's own text.
    """
    sizes = [(around, len(text)) for around, text in blocks]
    means = []
    for around in {around for around, _ in blocks}:
        pages, size, *_ = places["\n".join(around)]
        means.append((around, size / pages))
    place: tuple[str, ...] = ()
    groups = [wrapper]
    while True:
        depth = len(place)
        usual, own = Counter(), Counter()
        for found, counted in ((means, usual), (sizes, own)):
            for around, size in found:
                if around[:depth] == place:
                    counted[around[depth] if len(around) > depth else ""] += size
        name, most = usual.most_common(1)[0]
        groups = [part for group in groups for part in group[3] if part[0] == name]
        # A single paragraph is not all of the article: its title stands beside it.
        split = any(part[1] for part in groups) or not any(part[3] for part in groups)
        if not name or most <= 0.8 * usual.total() or own[name] <= 0.5 * own.total() or split:
            return place
        place = (*place, name)


def article_text(blocks: list[Block], wrapper: Group, places: Places) -> str:
    """The article of one page, one block a line, without asides.

    It is what the page has in article elements; else in main elements; else in the
    group that holds nearly all text outside menus and the like. Elements with less than
    half as much text as that group are teasers. Texts that all pages of the host repeat
    at their place are left out, unless the page has no others.
    """
    blocks = without_asides(blocks)
    blocks = without_constants(blocks, places) or blocks
    if not blocks:
        return ""

    def inside(wanted: str) -> list[str]:
        kept = []
        for around, text in blocks:
            tags = [name.split(" ")[0] for name in around]
            # A header belongs to the text inside an article, else to the site.
            if wanted in tags and (wanted == "article" or "header" not in tags[tags.index(wanted) :]):
                kept.append(text)
        return kept

    place = _main_place(blocks, wrapper, places)
    most = [
        text for around, text in blocks
        if around[: len(place)] == place and "header" not in (x.split(" ")[0] for x in around[len(place) :])
    ]
    for kept in (inside("article"), inside("main")):
        if kept and 2 * sum(map(len, kept)) >= sum(map(len, most)):
            return "\n".join(kept)
    return "\n".join(most)


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1)), F.lit(""))


def _meet(left: tuple[Group, Places], right: tuple[Group, Places]) -> tuple[Group, Places]:
    return align(left[0], right[0]), join_places(left[1], right[1])


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``wrapper`` (JSON: groups and places) inferred from all pages of each host.

    Every task aligns the pages it reads and passes on one wrapper a host; those of
    one host are then aligned with each other, so no group of pages ever meets.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Group, Places]] = {}

        def release() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pydict({"host": list(held), "wrapper": list(map(json.dumps, held.values()))})
            held.clear()
            return found.cast(pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

        for part in text_slices(batches):
            for host, html in zip(part.column("host").to_pylist(), part.column("text").to_pylist(), strict=True):
                group, blocks = read_page(html)
                page = group, read_places(blocks)
                held[host] = _meet(held[host], page) if host in held else page
            if len(held) > _HOSTS_HELD:
                yield release()
        yield release()

    def meet(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper, *others = map(json.loads, parts["wrapper"])
        for other in others:
            wrapper = _meet(wrapper, other)
        return pd.DataFrame({"host": parts["host"][:1], "wrapper": [json.dumps(wrapper)]})

    named = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("text")).filter("text is not null")
    return named.mapInArrow(read, "host string, wrapper string").groupBy("host").applyInPandas(
        meet, "host string, wrapper string"
    )


def extract_articles(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The id, url and ``text`` of every page: its article, one block a line.

    Character references are decoded, white space inside a block becomes one space,
    and menus, headers and footers of the site, sidebars, notices, adverts, forms,
    scripts and comments are left out, as are texts that at least ten different pages
    of a host, and all that have text at that place, repeat. Null or empty pages have an empty text. Pages
    whose url is null or has no host share a wrapper; repeated rows each appear.
    """
    wrappers = reliable_checkpoint(infer_wrappers(pages, url_col, html_col)).toDF("wrapper_host", "wrapper")
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    if size <= _WRAPPER_BYTES:
        wrappers = F.broadcast(wrappers)

    @F.pandas_udf("string")
    def article(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        wrappers = {text: json.loads(text) for text in wrapper.dropna().unique()}
        return pd.Series([
            article_text(read_page(page)[1], *wrappers[own]) if page and own in wrappers else ""
            for page, own in zip(html, wrapper, strict=True)
        ], dtype=object)

    named = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(url_col).alias("host")
    )
    joined = named.join(wrappers, F.col("host") == F.col("wrapper_host"), "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), article("html", "wrapper").alias("text")
    )
