"""Main text of web pages, by wrappers learned from pages of the same host.

The elements that most pages of a host share make up its template. Every page is aligned with it
by simple tree matching, which pairs as many elements of two trees as possible without changing
their order. Texts that keep coming back in the same place belong to the template. What varies is content, unless its element says that it is
something else, such as a menu, an advert or a form.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mercurio.session import ship_package
from mercurio.storage import written

# Elements that hold no article text.
NOT_TEXT = frozenset("head script style noscript template svg math iframe object canvas audio video select datalist textarea button form nav aside footer dialog menu".split())
# Names that sites give to the parts around an article.
PART_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget widgets""".split())
PART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
ARTICLE = frozenset(("article", "main"))
# Elements that stand within a line of text; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q rp rt ruby s samp small span strike strong sub
    sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open element of these kinds, up to the boundary.
CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
          "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
MAX_DEPTH = 200  # elements nested deeper become siblings, as in browsers
MAX_LABELS = 256  # kinds of children told apart in one element
COMMON = 0.8  # share of a host's pages that hold what belongs to its template
LEAST_PAGES = 8  # different pages below which nothing can be told about a template


class Node:
    """An element that starts a block, with its texts and child elements in page order."""

    __slots__ = ("tag", "label", "skipped", "parts")

    def __init__(self, tag: str, label: str, skipped: bool):
        self.tag, self.label, self.skipped, self.parts = tag, label, skipped, []

    def kinds(self) -> list[tuple[int, "Node"]]:
        """The child elements that may hold text, each with the number of its kind."""
        found = {}
        return [(found.setdefault(p.label if len(found) < MAX_LABELS or p.label in found else None, len(found)), p)
                for p in self.parts if isinstance(p, Node) and not p.skipped]


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open = [self.root]
        self.hidden = []  # inline elements whose text is left out

    def close_open(self, tags, until=()) -> None:
        """End the innermost open element of these tags, with all inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                self.hidden.clear()
                return
            if self.open[at].tag in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        in_article = any(n.tag in ARTICLE for n in self.open)
        skipped = tag in NOT_TEXT or not in_article and tag == "header" or names_a_part(tag, attrs, in_article)
        if tag in INLINE:
            if skipped or self.hidden:
                self.hidden.append(tag)
            return
        if tag in CLOSES:
            self.close_open(CLOSES[tag][0].split(), CLOSES[tag][1])
        else:
            self.close_open(("p",), ("table", "button", "object"))
        own = dict(attrs)
        node = Node(tag, label_of(tag, own.get("class") or own.get("id") or ""), skipped or self.open[-1].skipped)
        if len(self.open) > MAX_DEPTH:
            self.open.pop()
        self.open[-1].parts.append(node)
        self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
        else:
            self.close_open((tag,))

    def handle_data(self, data):
        if not self.hidden and not self.open[-1].skipped:
            parts = self.open[-1].parts
            if parts and isinstance(parts[-1], str):
                parts[-1] += data
            else:
                parts.append(data)


@lru_cache(maxsize=4096)
def label_of(tag: str, name: str) -> str:
    """What tells an element from its siblings: its tag and name, whatever the numbers in it."""
    return f"{tag}.{' '.join(re.sub('[0-9]+', '0', name).split())}"


@lru_cache(maxsize=4096)
def name_words(name: str) -> frozenset:
    return frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))


def names_a_part(tag: str, attrs, in_article: bool) -> bool:
    """Whether the element's names or role say that it isn't part of an article."""
    if not attrs or tag in ARTICLE or tag in ("html", "body"):
        return False
    own = dict(attrs)
    words = name_words(f"{own.get('class') or ''} {own.get('id') or ''}")
    return not PART_NAMES.isdisjoint(words) or own.get("role") in PART_ROLES or "hidden" in own or not in_article and "header" in words


def read_page(html: str | None) -> Node:
    """The page as a tree of block elements; broken markup is read as far as it makes sense."""
    reader = _Reader()
    reader.feed(html or "")
    if reader.rawdata.startswith("<!"):  # a comment that never ends
        reader.rawdata = ""
    reader.close()
    return reader.root


def outline(node: Node) -> tuple:
    """``(label, outlines of the children)``; children with the same label count as one repeated child."""
    folded = []
    for kind, child in node.kinds():
        own = outline(child)
        if kind < len(folded):
            folded[kind] = (folded[kind][0], union(folded[kind][1], own[1]))
        else:
            folded.append(own)
    return node.label, tuple(folded)


@lru_cache(maxsize=4096)
def match(a: tuple, b: tuple) -> tuple[int, list]:
    """Simple tree matching of two lists of outlines: the most pairs in order, and which children pair up."""
    if a == b:
        return size(a), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, (label, inner) in enumerate(a):
        for j, (other, inside) in enumerate(b):
            paired = best[i][j] + 1 + match(inner, inside)[0] if label == other else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], paired)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def size(outlines: tuple) -> int:
    return sum(1 + size(inner) for _, inner in outlines)


def union(a: tuple, b: tuple) -> tuple:
    """All children of both, paired ones once, in an order that fits both."""
    if a == b:
        return a
    out, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a), len(b))]:
        out += a[i:x] + b[j:y]
        if x < len(a):
            out.append((a[x][0], union(a[x][1], b[y][1])))
        i, j = x + 1, y + 1
    return tuple(out)


def blocks(node: Node, own: tuple, template: tuple, path: tuple | None = ()):
    """``(slot, text)`` of every block in page order; the slot is its element's place in the template.

    ``own`` and ``template`` are the outlines of the children; elements the template lacks have no slot.
    """
    slots = dict(match(own, template)[1]) if path is not None and own else {}
    kinds = {id(child): kind for kind, child in node.kinds()}
    for part in node.parts:
        if isinstance(part, str):
            text = " ".join(part.split())
            if text:
                yield path, text
        elif id(part) in kinds:
            kind = kinds[id(part)]
            slot = slots.get(kind)
            yield from blocks(part, own[kind][1], () if slot is None else template[slot][1], None if slot is None else (*path, slot))


def texts(node: Node):
    """All texts of a page in order."""
    for part in node.parts:
        if isinstance(part, str):
            yield from part.split()
        elif not part.skipped:
            yield from texts(part)


def places(outlines: tuple, above: str = ""):
    """``(path, position)`` of every element of an outline; a path is made of labels, which siblings don't share."""
    for at, (label, inner) in enumerate(outlines):
        path = f"{above}{label}\n"
        yield path, at
        yield from places(inner, path)


def frame(found: list[tuple[str, float]]) -> tuple:
    """The outline of elements given by path and mean position."""
    inside = {}
    for path, position in sorted(found, key=lambda f: (f[1], f[0])):
        above, label = f"\n{path}"[:-1].rsplit("\n", 1)
        inside.setdefault(f"{above}\n"[1:], []).append((label, path))

    def build(above):
        return tuple((label, build(path)) for label, path in inside.get(above, ()))

    return build("")


def block_marks(html: str, template: tuple) -> set[int]:
    """Marks of a page's texts, each with its place in the template."""
    tree = read_page(html)
    return {mark(slot, text) for slot, text in blocks(tree, outline(tree)[1], template) if slot is not None}


def mark(slot: tuple, text: str) -> int:
    return int.from_bytes(blake2b(f"{slot}{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def learn_template(pages: list[str], common: float = COMMON, least_pages: int = LEAST_PAGES) -> tuple[tuple, dict]:
    """The outline that at least a share ``common`` of some pages have, and the marks of texts that as many have in the same place.

    Fewer than ``least_pages`` different pages can't tell what is common, and give no such texts.
    """
    pages = list(dict.fromkeys(pages))
    if len(pages) < least_pages:
        return (), {}
    count, position = Counter(), Counter()
    for page in pages:
        for path, at in places(outline(read_page(page))[1]):
            count[path] += 1
            position[path] += at
    template = frame([(path, round(position[path] / n, 6)) for path, n in count.items() if n >= common * len(pages)])
    seen = Counter(m for page in pages for m in block_marks(page, template))
    return template, {m: n for m, n in seen.items() if n >= common * len(pages)}


def main_text(html: str | None, template: tuple = (), fixed: dict | set | None = None) -> str:
    """The texts of a page that its host's template doesn't hold, joined by spaces."""
    tree = read_page(html)
    if not fixed:
        return " ".join(texts(tree))
    return " ".join(text for slot, text in blocks(tree, outline(tree)[1], template) if slot is None or mark(slot, text) not in fixed)


@lru_cache(maxsize=64)
def load_frame(elements: str) -> tuple:
    return frame([(e["path"], e["position"]) for e in json.loads(elements)])


@lru_cache(maxsize=64)
def load_marks(fixed: tuple) -> set:
    return set(fixed)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, elements, fixed)`` of the hosts with texts that keep coming back, learned as by
    :func:`learn_template` from all their pages; ``pages`` has ``host, html``.

    Tasks add up what their pages hold before anything is shuffled, so a host may have any number of pages.
    """
    pages = pages.where("html is not null").withColumn("page", F.xxhash64("html"))
    copies = written(pages.groupBy("host", "page").agg(F.count("*").alias("copies")), "page-copies")
    hosts = written(copies.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES), "page-hosts")
    # Copies count as one page together. Written apart, as they are few: pages needn't be shuffled to find them.
    repeated = written(copies.where("copies > 1"), "repeated-pages")
    kept = pages.join(hosts.select("host"), "host").join(repeated, ["host", "page"], "left").select(
        "host", "html", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))

    def elements(batches):
        for batch in batches:
            count, position = Counter(), Counter()
            for host, html, weight in zip(*(c.to_pylist() for c in batch.columns)):
                for path, at in places(outline(read_page(html))[1]):
                    count[host, path] += weight
                    position[host, path] += at * weight
            yield pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in count], pa.string()), "path": pa.array([p for _, p in count], pa.string()),
                                              "n": pa.array(count.values(), pa.float64()), "position": pa.array([position[k] for k in count], pa.float64())})

    def texts_in_place(batches):
        for batch in batches:
            count = Counter()
            for host, html, weight, found in zip(*(c.to_pylist() for c in batch.columns)):
                for m in block_marks(html, load_frame(found)):
                    count[host, m] += weight
            yield pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in count], pa.string()), "mark": pa.array([m for _, m in count], pa.int64()),
                                              "n": pa.array(count.values(), pa.float64())})

    common = F.round("n") >= COMMON * F.col("pages")
    shared = kept.mapInArrow(elements, "host string, path string, n double, position double").groupBy("host", "path").agg(
        F.sum("n").alias("n"), F.sum("position").alias("position")).join(hosts, "host").where(common)
    frames = written(shared.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("path", F.round(F.col("position") / F.col("n"), 6).alias("position"))))).alias("elements")), "page-frames")
    fixed = kept.join(frames, "host").select("host", "html", "weight", "elements").mapInArrow(texts_in_place, "host string, mark long, n double").groupBy(
        "host", "mark").agg(F.sum("n").alias("n")).join(hosts, "host").where(common)
    return fixed.groupBy("host").agg(F.sort_array(F.collect_list("mark")).alias("fixed")).join(frames, "host")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id and url, ``text`` and ``n_chars``, the text's characters.

    The text is that of the article, without the site's template, menus, adverts, forms and
    comments. Character references are decoded, white space within a block becomes one space, and
    blocks are joined by spaces; nothing else is left out. NULL and empty pages have an empty text.
    Pages without a host are treated as one site. Repeated rows and NULL ids stay.
    """
    ship_package(pages.sparkSession)
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          F.coalesce(F.lower(F.regexp_extract(url_col, "://([^/?#]*)", 1)), F.lit("")).alias("host"))
    templates = written(host_templates(source.select("host", "html")), "page-templates")

    def run(batches):
        for batch in batches:
            found = [main_text(html, load_frame(elements), load_marks(tuple(fixed))) if fixed else main_text(html)
                     for html, elements, fixed in zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["id", "url", "text"])

    kind = source.schema["id"].dataType.simpleString()
    read = source.join(templates, "host", "left").select("id", "url", "html", "elements", "fixed").mapInArrow(run, f"id {kind}, url string, text string")
    return read.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
