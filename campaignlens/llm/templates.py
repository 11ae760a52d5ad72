"""Main text of web pages, with each site's template deduced from its pages.

A page is a row of tokens: tags, and runs of text between them, each with its
path of open elements. Tokens that occur equally often on exactly the same
pages of a host form an equivalence class. A class that is large, frequent
and nests with the others is part of the host's template. Frequency counts
among all pages of the host and among those of one layout, so each of many
layouts has its own template besides what all pages share. What lies between
template tokens are slots. The text of a page is what its slots hold, without
those whose elements say that they are something else (menus, footers,
adverts, comments and so on). An element that holds the page's article, or
nearly all its text, is a wrapper whatever it says. Within articles, and where
an id only repeats a heading, a name counts if the host repeats the element.
Where a page marks an article that holds most
of this text, only the slots in it count. Pages with the same content are no
evidence of a template, so an article that a host shows at several addresses
stays whole.

A null or empty page has an empty text. Pages without a host share no template.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.plans.storage import new_output_dir, stored_steps

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[/!?][^>]*>|([^<]+|<)", re.S
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
# The start of an element that lays out a page, with its first name.
BOX = r"(?i)<(?:body|div|section|table|nav|header|aside|form|center|frameset)\b(?:[^>]*?\bclass\s*=\s*[\"']?[\w-]+)?"
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# HTML elements without content, with content that is no text, and those that stay within a line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style template noscript textarea svg iframe object canvas audio video math select title".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split()
)
# Elements and words in class, id or role that mark what is no part of an article.
ASIDE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar widget footer contentinfo complementary cookie cookies consent gdpr notice alert "
    "newsletter subscribe subscription signup login comment comments disqus reply replies respond related recommended "
    "share sharing social pagination pager popup modal overlay search form".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEADER_WORDS = frozenset("header masthead topbar".split())
NOT_ABOUT_ITSELF = frozenset("has with no without is".split())
CLASS_TOKENS, CLASS_PAGES = 3, 3
PARAGRAPH = 200  # characters of a run that is long enough to tell one content from another
# Keys of elements by their names lie above all other keys.
NAMED = 1 << 62
MASK = NAMED - 1


class Aside(NamedTuple):
    """An element that says that it is no part of the text."""

    above: int  # the aside around it, 0 for none
    key: int
    doubtful: bool  # counts only if the host's pages repeat it
    id: str
    wraps: bool  # may be a wrapper of a page without an article


class Token(NamedTuple):
    key: int
    run: str | None = None  # None for a tag
    article: int = 0  # number of the article it lies in, from 1
    aside: int = 0
    prose: bool = True  # not only links outside an article


class Page(NamedTuple):
    tokens: list[Token]
    asides: list[Aside]  # from 1
    articles: list[int]  # the aside around each article, from 1


def _names(attributes: str) -> tuple[set[str], set[str], str, bool]:
    """Words of an element's class and role, those of its id, the id's letters, and whether it is hidden."""
    words, id_words, own_id, hidden = set(), set(), "", False
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name in ("class", "id", "role"):
            for part in value.split():
                found = [w.lower() for w in WORD.findall(part)]
                if found and found[0] not in NOT_ABOUT_ITSELF:
                    (id_words if name == "id" else words).update(found)
            if name == "id":
                own_id = _letters(value)
        elif name == "style":
            hidden |= "display:none" in value.replace(" ", "").lower()
        else:
            hidden |= value.lower() != "false"
    return words, id_words, own_id, hidden


def _letters(text: str) -> str:
    return "".join(filter(str.isalpha, text.lower()))


def parse_page(page: str | None) -> Page:
    """The page's tokens in order, and its asides and articles."""
    out: list[Token] = []
    asides, articles = [Aside(0, 0, False, "", False)], [0]
    stack = [("", 0, 0, 0)]  # tag, path, article, aside
    text: list[str] = []
    linked = plain = False
    page, at = page or "", 0

    def flush() -> None:
        nonlocal linked, plain
        run = " ".join("".join(text).split())
        if run:
            tag, path, article, aside = stack[-1]
            key = xxhash.xxh3_64_intdigest(f"{path} {run}".encode("utf-8", "replace")) & MASK
            out.append(Token(key, run, article, aside, bool(article or plain or not linked)))
            if aside and tag in HEADINGS:
                heading = _letters(run)
                while aside:
                    if heading and asides[aside].id == heading:
                        asides[aside] = asides[aside]._replace(doubtful=True)
                    aside = asides[aside].above
        text.clear()
        linked = plain = False

    while found := TOKEN.match(page, at):
        at = found.end()
        closing, tag, attributes, run = found.groups()
        if run is not None:
            text.append(entities.unescape(run))
            if run.strip():
                inside = any(s[0] == "a" for s in stack[-4:])
                linked, plain = linked or inside, plain or not inside
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("p", "li") and any(s[0] == tag for s in stack[-6:]):
            # An open paragraph or item ends where the next one begins, unless a list or box lies between.
            depth = max(i for i, s in enumerate(stack) if s[0] == tag)
            if all(s[0] in INLINE or s[0] == "p" for s in stack[depth + 1 :]):
                del stack[depth:]
        _, path, article, aside = stack[-1]
        words, id_words, own_id, hidden = _names(attributes) if attributes else (frozenset(), frozenset(), "", False)
        path = xxhash.xxh3_64_intdigest(f"{path}/{tag}") & MASK
        if tag not in ("html", "body"):
            if tag in HEADINGS:
                id_words = frozenset()  # made from the heading
            named, by_id = words & ASIDE_WORDS, id_words & ASIDE_WORDS
            if not article and not named and not by_id and (tag in ("article", "main") or "main" in words | id_words):
                articles.append(aside)
                article = len(articles) - 1
            if not article:
                named, by_id = named | words & HEADER_WORDS, by_id | id_words & HEADER_WORDS
            sure = hidden or tag in ASIDE_TAGS or tag == "header" and not article
            if sure or named or by_id:
                key = NAMED | xxhash.xxh3_64_intdigest(f"{path} {sorted(named | by_id)}") & MASK
                wraps = not hidden and (tag == "form" or not sure)
                asides.append(Aside(aside, key, not sure and bool(article), "" if sure or named else own_id, wraps))
                aside = len(asides) - 1
                if not sure:
                    out.append(Token(key, None, article, aside))
        out.append(Token(path, None, article, aside))
        if tag not in VOID and not attributes.endswith("/"):
            stack.append((tag, path, article, aside))
    flush()
    return Page(out, asides, articles)


def main_runs(page: Page, template: Collection[int] = ()) -> list[Token]:
    """The runs of text outside asides. Template runs are among them, but are no reason to take an aside for a wrapper."""
    runs = [t for t in page.tokens if t.run is not None and t.prose]
    wrappers: set[int] = set()
    while True:
        outermost = [0]  # for every aside, the outermost one that drops it
        for i, aside in enumerate(page.asides[1:], 1):
            drops = i not in wrappers and (not aside.doubtful or aside.key in template)
            outermost.append(outermost[aside.above] or i * drops)
        kept = [t for t in runs if not outermost[t.aside]]
        left, held = sum(len(t.run) for t in kept), Counter()
        for t in runs:
            if (top := outermost[t.aside]) and t.key not in template:
                held[top, 0] += len(t.run)
                if t.article and outermost[page.articles[t.article]] == top:
                    held[top, t.article] += len(t.run)
        # An article in an aside must outweigh what is left of the page, other text by far.
        found = {top for (top, article), n in held.items() if (n > left if article else page.asides[top].wraps and n > 10 * left)}
        if not found:
            return kept
        wrappers.add(max(found, key=lambda top: held[top, 0]))


def _content(page: Page) -> int:
    """Two bits of 62 that stand for a page's content: its two longest paragraphs, or all its text where it has none.

    Copies share a bit even if some of their paragraphs were edited.
    """
    runs = [t.run for t in main_runs(page)]
    longest = sorted({run for run in runs if len(run) >= PARAGRAPH}, key=lambda run: (-len(run), run))[:2]
    one, other = (longest * 2)[:2] or ["\n".join(runs)] * 2
    hashes = (xxhash.xxh3_64_intdigest(run.encode("utf-8", "replace"), seed=i) for i, run in enumerate((one, other)))
    return sum(1 << (31 * i + h % 31) for i, h in enumerate(hashes))


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and token, a hash of the page and the token's count there, the place of its first occurrence and the page's content."""
    for pages in batches:
        rows = []
        for host, layout, url, page in pages[["host", "layout", "url", "html"]].itertuples(index=False):
            parsed = parse_page(page)
            tokens = parsed.tokens
            own = xxhash.xxh3_64_intdigest(f"{url} {page}".encode("utf-8", "replace"))
            first: dict[int, int] = {}
            for place, (key, *_) in enumerate(tokens):
                first.setdefault(key, place)
            counts, content = Counter(key for key, *_ in tokens), _content(parsed)
            # An element known by its names is a class of its own, however often a page has it.
            rows += [(host, layout, k, xxhash.xxh3_64_intdigest(b"%d %d" % (own, k if k >= NAMED else n)) & MASK, first[k] / len(tokens), content) for k, n in counts.items()]
        yield pd.DataFrame(rows, columns=["host", "layout", "token", "vector", "place", "content"])


def layout(page: Column) -> Column:
    """A number for the boxes that a page opens before its first heading, paragraph or article, with their names."""
    outer = F.regexp_extract(page, r"(?is)<body\b.*?(?=<(?:h[1-6]|p|article|main)\b|\z)", 0)
    boxes = F.regexp_extract_all(outer, F.lit(BOX), F.lit(0))
    return F.xxhash64(F.array_distinct(F.transform(boxes, lambda x: F.regexp_replace(F.lower(x), "[0-9]+", "")))).bitwiseOR(F.lit(1))


def host_templates(pages: DataFrame) -> DataFrame:
    """host, layout and template: its classes as structs of rank, begin, end and members, from pages with host, layout, url and html.

    Vectors are compared by an exclusive-or of hashes, so a host's pages are
    counted where they lie and never gathered. Tokens on a quarter of the pages
    are at most four times as many as an average page has, however many pages
    there are. Layout 0 stands for all pages of a host. The classes are stored,
    as both they and those of single layouts are made in one pass. So is the
    result: knowing its size, Spark broadcasts it to the pages or splits the pages of a large host.
    """
    seen = pages.where("host <> ''").mapInPandas(
        _occurrences, "host string, layout long, token long, vector long, place double, content long"
    )
    both = F.explode(F.array(F.lit(0).cast("long"), "layout")).alias("layout")
    tokens = seen.select("host", both, "token", "vector", "place", "content").groupBy("host", "layout", "token").agg(
        F.count("*").alias("pages"), F.bit_xor("vector").alias("vector"), F.avg("place").alias("place"), F.bit_or("content").alias("contents")
    )
    half = F.lit((1 << 31) - 1)
    contents = F.greatest(F.bit_count(F.col("contents").bitwiseAND(half)), F.bit_count(F.shiftright("contents", 31)))
    sizes = pages.where("host <> ''").groupBy("host", "layout").agg(F.count("*").alias("all_pages"))
    whole = sizes.groupBy("host").agg(F.lit(0).cast("long").alias("layout"), F.sum("all_pages").alias("all_pages"))
    repeated = tokens.where((F.col("pages") >= CLASS_PAGES) & (contents >= CLASS_PAGES))
    frequent = repeated.join(sizes.unionByName(whole), ["host", "layout"]).where("4 * pages >= all_pages")
    classes = frequent.groupBy("host", "layout", "pages", "vector").agg(
        F.collect_list(F.struct("place", "token")).alias("members"), F.min("place").alias("begin"), F.max("place").alias("end")
    )
    large = classes.where((F.size("members") >= CLASS_TOKENS) | (F.col("members")[0]["token"] >= NAMED))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("pages")).alias("rank"), "begin", "end", "members")))
    keep = stored_steps(new_output_dir(pages.sparkSession, "page-templates"))
    stored = keep(large.groupBy("host", "layout").agg(ranked.alias("template")))
    own = stored.where("layout <> 0").withColumnRenamed("template", "own")
    shared = stored.where("layout = 0").select("host", F.col("template").alias("shared"))
    return keep(sizes.join(shared, "host", "left").join(own, ["host", "layout"], "left").select("host", "layout", "shared", "own"))


def nested_classes(template: list) -> list[list[int]]:
    """The classes that nest, most frequent first: each lies in one gap of every class kept before it."""
    kept: list[list[tuple[float, int]]] = []
    for group in template:
        members = sorted((m["place"], m["token"]) for m in group["members"])
        low, high = members[0][0], members[-1][0]
        if all(len({sum(p <= x for p, _ in other) for x in (low, high)}) == 1 or low <= other[0][0] and other[-1][0] <= high for other in kept):
            kept.append(members)
    return [[token for _, token in members] for members in kept]


def main_text(page: str | None, classes: list[list[int]]) -> str:
    """The blocks of a page's slots that are main text, one per line."""
    parsed = parse_page(page)
    first: dict[int, int] = {}
    for place, (key, *_) in enumerate(parsed.tokens):
        first.setdefault(key, place)
    template: set[int] = set()
    for members in classes:
        places = [first.get(t, -1) for t in members]
        if places[0] >= 0 and places == sorted(places):
            template.update(members)
    runs = main_runs(parsed, template)
    # A page that is all template is a copy of its neighbours: then the elements alone decide.
    slots = [t for t in runs if t.key not in template] or runs
    marked = [t.run for t in slots if t.article]
    every = [t.run for t in slots]
    # An article with less text than the rest of the page is a teaser.
    return "\n".join(marked if 2 * sum(map(len, marked)) >= sum(map(len, every)) > 0 else every)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[tuple[str, int], list[list[int]]] = {}
    for pages in batches:
        texts = []
        for host, layout, page, *templates in pages[["host", "layout", "html", "shared", "own"]].itertuples(index=False):
            if (host, layout) not in known:
                if len(known) >= 1000:
                    known.clear()
                known[host, layout] = [group for template in templates if template is not None for group in nested_classes(template)]
            texts.append(main_text(page, known[host, layout]))
        yield pd.DataFrame({"page_id": pages["page_id"].astype("Int64"), "url": pages["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"), layout(F.coalesce("html", F.lit(""))).alias("layout"))
    return rows.join(host_templates(rows), ["host", "layout"], "left").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
