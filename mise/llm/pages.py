"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text slots, each named by the elements around
it. Text that most articles of a host have in the same slot is a fixed string.
The streams of one host are aligned: what only some pages have becomes
optional, what follows itself becomes a repeated group, and slots whose text
differs stay open. The result, a regular expression without alternatives, is
the host's wrapper. Fixed strings before its first open slot or after its last
one are the site's, not the article's; those between, such as subheadings that
all recipes share, belong to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import saved

#: Where markup starts: a comment, a tag, or a declaration.
MARKUP = re.compile(r"<(?:!--|(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)|[!?/])")
#: The rest of a tag. Quotes hold a value only after an equals sign. Nothing is read twice, however broken the tag is.
ATTRIBUTES = re.compile(r"""(?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements without text of the page. Those of the second group count only if they have an end tag.
SILENT, CLOSED = {"script", "style"}, set("noscript template textarea svg iframe".split())
#: A title ends at the next of these elements at the latest.
TITLE_END = re.compile(r"</title\s*>|(?=</?(?:title|head|body|meta|link|script|style|div|p|h1|header|nav|main|article)\b)", re.I)

VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: An element that starts ends an open one of these, unless one of the third group stands between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}),
        "th": ({"td", "th"}, {"table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
#: Elements that never hold an article's own text. A form may, since some sites wrap the whole page in one.
OTHER_ELEMENTS = set("nav footer aside button select dialog menu".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Words in classes, ids and roles that name such parts of a page.
OTHER_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent cookie cookies footer
form login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related search share
sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Words that name readers' discussions, which may be longer than the article.
TALK_WORDS = set("comment comments disqus discussion replies reply responses".split())
#: Words that say where or in what form a part stands. A name counts only if it has no words but these and the above:
#: related-posts is a part of the page, related-work is about something.
PLACE_WORDS = set("""area article articles bar block body bottom box button buttons col column container content desktop entry
fixed global group header icons inner item items js left link links list main mobile outer page pages panel policy post posts
primary right row secondary section site slot sticky story thread title top unit user wrap wrapper""".split())
#: Elements nested deeper than this share their parent's slot, and its part of the page.
DEEPEST = 60
#: How surely an element is another part of the page than the article.
LIKELY, TALK, CERTAIN = 1, 2, 3
#: Page layouts or wrappers of a host that one task aligns, about.
SLICE_LAYOUTS = 200


class Block(NamedTuple):
    """A block of text; ``around`` and ``within`` are the other parts of the page that hold it, as (number, kind).

    ``around`` are those outside the outermost marked article, ``within`` those
    inside it. A block in no marked article has only the former.
    """

    slot: str
    text: str
    unlinked: int  # characters outside links
    article: bool
    around: tuple[tuple[int, int], ...]
    within: tuple[tuple[int, int], ...]


def _words(text: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", text).lower()))


def _element(name: str, attributes: str) -> tuple[str, int]:
    """An element's name in slots, with its classes, and the kind of other part it is, or 0."""
    given = {key.lower(): a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes)}
    names = " ".join(given.get(key, "") for key in ("class", "id", "role"))
    label = ".".join([name, *sorted(_words(names))])
    if name in ("html", "body", "article", "main"):
        return label, 0
    if name in OTHER_ELEMENTS or "hidden" in given or re.search(r"display\s*:\s*none", given.get("style", ""), re.I):
        return label, CERTAIN
    if name in HEADINGS:
        return label, 0  # ids of headings are made of their text
    parts = [words for words in map(_words, names.split()) if words <= OTHER_WORDS | TALK_WORDS | PLACE_WORDS]
    named = set().union(*parts)
    return label, TALK if named & TALK_WORDS else LIKELY if name == "form" or named & OTHER_WORDS else 0


def _tokens(html: str) -> Iterator[tuple[str, bool, str]]:
    """Tags as (name, whether it ends an element, attributes), and text as ("", False, text).

    Every character is looked at a few times at most, also on pages whose tags,
    quotes or elements never end.
    """
    at, quoted, endless = 0, True, set()
    while at < len(html):
        found = MARKUP.search(html, at)
        if not found:
            yield "", False, html[at:]
            return
        if found.start() > at:
            yield "", False, html[at : found.start()]
        at, name = found.end(), (found["name"] or "").lower()
        if found[0] == "<!--":
            at = html.find("-->", at) + 3
            if at < 3:
                return
            continue
        rest = ATTRIBUTES.match(html, at) if quoted and name else None
        end = rest.end() if rest else html.find(">", at) + 1
        if not end:
            return  # the page breaks off inside a tag
        quoted = quoted and (not name or rest is not None)
        attributes, at = html[at : end - 1], end
        if not found["end"]:
            if name in SILENT or name in CLOSED - endless:
                if name == "svg" and attributes.endswith("/"):
                    continue
                close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                if close or name in SILENT:
                    at = close.end() if close else len(html)
                    continue
                endless.add(name)
            elif name == "title":
                close = TITLE_END.search(html, at)
                at = close.end() if close else len(html)
                continue
        if name:
            yield name, bool(found["end"]), attributes


def text_blocks(html: str) -> Iterator[Block]:
    """The page's blocks of text in order."""
    stack: list[tuple[str, str, bool, tuple, tuple]] = [("", "", False, (), ())]  # name, then as in Block
    opened: Counter[str] = Counter()  # names in the stack
    parts: list[str] = []
    unlinked = count = 0

    def ended() -> Iterator[Block]:
        nonlocal unlinked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            _, slot, article, around, within = stack[-1]
            yield Block(slot, text, unlinked, article, around, within)
        unlinked = 0

    def closed(at: int) -> None:
        opened.subtract(entry[0] for entry in stack[at:])
        del stack[at:]

    for name, ends, rest in _tokens(html):
        if not name:
            parts.append(unescape(rest))
            if not opened["a"]:
                unlinked += len(parts[-1].strip())
            continue
        if name in BLOCKS:
            yield from ended()
        elif name in ("br", "td", "th", "img", "option"):
            parts.append(" ")
        if ends:
            if opened[name]:
                at = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name)
                if parts and any(entry[0] in BLOCKS for entry in stack[at:]):
                    yield from ended()
                closed(at)
            continue
        closes, until = ENDS.get(name, ({"p"}, BLOCKS - {"p"}) if name in BLOCKS else (set(), set()))
        for k in range(len(stack) - 1, 0, -1) if any(opened[other] for other in closes) else ():
            if stack[k][0] in closes:
                closed(k)
                break
            if stack[k][0] in until:
                break
        if name in VOID:
            continue
        label, other = _element(name, rest)
        _, slot, article, around, within = stack[-1]
        if name == "header" and not article:
            other = CERTAIN
        if name not in BLOCKS and not other:
            label = ""  # inline markup makes no slot of its own
        elif name not in BLOCKS:
            yield from ended()
        if other and len(around) + len(within) < DEEPEST:
            count += 1
            if article:
                within += ((count, other),)
            else:
                around += ((count, other),)
        opened[name] += 1
        stack.append((name, f"{slot}/{label}" if label and slot.count("/") < DEEPEST else slot, article or name in ("article", "main"), around, within))
    yield from ended()


def _own(blocks: list[Block], parts: Callable[[Block], tuple[tuple[int, int], ...]]) -> list[Block]:
    """The blocks that lie in no other part of the page.

    What holds most of the text outside links is no part but a frame around
    the page, whatever its name. A discussion counts as one only if it holds all.
    """
    held: Counter[tuple[int, int]] = Counter()
    total = 0
    for block in blocks:
        total += block.unlinked
        for part in parts(block):
            held[part] += block.unlinked
    frames = {part for part, size in held.items()
              if part[1] == LIKELY and 2 * size > total or part[1] == TALK and size == total > 0}
    return [block for block in blocks if frames.issuperset(parts(block))]


def own_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article.

    Where a page marks articles, only text in them counts; elsewhere all text
    that lies in no other part of the page. Marked articles inside other parts,
    such as readers' comments, count only if none stands outside and if they
    hold more than the page's text around them.
    """
    marked = [block for block in blocks if block.article]
    least = min((len(block.around) for block in marked), default=0)
    marked = _own([block for block in marked if len(block.around) == least], lambda block: block.within)
    if marked and not least:
        return marked
    rest = _own([block for block in blocks if not block.article], lambda block: block.around)
    return marked if sum(len(b.text) for b in marked) > sum(len(b.text) for b in rest) else rest


def fold_repeats(stream: list[str], repeated: set[tuple[str, ...]]) -> list[str]:
    """Drops what follows an equal group of slots; ``repeated`` gathers such groups."""
    width = 1
    while 2 * width <= len(stream):
        at, kept = 0, []
        while at < len(stream):
            group = stream[at : at + width]
            if len(kept) >= width and kept[-width:] == group:
                repeated.add(tuple(group))
                at += width
            else:
                kept.append(stream[at])
                at += 1
        width = 1 if len(kept) < len(stream) and width > 1 else width + 1
        stream = kept
    return stream


def align(wrapper: list[str], stream: list[str], optional: set[str]) -> list[str]:
    """One stream that holds both, in order; ``optional`` gathers what only one of them has."""
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, stream, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += wrapper[a:b]
        else:
            both = [*wrapper[a:b], *stream[c:d]]
            optional.update(both)
            merged += dict.fromkeys(both)
    return merged


class Wrapper(NamedTuple):
    """Aligned slots in order, those that some pages lack, and groups that follow themselves."""

    slots: list[str]
    optional: set[str]
    repeated: set[tuple[str, ...]]

    def expression(self) -> str:
        """The wrapper as a regular expression over slots with ? and +."""
        groups = sorted(self.repeated, key=lambda g: (-len(g), g))
        pieces, at = [], 0
        while at < len(self.slots):
            group = next((g for g in groups if tuple(self.slots[at : at + len(g)]) == g), (self.slots[at],))
            inner = " ".join(f"{slot}?" if slot in self.optional else slot for slot in group)
            pieces.append(f"({inner})+" if group in self.repeated else inner)
            at += len(group)
        return " ".join(pieces)

    def site_strings(self) -> list[str]:
        """The fixed strings around the article: all before the first open slot and after the last one.

        A heading beside an open slot introduces it, so it stays. A site without open slots has no such strings.
        """
        open_ = [k for k, slot in enumerate(self.slots) if FIXED not in slot]
        if not open_:
            return []
        beside = {self.slots[k].rpartition("/")[0] for k in open_}
        edges = {*self.slots[: open_[0]], *self.slots[open_[-1] :]} - {*self.slots[open_[0] : open_[-1] + 1]}
        return sorted(slot for slot in edges if not (
            slot.partition(FIXED)[0].rpartition("/")[2].partition(".")[0] in HEADINGS and slot.partition(FIXED)[0].rpartition("/")[0] in beside))


#: Stands between a slot's name and the digest of its fixed string.
FIXED = "="


def merge_wrappers(wrappers: list[Wrapper]) -> Wrapper:
    """The wrapper that fits all pages of the given ones; a page's own stream is a wrapper too."""
    repeated = set().union(*(w.repeated for w in wrappers))
    optional = set().union(*(w.optional for w in wrappers))
    merged = fold_repeats(wrappers[0].slots, repeated)
    for other in wrappers[1:]:
        merged = fold_repeats(align(merged, fold_repeats(other.slots, repeated), optional), repeated)
    return Wrapper(merged, optional, repeated)


_BLOCK = pa.struct([("slot", pa.string()), ("digest", pa.int64()), ("marked", pa.bool_()), ("text", pa.string())])
_PAGES = [("host", pa.string()), ("article", pa.int64()), ("blocks", pa.list_(_BLOCK))]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's own blocks of text."""
    for batch in batches:
        rows = []
        for html in batch["html"]:
            own = own_blocks(list(text_blocks(html.as_py() or "")))
            blocks = [{"slot": b.slot, "digest": _digest(b.text), "marked": b.article, "text": b.text} for b in own]
            rows.append((_digest("\n".join(b.text for b in own)), blocks))
        articles, blocks = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["host"], pa.array(articles, pa.int64()), pa.array(blocks, pa.list_(_BLOCK))],
            ["page_id", "url", *(name for name, _ in _PAGES)])


def read_pages(pages: DataFrame) -> DataFrame:
    """Of every page page_id, url, host, a digest of its article, and the article's blocks, the site's own strings among them."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html").mapInArrow(
        _read, f"page_id {id_type}, url string, host string, article long, "
               "blocks array<struct<slot: string, digest: long, marked: boolean, text: string>>")


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    # The most frequent layout leads, so that the order of rows changes nothing.
    ordered = sorted(zip((-rows["n"]).tolist(), map(list, rows["slots"]), map(set, rows["optional"]),
                         ({tuple(group) for group in groups} for groups in rows["repeated"])), key=lambda row: row[:2])
    slots, optional, repeated = merge_wrappers([Wrapper(*row[1:]) for row in ordered])
    return pd.DataFrame([[rows["host"].iloc[0], int(rows["part"].iloc[0]), int(rows["n"].sum()), slots, sorted(optional), sorted(map(list, repeated))]],
                        columns=["host", "part", "n", "slots", "optional", "repeated"])


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, stream in zip(batch["host"].to_pylist(), batch["stream"].to_pylist()):
            repeated: set[tuple[str, ...]] = set()
            rows.append({"host": host, "slots": fold_repeats(stream, repeated), "repeated": sorted(map(list, repeated))})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("host", pa.string()), ("slots", pa.list_(pa.string())), ("repeated", pa.list_(pa.list_(pa.string())))]))


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = [Wrapper(slots, set(optional), {tuple(group) for group in repeated}) for slots, optional, repeated in
                    zip(*(batch[c].to_pylist() for c in ("slots", "optional", "repeated")))]
        yield pa.RecordBatch.from_pydict({
            "host": batch["host"], "wrapper": pa.array([w.expression() for w in wrappers], pa.string()),
            "site_strings": pa.array([w.site_strings() for w in wrappers], pa.list_(pa.string()))})


def site_wrappers(seen: DataFrame) -> DataFrame:
    """Per host its wrapper (an expression over slots) and site_strings, the fixed strings around its articles.

    ``seen`` is the result of :func:`read_pages`. A string is fixed if more than
    half of a host's different articles have it in the same slot, two at least.
    Copies of an article count once. A host's layouts are aligned slice by
    slice, and the slices' wrappers again, until one is left.
    """
    articles = seen.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    fixed = seen.select("host", "article", F.explode("blocks").alias("b")).select("host", "article", "b.slot", "b.digest").distinct()
    fixed = fixed.groupBy("host", "slot", "digest").agg(F.count("*").alias("holding")).where("holding > 1").join(
        articles, "host").where("2 * holding > articles")
    key = F.concat("slot", F.lit(FIXED), F.col("digest").cast("string"))
    # Twice a page's blocks at most for each host. Once written, its size is known, so that no host's pages need to meet in a task.
    fixed = saved(fixed.groupBy(F.col("host").alias("h")).agg(F.collect_set(key).alias("fixed")), "fixed-strings")
    named = F.transform("blocks", lambda b: F.concat(b["slot"], F.lit(FIXED), b["digest"].cast("string")))
    stream = F.transform(F.arrays_zip(named.alias("key"), F.col("blocks.slot").alias("slot")),
                         lambda b: F.when(F.array_contains("fixed", b["key"]), b["key"]).otherwise(b["slot"]))
    layouts = seen.select("host", F.transform("blocks", lambda b: b.dropFields("text", "marked")).alias("blocks")).join(fixed, F.col("host") == F.col("h"), "left").withColumn(
        "fixed", F.coalesce("fixed", F.array().cast("array<string>"))).select("host", stream.alias("stream")).mapInArrow(
        _streams, "host string, slots array<string>, repeated array<array<string>>")
    layouts = saved(layouts.groupBy("host", "slots", "repeated").agg(F.count("*").alias("n")), "layouts")
    slices = layouts.groupBy(F.col("host").alias("h")).agg(F.ceil(F.count("*") / SLICE_LAYOUTS).alias("slices"))
    parts = slices.agg(F.max("slices")).first()[0] or 0
    found = layouts.join(slices, F.col("host") == F.col("h")).select(
        "host", F.pmod(F.xxhash64("slots"), "slices").alias("part"), "n", "slots", F.array().cast("array<string>").alias("optional"), "repeated")
    while parts:
        found = saved(found.groupBy("host", "part").applyInPandas(_merge, found.schema), "wrappers")
        found = found.withColumn("part", F.floor(F.col("part") / SLICE_LAYOUTS))
        parts = 0 if parts == 1 else -(-parts // SLICE_LAYOUTS)
    return found.select("host", "slots", "optional", "repeated").mapInArrow(_finished, "host string, wrapper string, site_strings array<string>")


def article_text(html: str) -> str:
    """A single page's own blocks of text, one per line, where nothing is known about its site."""
    return "\n".join(block.text for block in own_blocks(list(text_blocks(html))))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends. Text in a marked article stays
    even where all pages of the host have it. A page without article text, and a
    NULL page, give an empty text. Pages whose URL names no host share one
    wrapper. Repeated rows each give a row. Other columns play no part.
    """
    seen = saved(read_pages(pages), "page-blocks")
    site = site_wrappers(seen).where(F.size("site_strings") > 0).select(F.col("host").alias("h"), "site_strings")
    own = F.filter("blocks", lambda b: b["marked"] | F.col("site_strings").isNull() | ~F.array_contains(
        "site_strings", F.concat(b["slot"], F.lit(FIXED), b["digest"].cast("string"))))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return seen.join(site, F.col("host") == F.col("h"), "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
