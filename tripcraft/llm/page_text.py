"""Extract the main text of web pages by the layout that the pages of a host share.

Each page votes for the path of the smallest container that holds its main text
as a whole, as tags and classes with digits made alike. Spark counts the
votes of every host. The pages are then read again, and each gives the text at
its host's winning path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import as_bytes, read_table
from tripcraft.llm.url_rules import ADDRESS, LOWER, UPPER

#: The share of a page's unlinked text that its main container holds at least, menus and the like left aside.
NEARLY_ALL = 0.9
#: Hosts and their paths are sent to all executors up to this size; beyond, pages are joined with them by shuffling.
SENT_BYTES = 32 << 20
CONTAINERS = set("article body div main section td".split())
#: Elements that never hold main text.
LEFT_OUT = set(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Class and id words of menus, notices, adverts, sidebars and reader comments.
LEFT_OUT_NAMES = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    header menu modal nav navbar navigation newsletter notice notices popup promo related replies respond share sharing sidebar social
    sponsor sponsored subscribe""".split()
)
#: The share of a page's unlinked text up to which a name leaves out all that bears it: if it begins with a listed
#: word, as comments-list does, and if the word only follows, as in has-sidebar, or the page's first article is inside.
NAMED_SHARE, VAGUE_SHARE = 0.9, 0.25
INLINE = set(
    "a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class PageBlocks(HTMLParser):
    """The blocks of text of a page outside the elements left out, each with the containers around it.

    A class or id with a listed word leaves out its elements only if they hold
    no main element and not much of the page's text, as some wrappers of the main
    text are named after the sidebar beside it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # tag; whether left out, a container; how many listed names
        self.paths = [""]  # of each container; 0 is the page
        self.tags = [""]
        self.inside = [0]
        self.shares: dict[str, float] = {}  # of each name with a listed word, in page order
        self.named: list[str] = []  # such names around the current place
        self.articles = 0
        self.skipped = 0
        self.link = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[tuple[int, ...], str, int]] = []  # containers, text, characters in links
        self.names: list[frozenset[str]] = []  # with a listed word, around each block
        self.feed(html)
        self.close()
        self.end_block()
        self.leave_out_named()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((tuple(self.inside), text, min(self.linked, len(text))))
            self.names.append(frozenset(self.named))
        self.pieces, self.linked = [], 0

    def leave_out_named(self) -> None:
        """Remove the blocks inside elements that their names leave out; outer names are judged first."""
        sizes: Counter[frozenset[str]] = Counter()
        for names, (_, text, linked) in zip(self.names, self.blocks, strict=True):
            sizes[names] += len(text) - linked
        sure = {name for name, share in self.shares.items() if share == NAMED_SHARE}
        for name, share in self.shares.items():
            sure.discard(name)
            bearing = [names for names in sizes if name in names]
            held = sum(sizes[names] for names in bearing)
            # Other menus and comments don't count as the text that is left without these elements.
            rest = sum(size for names, size in sizes.items() if name not in names and sure.isdisjoint(names))
            if share and held <= share * (held + rest):
                for names in bearing:
                    del sizes[names]
        self.blocks = [block for names, block in zip(self.names, self.blocks, strict=True) if names in sizes]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.link += tag == "a"
            return
        self.end_block()
        if tag in VOID:
            return
        if tag == "body":  # whatever the head left open ends here
            self.open, self.inside, self.named, self.skipped = [], [0], [], 0
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id")}
        listed = {}
        for name in " ".join(named.values()).split():
            words = [word for word in re.split(r"[^a-z]+", name) if word]
            if not LEFT_OUT_NAMES.isdisjoint(words):
                alike = "-".join(re.findall(r"\b[a-z]+\b", name.replace("_", "-"))) or "-".join(words)  # without numbers
                listed[alike] = NAMED_SHARE if words[0] in LEFT_OUT_NAMES else VAGUE_SHARE
        if tag == "main":
            self.shares.update(dict.fromkeys(self.named, 0.0))
        elif tag == "article" and not self.skipped and NAMED_SHARE not in listed.values():
            self.articles += 1
            if self.articles == 1:
                self.shares.update({name: min(self.shares[name], VAGUE_SHARE) for name in self.named})
        if tag in ("body", "article", "main"):
            listed = {}
        for name, share in listed.items():
            self.shares.setdefault(name, share)
        self.named.extend(listed)
        left_out, container = tag in LEFT_OUT, tag in CONTAINERS
        self.skipped += left_out
        if container:
            classes = ".".join(sorted(set(re.sub(r"\d+", "0", named.get("class", "")).split())))
            self.paths.append(f"{self.paths[self.inside[-1]]}/{tag}{'.' if classes else ''}{classes}")
            self.tags.append(tag)
            self.inside.append(len(self.paths) - 1)
        if left_out or container or listed:
            self.open.append((tag, left_out, container, len(listed)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = max(0, self.link - (tag == "a"))
            return
        self.end_block()
        if any(opened == tag for opened, *_ in self.open):
            while True:
                opened, left_out, container, listed = self.open.pop()
                self.skipped -= left_out
                if container:
                    self.inside.pop()
                del self.named[len(self.named) - listed :]
                if opened == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.pieces.append(data)
            self.linked += len(data) if self.link else 0

    def best_path(self) -> str:
        """The path of the smallest container that holds nearly all unlinked text, or of a wider one that completes it.

        Titles and leads often stand beside the container of the long text. So
        the main element around it is taken, or else the widest container
        around it that is an article or has unlinked text of its own.
        """
        held: Counter[int] = Counter()
        own = set()
        for inside, text, linked in self.blocks:
            if len(text) > linked:
                held.update(dict.fromkeys(inside, len(text) - linked))
                own.add(inside[-1])
        if not held:
            return ""
        best = max(number for number, size in held.items() if size >= NEARLY_ALL * held[0])
        around = next(inside[: inside.index(best) + 1] for inside, _, _ in self.blocks if best in inside)
        wider = [number for number in around if self.tags[number] == "main"]
        wider += [number for number in around if self.tags[number] == "article" or number in own]
        return self.paths[[*wider, best][0]]

    def text_at(self, path: str) -> str:
        """The text of all containers at a path, in page order."""
        chosen = {number for number, own in enumerate(self.paths) if own == path}
        return " ".join(text for inside, text, _ in self.blocks if not chosen.isdisjoint(inside))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page row: its key, its address and its main text.

    Null or empty html gives an empty text. A page without the path that won on
    its host uses its own best container. Paths with equal votes are decided by
    alphabet. Pages without an address vote together. Repeated rows vote and are
    extracted one by one, and only the named columns are read. Pages stay where
    they were read unless there are very many hosts.
    """
    host = F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), ADDRESS, 1), UPPER, LOWER)
    sites = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [PageBlocks(html.decode()).best_path() for html in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = sites.where("html != ''").select("host", "html").mapInArrow(vote, "host string, path string")
    winners = (
        votes.groupBy("host", "path").count()
        .groupBy(F.col("host").alias("site"))
        .agg(F.min_by("path", F.struct(-F.col("count"), "path")).alias("path"))
        .checkpoint()
    )
    # About 64 bytes a row go to the table in which a host is looked up.
    size = winners.agg(F.sum(F.octet_length("site") + F.octet_length("path") + 64)).first()[0] or 0
    if size <= SENT_BYTES:
        winners = F.broadcast(winners)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for content, path in zip(as_bytes(batch.column(2)), batch.column(3).to_pylist(), strict=True):
                page = PageBlocks(content.decode())
                texts.append(page.text_at(path or "") or page.text_at(page.best_path()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, "url", "text"]
            )

    kind = pages.schema[key].dataType.simpleString()
    joined = sites.join(winners, sites["host"] == winners["site"], "left")
    return joined.select("key", "url", "html", "path").mapInArrow(extract, f"`{key}` {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
