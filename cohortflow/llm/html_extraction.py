"""Main text of web pages by wrapper induction.

Pages of one host are made from a few templates. Each page is parsed once into a
tree of its sections and the text blocks that lie in them. The section trees of a
host's pages are aligned with the host's most frequent tree by simple tree
matching, which shows where a host's text varies. Sections that serve navigation,
advertising, forms or comments are side sections; one that only its name marks is
none if most of the varying text stands in it. A section's text belongs to the
template if at least three different pages, and most of those with a section in that
place, have the same. A page's text is all the rest.

Trees are aligned once per distinct tree, not per page, and everything about a
host travels as small aggregated rows, so a host with a third of all pages is no
burden.

Missing and empty pages give an empty text. A missing address, or one without a
host, is a host of its own kind. A host with one or two different pages shows no
template: all text outside side sections counts. Unclosed tags, comments and scripts end where HTML ends them, at the
latest with the page. Repeated rows give equal texts; other columns are not read.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.storage import new_run_dir

#: Elements that form the section tree.
SECTIONS = frozenset("html head body main article section div nav header footer aside form dialog menu table".split())
#: Sections that never hold main text. A header inside the content slot holds its title.
ASIDE = frozenset("head nav footer aside form dialog menu".split())
#: Sections that no class or id makes a side section.
MAIN = frozenset("html body main article".split())
#: Words in a class or id that mark such a section, unless it holds most of a host's varying text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter"
    r"|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Elements that end a text block where they begin and end.
BLOCKS = frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre"
    " summary tbody td tfoot th thead tr ul".split()
)
#: Markup; the content of these elements is no text.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|iframe|object|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: What makes a section a side section.
BY_NAME, BY_TAG = 1, 2
#: Different pages that must share a section's text before it belongs to the template;
#: two may be versions of one text.
LEAST_PAGES = 3
#: Sections nested deeper than this count as part of the one around them.
DEEPEST = 60


@dataclass
class Page:
    """Sections as ``[label, parent, aside]`` in page order, and blocks as ``(section, text)``.

    ``aside`` is 0, ``BY_NAME`` or ``BY_TAG``.
    """

    sections: list[list] = field(default_factory=lambda: [["page", -1, 0]])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Sections and text blocks of a page; white space inside a block is one space."""
    page = Page()
    path = [(0, "page")]
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                page.blocks.append((path[-1][0], text))
            pieces.clear()

    at = 0
    for m in TAG.finditer(source):
        if m.start() > at:
            text = source[at : m.start()]
            pieces.append(html.unescape(text) if "&" in text else text)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag not in SECTIONS and tag not in BLOCKS and (m[2] or not m[4]):
            continue
        names = "" if m[2] or not m[4] else " ".join(n.strip("\"'") for n in NAMES.findall(m[4]))
        aside = BY_TAG if tag in ASIDE else BY_NAME if names and tag not in MAIN and ASIDE_NAMES.search(names) else 0
        if tag not in SECTIONS and tag not in BLOCKS and not aside:
            continue
        end_block()
        if m[2]:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][1] == tag), 0)
            del path[depth or len(path) :]
            continue
        if path[-1][1] == "p" or tag == "body" and path[-1][1] == "head":
            path.pop()  # closed by what follows
        if (tag in SECTIONS or aside) and len(path) < DEEPEST:
            page.sections.append([f"{tag} {names}".strip(), path[-1][0], aside])
            path.append((len(page.sections) - 1, tag))
    if at < len(source):
        text = source[at:]
        pieces.append(html.unescape(text) if "&" in text else text)
    end_block()
    return page


def _children(sections: list[list]) -> list[list[list[int]]]:
    """For each section its children, neighbours with equal labels together."""
    out: list[list[list[int]]] = [[] for _ in sections]
    for i, (label, parent, _) in enumerate(sections):
        if parent >= 0:
            runs = out[parent]
            if runs and sections[runs[-1][0]][0] == label:
                runs[-1].append(i)
            else:
                runs.append([i])
    return out


def align(page: list[list], reference: list[list]) -> list[int]:
    """The reference's section that each section of the page matches, or -1.

    Simple tree matching: equal labels match, and their children are aligned in order so
    that the number of matching sections is largest. Repeated siblings match one section.
    """
    ours, theirs = _children(page), _children(reference)
    sizes: dict[tuple[int, int], int] = {}
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(a: int, b: int) -> int:
        if page[a][0] != reference[b][0]:
            return 0
        if (a, b) not in sizes:
            rows = [[0] * (len(theirs[b]) + 1)]
            for x in ours[a]:
                row = [0]
                for j, y in enumerate(theirs[b]):
                    row.append(max(row[j], rows[-1][j + 1], rows[-1][j] + size(x[0], y[0])))
                rows.append(row)
            tables[a, b] = rows
            sizes[a, b] = 1 + rows[-1][-1]
        return sizes[a, b]

    match = [-1] * len(page)
    size(0, 0)
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        if not size(a, b):
            continue
        match[a] = b
        rows, i, j = tables[a, b], len(ours[a]), len(theirs[b])
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo += [(x, theirs[b][j][0]) for x in ours[a][i]]
    return match


def misnamed(sections: list[list], amounts: list[int]) -> set[int]:
    """Side sections by name only that hold most of the text, and so are none."""
    inside = list(amounts)
    for i in range(len(sections) - 1, -1, -1):
        _, parent, aside = sections[i]
        if aside == BY_TAG:
            inside[i] = 0
        if parent >= 0:
            inside[parent] += inside[i]
    return {i for i, (_, _, aside) in enumerate(sections) if aside == BY_NAME and 2 * inside[i] > inside[0]}


def _renamed(sections: list[list], main: set[int]) -> list[list]:
    return [[label, parent, 0 if i in main else aside] for i, (label, parent, aside) in enumerate(sections)]


def main_sections(sections: list[list]) -> list[dict]:
    """Each ``section`` that is neither a side section nor inside one, and a checksum of the labels on its ``path``."""
    paths: dict[int, int] = {}
    for i, (label, parent, aside) in enumerate(sections):
        if not aside and (parent < 0 or parent in paths):
            paths[i] = zlib.crc32(f"{label}>".encode(), paths.get(parent, 0))
    return [{"section": i, "path": path} for i, path in paths.items()]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.list_(pa.struct([("section", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            trees, amounts, digests, blocks = [], [], [], []
            for source in rows.column(2).to_pylist():
                page = parse(source or "")
                amount, digest = [0] * len(page.sections), [0] * len(page.sections)
                for section, text in page.blocks:
                    amount[section] += len(text)
                    digest[section] = zlib.crc32(text.encode(), digest[section])
                trees.append(json.dumps(page.sections, separators=(",", ":")))
                amounts.append(amount)
                digests.append(digest)
                blocks.append([{"section": s, "text": t} for s, t in page.blocks])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array(trees, pa.string()),
                    pa.array(amounts, pa.list_(pa.int64())),
                    pa.array(digests, pa.list_(pa.int64())),
                    pa.array(blocks, block),
                ],
                ["id", "url", "tree", "amounts", "digests", "blocks"],
            )


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        found = [align(json.loads(tree), json.loads(reference)) for tree, reference in pairs]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["host", "tree", "reference", "match"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tree of a host, the sections that may hold main text."""
    for batch in batches:
        kept = []
        for row in batch.to_pylist():
            tree, reference = json.loads(row["tree"]), json.loads(row["reference"])
            amounts = [0] * len(reference)
            for part in row["slots"] or ():
                amounts[part["section"]] = part["amount"]
            main = misnamed(reference, amounts)
            # Sections that the reference lacks are judged by the pages of their own tree.
            alone = misnamed(tree, row["own"])
            kept.append(main_sections(_renamed(tree, {i for i, m in enumerate(row["match"]) if m in main or m < 0 and i in alone})))
        kept = pa.array(kept, pa.list_(pa.struct([("section", pa.int32()), ("path", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), kept], ["host", "tree", "kept"])


def _repeated(pages: DataFrame) -> DataFrame:
    """Per host, the section texts ``template`` that most of its pages with such a section share."""
    found = F.filter("kept", lambda k: F.get("amounts", k.section) > 0)
    found = F.transform(found, lambda k: F.struct(k.path.alias("path"), F.get("digests", k.section).alias("digest")))
    # Copies of a page count as one, whatever their side sections say.
    texts = pages.select("host", found.alias("found")).select("host", F.xxhash64("found").alias("page"), F.explode("found").alias("text")).distinct()
    times = texts.groupBy("host", "text").agg(F.count("*").alias("n"))
    places = texts.select("host", "page", F.col("text.path").alias("path")).distinct().groupBy("host", "path").agg(F.count("*").alias("of"))
    common = times.withColumn("path", F.col("text.path")).join(places, ["host", "path"]).where((F.col("n") >= LEAST_PAGES) & (2 * F.col("n") > F.col("of")))
    return common.groupBy("host").agg(F.collect_list("text").alias("template"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per page: its key, ``url`` and main ``text``, one line per block, empty if there is none."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "page-text")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(source).alias("html"))
    schema = (
        T.StructType([rows.schema[0], rows.schema[1]])
        .add("tree", "string")
        .add("amounts", T.ArrayType(T.LongType()))
        .add("digests", T.ArrayType(T.LongType()))
        .add("blocks", T.ArrayType(T.StructType().add("section", "integer").add("text", "string")))
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows.mapInArrow(_parsed, schema).withColumn("host", host).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")

    parts = parsed.select("host", "tree", F.posexplode(F.arrays_zip("amounts", "digests")).alias("section", "part"))
    by_tree = (
        parts.groupBy("host", "tree", "section")
        .agg(F.sum("part.amounts").alias("amount"), F.min("part.digests").alias("low"), F.max("part.digests").alias("high"), F.count("*").alias("n"))
    )
    by_tree.write.parquet(f"{folder}/trees")
    by_tree = spark.read.parquet(f"{folder}/trees")
    trees = by_tree.where("section = 0").select("host", "tree", "n")
    references = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("reference"))
    matched = trees.select("host", "tree").join(references, "host").select("host", "tree", "reference")
    matched.mapInArrow(_matched, "host string, tree string, reference string, match array<int>").write.parquet(f"{folder}/matches")
    matched = spark.read.parquet(f"{folder}/matches")

    placed = by_tree.join(matched, ["host", "tree"]).select("host", F.get("match", "section").alias("section"), "amount", "low", "high")
    slots = placed.where("section >= 0").groupBy("host", "section").agg(F.sum("amount").alias("amount"), (F.min("low") != F.max("high")).alias("varies"))
    varying = slots.groupBy("host").agg(
        F.collect_list(F.when(F.col("varies"), F.struct("section", "amount"))).alias("varying"),
        F.collect_list(F.struct("section", "amount")).alias("all"),
    )
    slots = varying.select("host", F.when(F.size("varying") > 0, F.col("varying")).otherwise(F.col("all")).alias("slots"))
    own = by_tree.groupBy("host", "tree").agg(F.transform(F.array_sort(F.collect_list(F.struct("section", "amount"))), lambda x: x.amount).alias("own"))
    wrappers = matched.join(slots, "host", "left").join(own, ["host", "tree"])
    kept = "host string, tree string, kept array<struct<section: int, path: bigint>>"
    wrappers.mapInArrow(_chosen, kept).write.parquet(f"{folder}/sections")
    wrappers = spark.read.parquet(f"{folder}/sections")
    repeated = _repeated(parsed.select("host", "tree", "amounts", "digests").join(wrappers, ["host", "tree"]))
    wrappers.join(repeated, "host", "left").write.parquet(f"{folder}/wrappers")
    wrappers = spark.read.parquet(f"{folder}/wrappers")
    own_text = """transform(
        array(transform(
            filter(kept, k -> template IS NULL OR NOT array_contains(template, struct(k.path AS path, get(digests, k.section) AS digest))),
            k -> k.section)),
        main -> transform(filter(blocks, b -> array_contains(main, b.section)), b -> b.text))[0]"""
    return parsed.join(wrappers, ["host", "tree"]).select(F.col("id").alias(key), F.col("url").alias(url), F.concat_ws("\n", F.expr(own_text)).alias("text"))
