"""Extract the main text of web pages by wrapper induction.

Pages of one host come from few templates.  Their DOM trees are aligned by
simple tree matching, which finds the largest set of node pairs that agree in
label, parent and order, and merged into one tree per host.  A text that the same node
holds on nearly all pages is part of the template; what varies from page to page is content.

What surrounds an article may vary too (related links, adverts), so elements
whose tag, class or role says so are left out, as are lists of links; and where
a page marks its article, only that counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import arrow_map, stored
from quarry.llm.page_parts import PageReader, Tree
from quarry.llm.url_rules import host_of
from quarry.session import lookup
from quarry.shipping import ship_package

#: A text is part of the template if a node holds it on this share of a host's different pages ...
TEMPLATE_SHARE = 0.8
#: ... and the host has at least so many. Marked articles need more: authors repeat themselves.
LEAST_PAGES, LEAST_MARKED_PAGES = 3, 20
#: Different trees that one task merges; hosts with more are merged in two steps.
TREES_PER_TASK = 1000
#: A template of more nodes than this loses those that under one page in twenty has. Template text needs far more pages.
MOST_NODES = 1000


# ---- trees -------------------------------------------------------------------------------------

def match_trees(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the largest mapping of ``b``'s nodes to ``a``'s that keeps labels, parents and order."""
    seen: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        """Matched nodes below and at two nodes with equal labels, and which of their children go together."""
        if (x, y) not in seen:
            xs, ys = a.children[x], b.children[y]
            best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
            for i, p in enumerate(xs):
                row, above = best[i + 1], best[i]
                for j, q in enumerate(ys):
                    both = above[j] + match(p, q)[0] if a.labels[p] == b.labels[q] else 0
                    row[j + 1] = max(above[j + 1], row[j], both)
            pairs, i, j = [], len(xs), len(ys)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((xs[i], ys[j]))
            seen[x, y] = best[-1][-1] + 1, pairs
        return seen[x, y]

    mapping, ahead = {0: 0}, [(0, 0)]
    while ahead:
        pairs = match(*ahead.pop())[1]
        mapping.update((y, x) for x, y in pairs)
        ahead += pairs
    return mapping


class Template:
    """The merged tree of a host's pages, and how many pages have each node."""

    def __init__(self, tree: Tree | None = None, pages: list[int] | None = None):
        self.tree = tree or Tree()
        self.pages = pages or [0] * len(self.tree.labels)

    def add(self, other: Template) -> None:
        """Merge another template, node by node; nodes that this one lacks are put after their left neighbour."""
        mapping = match_trees(self.tree, other.tree)
        ahead = [0]
        while ahead:
            node = ahead.pop()
            place = 0
            for child in other.tree.children[node]:
                siblings = self.tree.children[mapping[node]]
                if child not in mapping:
                    mapping[child] = self.tree.add(mapping[node], other.tree.labels[child])
                    siblings.insert(place, siblings.pop())
                    self.pages.append(0)
                place = siblings.index(mapping[child]) + 1
                ahead.append(child)
        for node, target in mapping.items():
            self.pages[target] += other.pages[node]
        if len(self.pages) > MOST_NODES:
            self._drop_rare()

    def _drop_rare(self) -> None:
        kept, ahead = Template(), [(0, 0)]
        kept.pages = [self.pages[0]]
        while ahead:
            node, target = ahead.pop()
            for child in self.tree.children[node]:
                if self.pages[child] * 20 >= self.pages[0]:
                    ahead.append((child, kept.tree.add(target, self.tree.labels[child])))
                    kept.pages.append(self.pages[child])
        self.tree, self.pages = kept.tree, kept.pages


def _read(text: str) -> Template:
    labels, children, pages = json.loads(text)
    return Template(Tree(labels, children), pages)


def _written(template: Template) -> str:
    return json.dumps([template.tree.labels, template.tree.children, template.pages], ensure_ascii=False)


# ---- steps -------------------------------------------------------------------------------------

def page_blocks(pages: DataFrame, markup: str) -> DataFrame:
    """Replace a page's markup by its candidate ``blocks``, their containers' ``tree`` and whether the article is ``marked``."""
    kept = [f for f in pages.schema.fields if f.name != markup]
    block = pa.struct([("node", pa.int32()), ("text", pa.string())])
    schema = T.StructType([*kept, T.StructField("marked", T.BooleanType()), T.StructField("tree", T.StringType()),
                           T.StructField("blocks", T.ArrayType(T.StructType([T.StructField("node", T.IntegerType()), T.StructField("text", T.StringType())])))])
    names = [f.name for f in kept]

    def read(markup: str | None) -> tuple[bool, str, list[dict]]:
        page = PageReader(markup)
        marked = any(b.in_article for b in page.blocks)
        length, linked = [0] * len(page.tree.labels), [0] * len(page.tree.labels)
        for b in page.blocks:
            length[b.node] += len(b.text)
            linked[b.node] += b.linked
        found = [b for b in page.blocks if (b.in_article if marked else 2 * linked[b.node] <= length[b.node])]
        return marked, _written(Template(page.tree, [1] * len(length))), [{"node": b.node, "text": b.text} for b in found]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                marked, trees, blocks = zip(*(read(m.as_py()) for m in batch.column(len(names))))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in range(len(names))), pa.array(marked, pa.bool_()), pa.array(trees, pa.string()),
                     pa.array(blocks, pa.list_(block))], names=[*names, "marked", "tree", "blocks"])

    return arrow_map(pages.select(*[F.col(f"`{n}`") for n in names], f"`{markup}`"), parts, schema)


def host_templates(trees: DataFrame) -> DataFrame:
    """Merge the trees of each ``host`` (``tree`` and on how many ``pages``) into its ``template``."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = Template()
        for tree, pages in group.sort_values(["pages", "tree"], ascending=[False, True])[["tree", "pages"]].itertuples(index=False):
            one = _read(tree)
            one.pages = [n * pages for n in one.pages]
            merged.add(one)
        return pd.DataFrame({"host": group["host"].iloc[:1], "tree": [_written(merged)], "pages": [1]})

    ship_package()
    sizes = trees.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / TREES_PER_TASK).alias("parts"))
    parts = trees.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("tree"), F.col("parts")))
    schema = "host string, tree string, pages long"
    return (parts.groupBy("host", "part").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)
            .select("host", F.col("tree").alias("template")))


def template_nodes(trees: DataFrame, templates: DataFrame) -> DataFrame:
    """For each tree of a host, which node of the host's template each of its nodes is; -1 for none."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for tree, template in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                page = _read(tree).tree
                mapping = match_trees(_read(template).tree, page)
                nodes.append([mapping.get(k, -1) for k in range(len(page.labels))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes, pa.list_(pa.int32()))], names=["host", "tree", "nodes"])

    return arrow_map(trees.join(templates, "host").select("host", "tree", "template"), place, "host string, tree string, nodes array<int>")


def template_texts(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Texts that belong to a host's template: ``host``, ``tree``, ``marked`` and, as found on pages of that tree, ``texts``.

    Pages with the same texts count as one, so copies of an article don't make it a template.
    """
    held = pages.select("host", "marked", "tree", F.transform("blocks", lambda b: F.struct(b["node"], F.xxhash64(b["text"]).alias("text"))).alias("held"))
    different = held.distinct().join(nodes, ["host", "tree"])
    placed = F.array_distinct(F.transform("held", lambda b: F.struct(F.get("nodes", b["node"]).alias("place"), b["text"].alias("text"))))
    counts = (different.select("host", "marked", F.inline(placed)).where("place >= 0")
              .groupBy("host", "marked", "place", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_PAGES))
    totals = different.groupBy("host", "marked").agg(F.count(F.lit(1)).alias("total"))
    enough = F.when(F.col("marked"), LEAST_MARKED_PAGES).otherwise(LEAST_PAGES)
    constant = counts.join(totals, ["host", "marked"]).where((F.col("total") >= enough) & (F.col("n") >= TEMPLATE_SHARE * F.col("total")))
    of_trees = nodes.select("host", "tree", F.posexplode("nodes").alias("node", "place"))
    return (constant.join(of_trees, ["host", "place"]).groupBy("host", "tree", "marked")
            .agg(F.collect_list(F.struct("node", "text")).alias("texts")))


def extract_text(pages: DataFrame, markup: str = "html", url: str = "url") -> DataFrame:
    """Replace every page's markup by its main ``text``: its blocks in page order, joined by line breaks.

    A null or empty page, or one that is all template, has an empty text.
    Character references are decoded and white space inside a block becomes one
    space.  Pages without a host are compared with no others.  Repeated rows stay repeated.
    Input columns named like one that is added on the way (``text``, ``host``,
    ``marked``, ``tree``, ``blocks``) are left out.
    """
    own = {"text", "host", "marked", "tree", "blocks"}
    kept = [c for c in pages.columns if c not in own | {markup}]
    hosted = pages.select(*[F.col(f"`{c}`") for c in kept], F.nullif(host_of(F.col(f"`{url}`")), F.lit("")).alias("host"), f"`{markup}`")
    parts = stored(page_blocks(hosted, markup), "page-blocks")
    trees = stored(parts.where("host IS NOT NULL").groupBy("host", "tree").agg(F.count(F.lit(1)).alias("pages")), "page-trees")
    nodes = stored(template_nodes(trees, host_templates(trees)), "template-nodes")
    template = lookup(template_texts(parts.where("host IS NOT NULL"), nodes))
    own_text = F.filter("blocks", lambda b: F.col("texts").isNull() | ~F.array_contains("texts", F.struct(b["node"], F.xxhash64(b["text"]).alias("text"))))
    return (parts.join(template, ["host", "tree", "marked"], "left")
            .select(*[F.col(f"`{c}`") for c in kept], F.array_join(F.transform(own_text, lambda b: b["text"]), "\n").alias("text")))
