"""Main text of web pages by site style trees.

The pages of one host are merged into one tree: an element of the tree stands for
all elements at the same place of the site's pages.  What the site always shows
in the same way says nothing about a page, so an element is weighed by entropy:

* its presentation, by how much the kinds of its child elements vary over pages;
* its content, by how few of the site's pages share its texts.

Menus, banners and notices repeat from page to page and weigh little, an article
weighs much.  Branches that weigh little beside the page's most important text
are removed.  What is known of HTML adds to that: scripts, forms, comments and
the like weigh nothing, and where a page marks its article, other text weighs less.

The trees are built by counting over all pages; a site is never gathered in one place.
Copies of one article count as one page, or its text would look like a menu.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.page_tree import PageTree
from curbside.operators.sizing import broadcast_if_small
from curbside.session import work_dir
from curbside.sources.export import materialize

# Share of an element's importance that its own content has, beside the presentation around it.
CONTENT_SHARE = 0.9
# Weight of text outside the article that a page marks.
OUTSIDE = 0.3
# Importance below which a text goes, as a share of the page's most important text.
LOW = 0.35
# Parts that a site's pages are dealt into where its tree must be joined by shuffling.
DEALT = 32

_ROWS = pa.schema([("site", pa.int64()), ("page", pa.int64()), ("kind", pa.int64()), ("aspect", pa.int8()), ("value", pa.int64())])


def site_rows(pages: DataFrame) -> DataFrame:
    """Elements, child elements and texts of all ``pages`` (site, html) as numbers, once per page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                tree = PageTree(html.as_py())
                page = tree.identity()
                found += [(site, page, *row) for row in tree.site_rows()]
            columns = zip(*found) if found else [()] * len(_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS)], schema=_ROWS)

    return pages.mapInArrow(read, "site long, page long, kind long, aspect byte, value long")


def style_trees(pages: DataFrame) -> DataFrame:
    """One row per site with at least two different pages: the kinds of its shared elements, and both importances of each.

    Importances lie between 0 (the same on all pages) and 1 (different on all pages).
    """
    values = site_rows(pages).distinct().groupBy("site", "kind", "aspect", "value").count()
    n, aspect = F.col("count"), F.col("aspect")
    sums = values.groupBy("site", "kind").agg(
        F.sum(F.when(aspect == 0, n)).alias("pages"),
        F.sum(F.when(aspect == 1, n)).alias("shown"),
        F.sum(F.when(aspect == 1, n * F.log(n))).alias("shown_log"),
        F.count(F.when(aspect == 2, n)).alias("texts"),
        F.sum(F.when(aspect == 2, F.log(n))).alias("texts_log"),
    )
    most = F.log("pages")
    presentation = (F.log("shown") - F.col("shown_log") / F.col("shown")) / most
    content = 1 - F.try_divide(F.col("texts_log"), F.col("texts")) / most
    element = F.struct("kind", F.least(presentation, F.lit(1.0)).cast("float").alias("presentation"), F.coalesce(content, F.lit(1.0)).cast("float").alias("content"))
    return sums.where("pages > 1").groupBy("site").agg(F.collect_list(element).alias("elements"))


def important_text(html: str | None, site: dict[int, tuple[float, float]]) -> str:
    """The text of a page without the branches that weigh little; ``site`` has both importances of shared elements."""
    tree = PageTree(html)
    marked = any(tree.article)
    weighed = []
    for at, text in tree.texts:
        if tree.aside[at] or (not tree.article[at] and _in_heading_or_form(tree, at)):
            continue
        around = site.get(tree.kinds[tree.parents[at]], (1.0, 1.0))[0] if at else 1.0
        own = site.get(tree.kinds[at], (1.0, 1.0))[1]
        importance = max(CONTENT_SHARE * own + (1 - CONTENT_SHARE) * around, 0.01)
        weighed.append((importance * (OUTSIDE if marked and not tree.article[at] else 1), text))
    least = LOW * max((weight for weight, _ in weighed), default=0)
    return " ".join(text for weight, text in weighed if weight >= least)


def _in_heading_or_form(tree: PageTree, at: int) -> bool:
    """Whether element ``at``, outside any article, stands in a page header or a form."""
    while at > 0:
        if tree.tags[at] in ("header", "form"):
            return True
        at = tree.parents[at]
    return False


def main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` (url, html) with the main text of each in a column ``into``.

    White space inside a block becomes one space, and so do the gaps between blocks.  Null,
    empty and text-free pages give an empty text.  Pages without a host, and
    those of hosts without a second page, are judged by their own markup alone.
    Repeated rows are kept; a column named ``into`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1))
    site = F.when(host != "", F.xxhash64(host))
    trees = materialize(style_trees(pages.select(site.alias("site"), "html").where("site is not null")), work_dir(pages.sparkSession, "style_trees"))
    elements = trees.agg(F.coalesce(F.sum(F.size("elements")), F.lit(0))).first()[0]

    def extract(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, known in columns:
            texts = []
            for page, elements in zip(html, known):
                shared = {e["kind"]: (e["presentation"], e["content"]) for e in elements.as_py() or ()}
                texts.append(important_text(page.as_py(), shared))
            yield pa.array(texts, pa.string())

    # Every site's tree is repeated for the parts that its pages are dealt into, so no task gets all pages of a site.
    parts = F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1)))
    dealt = broadcast_if_small(trees.select(F.col("site").alias("_site"), parts.alias("_part"), "elements"), rows=elements * DEALT)
    rows = pages.select(F.struct(*pages.columns).alias("page"), site.alias("site"), F.pmod(F.xxhash64("html"), F.lit(DEALT)).alias("part"))
    joined = rows.join(dealt, (F.col("site") == F.col("_site")) & (F.col("part") == F.col("_part")), "left")
    text = F.arrow_udf(extract, "string")(F.col("page")["html"], F.col("elements"))
    return joined.select("page", text.alias("found")).select(*[F.col("page")[c].alias(c) for c in pages.columns if c != into], F.col("found").alias(into))
