"""How far the sources of a language differ in the words they use.

Every term of a language is a row of counts, one for each source that uses it.
The rows share most of their beginnings, so each task inserts its rows into a
tree ordered by source, where a node holds how many terms pass through it. The
distance of two sources over all terms is the distance that unused terms would
give, corrected once for each node and once for each pair of a node and an
ancestor, however many terms share them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import read_table

SCALE = 1_000_000_000
HELD_TERMS = 200_000
TREE_NODES = 500_000
# Letters of ASCII in lower case, all bytes above ASCII as they are, a space for everything else.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: runs of letters and of characters beyond ASCII, only A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[term]) for group, (uses, documents) in held.items() for term, n in uses.items()]
        lang, source, term, n, docs = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
            uses, documents = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = terms_of(text.as_py())
            size -= len(uses)
            uses.update(terms)
            documents.update(set(terms))
            size += len(uses)
            if size > HELD_TERMS:
                yield flush()
                held.clear()
                size = 0
    yield flush()


def term_rows(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """(lang, term, n, uses) for each term in at least ``least_documents`` documents of its language.

    ``uses`` lists (source, n) for the sources that use it, in order of source.
    """
    counted = (documents.select(F.col("text").cast("binary").alias("text"), "lang", "source")
               .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long"))
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def share(count, total, vocabulary) -> Column:
    """Smoothed share of a term in whole billionths, 1 at least."""
    return F.expr(f"1 + ({SCALE} * ({count} + 1)) div ({total} + {vocabulary})")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class UseTree:
    """Term rows of one language, merged where they begin alike."""

    def __init__(self, totals: dict[str, int], vocabulary: int):
        self.sources = sorted(totals)
        self.number = {s: i for i, s in enumerate(self.sources)}
        self.sizes = [totals[s] + vocabulary for s in self.sources]
        self.children: dict[tuple, int] = {}
        self.parent, self.source, self.share, self.terms = [-1], [0], [0], [0]

    def insert(self, uses: list[dict]) -> None:
        node = 0
        for use in uses:
            step = (node, use["source"], use["n"])
            node = self.children.get(step)
            if node is None:
                node = self.children[step] = len(self.parent)
                source = self.number[use["source"]]
                self.parent.append(step[0])
                self.source.append(source)
                self.share.append(1 + SCALE * (use["n"] + 1) // self.sizes[source])
                self.terms.append(0)
            self.terms[node] += 1

    def corrections(self) -> Iterator[tuple[str, str, int]]:
        """(source, other, value): what the terms in the tree add to the distance of two sources that use none of them."""
        parent, source, used, terms = (np.array(x[1:], np.int64) for x in (self.parent, self.source, self.share, self.terms))
        unused = np.array([1 + SCALE // size for size in self.sizes], np.int64)
        count = len(self.sources)
        sums = np.zeros((count, count), np.int64)
        idle = unused[source]
        for other in range(count):  # terms that one of the two uses
            q = unused[other]
            np.add.at(sums[:, other], source, terms * (_distance(used, q) - _distance(idle, q)))
            np.add.at(sums[other], source, terms * (_distance(q, used) - _distance(q, idle)))
        node, above = np.arange(len(parent)), parent - 1
        while True:  # terms that both use: each node with its parent, then with the parent of that, up to the root
            node, above = node[above >= 0], above[above >= 0]
            if not len(node):
                break
            a, b, times = source[above], source[node], terms[node]
            for first, second, p, q, p0, q0 in ((a, b, used[above], used[node], unused[a], unused[b]),
                                                (b, a, used[node], used[above], unused[b], unused[a])):
                both = _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)
                np.add.at(sums, (first, second), times * both)
            above = parent[above] - 1
        for i, j in np.argwhere(sums):
            if i != j:
                yield self.sources[i], self.sources[j], int(sums[i, j])


def pair_corrections(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) summed over trees of ``rows``; ``groups`` has lang, source, total and vocabulary.

    Every task holds the totals of all groups. They are few beside the result,
    which has a row for every pair of them.
    """
    totals: dict[str, dict[str, int]] = {}
    vocabulary = {}
    for g in groups.collect():
        totals.setdefault(g.lang, {})[g.source] = g.total
        vocabulary[g.lang] = g.vocabulary
    shared = rows.sparkSession.sparkContext.broadcast((totals, vocabulary))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, vocabulary = shared.value
        trees: dict[str, UseTree] = {}

        def flush() -> pa.RecordBatch:
            found = [(lang, *pair) for lang, tree in trees.items() for pair in tree.corrections()]
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.string()] * 3 + [pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "item", "value"])

        for batch in batches:
            for lang, uses in zip(batch["lang"].to_pylist(), batch["uses"].to_pylist()):
                if lang not in trees:
                    trees[lang] = UseTree(totals[lang], vocabulary[lang])
                trees[lang].insert(uses)
            if sum(len(t.parent) for t in trees.values()) > TREE_NODES:
                yield flush()
                trees.clear()
        yield flush()

    ordered = rows.select("lang", "uses").repartitionByRange("lang", "uses")
    return ordered.mapInArrow(grow, "lang string, source string, item string, value long")


def audit_sources(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    ``documents`` has text, lang and source; null counts as '', other columns
    are ignored, and repeated rows count each time. Part ``pair`` has a row for
    every other source of the language, part ``term`` the ``top_terms`` terms
    that are most above their share in the language. A group without terms
    still takes part; an empty table gives no rows.
    """
    blank = F.lit("")
    documents = documents.select("text", F.coalesce("lang", blank).alias("lang"), F.coalesce("source", blank).alias("source"))
    rows = cut_lineage(term_rows(documents, least_documents))
    uses = rows.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select("lang", "term", "lang_n", "use.*")
    languages = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total"))
    groups = cut_lineage(documents.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents")).join(languages, "lang", "left")
                         .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .select("lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "vocabulary", "lang_total")]))

    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    idle = (groups.join(other, "lang").where("source <> item")
            .withColumn("used", F.col("vocabulary") > 0).withColumn("size", F.greatest("vocabulary", F.lit(1)))
            .withColumn("p", share("0", "total", "size")).withColumn("q", share("0", "item_total", "size"))
            .select("lang", "source", "item", F.when(F.col("used"), F.col("vocabulary") * distance("p", "q")).otherwise(0).alias("value")))
    pairs = (idle.unionByName(pair_corrections(rows, groups)).groupBy("lang", "source", "item")
             .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")))

    overused = (uses.join(groups, ["lang", "source"])
                .withColumn("p", share("n", "total", "vocabulary")).withColumn("q", share("lang_n", "lang_total", "vocabulary"))
                .where("p > q").select("lang", "source", F.col("term").alias("item"), distance("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(overused, "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all ``documents`` of a folder."""
    return audit_sources(read_table(spark, folder, "documents"))
