"""Credentials in texts, told apart from examples that everybody copies.

Patterns find candidates in each text. Every candidate's hash is then counted
over the whole corpus: a value that several owners publish is an example from a
manual, one that stays with its owner looks live. A long random key without a
name beside it is only reported when that count speaks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import let, read_table

# Kind of a span: its pattern, the group that holds the value, and the least length of that value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "key": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE_KINDS = ["assign", "access", "hex"]
# A random key mixes digits and letters; words joined by strokes and plain numbers do not.
RANDOM_KEY = r"^(?=(?:.*?[0-9]){4})(?=(?:.*?[A-Za-z]){4})(?!.*[A-Za-z]{16})"
# A value that this many owners publish is a copied example.
COPIED_OWNERS = 3
SUM_BLOCK = 256


def _running(sizes: Column) -> Column:
    """struct(total, before): the sum of an array, and before each element the sum of those ahead of it."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("before"))
    return F.aggregate(sizes, start, lambda at, n: F.struct((at["total"] + n).alias("total"),
                                                            F.concat(at["before"], F.array(at["total"])).alias("before")))


def sums_before(sizes: Column, block: int = SUM_BLOCK) -> Column:
    """Before each element of a non-empty array, the sum of those ahead of it.

    Blocks are summed on their own and then moved by the blocks ahead, as an
    array that grows by one element is copied each time.
    """
    def of(sizes: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int"))
        blocks = F.transform(numbers, lambda b: _running(F.slice(sizes, b * block + 1, F.lit(block))))
        return let(blocks, lambda done: let(
            _running(F.transform(done, lambda b: b["total"]))["before"],
            lambda ahead: F.flatten(F.transform(done, lambda b, i: F.transform(b["before"], lambda n: n + F.get(ahead, i))))))

    return let(sizes, of)


def spans_of(text: Column, kind: str) -> Column:
    """array<struct(start, end, value)> of one kind: leftmost matches in code points, less those whose value is too short."""
    pattern, group, least = KINDS[kind]
    regex = F.lit(pattern)

    def locate(hits: Column, gaps: Column, values: Column) -> Column:
        steps = F.transform(hits, lambda hit, i: (F.length(F.get(gaps, i)) + F.length(hit)).cast("long"))
        found = let(sums_before(steps), lambda before: F.transform(hits, lambda hit, i: F.struct(
            (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
            (F.get(before, i) + F.length(F.get(gaps, i)) + F.length(hit)).alias("end"), F.get(values, i).alias("value"))))
        return F.filter(found, lambda s: F.length(s["value"]) >= least)

    located = let(F.regexp_extract_all(text, regex, F.lit(0)), lambda hits: let(
        F.split(text, pattern, -1), lambda gaps: let(F.regexp_extract_all(text, regex, F.lit(group)) if group else hits,
                                                      lambda values: locate(hits, gaps, values))))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(F.regexp_like(text, regex), located).otherwise(none)


def _join_spans(spans: Column) -> Column:
    """'kind:start:end' by start, then by kind as listed, comma-joined; spans are struct(start, kind number, end)."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _numbered(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_candidates(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Each document's spans of every kind, stored with a row number; texts stay behind."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.col("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                             F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                             *[spans_of(text, kind).alias(kind) for kind in KINDS])
    base = F.flatten(F.array(*BASE_KINDS))
    bare = F.filter("key", lambda k: F.regexp_like(k["value"], F.lit(RANDOM_KEY))
                    & ~F.exists(base, lambda s: (s["start"] < k["end"]) & (k["start"] < s["end"])))
    return cut_lineage(found.withColumn("key", bare).withColumn("row", F.monotonically_increasing_id()))


def judge_candidates(found: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """(row, kind, start, end, copied) for every candidate, judged by who else in the corpus publishes its value."""
    def hashed(kind: int, name: str) -> Column:
        return F.transform(name, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                    F.sha2(s["value"], 256).alias("hash")))

    numbered = F.flatten(F.array(*[hashed(i, name) for i, name in enumerate(KINDS)]))
    candidates = found.select("row", "owner", "repository", F.explode(numbered).alias("c")).select("row", "owner", "repository", "c.*")
    owned = (candidates.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
             .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
             .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    return (candidates.join(owned, "hash")
            .select("row", "kind", "start", "end", (F.col("owners") >= copied_owners).alias("copied"), "owners", "repositories"))


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id",
                 copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Credentials of every document, and how many of them look live.

    ``documents`` has doc_id, text and the columns that name a text's owner and
    repository; others are ignored. A null text is empty, a null owner counts
    as one owner, and repeated rows are judged alike. Returns one row per
    document: doc_id, counts of each named kind, ``base`` (their spans),
    ``spans`` (with unnamed keys that one owner or few hold), n_live and
    n_copied. Positions are code points, the end exclusive.
    """
    found = find_candidates(documents, owner, repository)
    key = list(KINDS).index("key")
    judged = judge_candidates(found, copied_owners).groupBy("row").agg(
        F.count_if(~F.col("copied")).alias("live"), F.count_if(F.col("copied")).alias("copied_spans"),
        F.collect_list(F.when((F.col("kind") == key) & ~F.col("copied"), F.struct("start", "kind", "end"))).alias("live_keys"))
    base = F.flatten(F.array(*[_numbered(F.col(kind), i) for i, kind in enumerate(BASE_KINDS)]))
    spans = F.when(F.col("live_keys").isNull(), base).otherwise(F.concat(base, "live_keys"))
    return found.join(judged, "row", "left").select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        _join_spans(base).alias("base"), _join_spans(spans).alias("spans"),
        F.coalesce("live", F.lit(0)).cast("long").alias("n_live"), F.coalesce("copied_spans", F.lit(0)).cast("long").alias("n_copied"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all ``documents`` of a folder; a document's source counts as its owner."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied")
