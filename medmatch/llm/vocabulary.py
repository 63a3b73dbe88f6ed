"""Distinct words of a corpus with their counts, and the few that make up most of a text.

The most frequent words, up to a fixed number, fit a lookup table in every
task. All other words are looked up by a shuffle join; each of them holds too
small a part of the corpus to overload a task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_LIMIT = 1 << 17
HELD_WORDS = 200_000
BATCH_WORDS = 20_000


def text_key(text: str) -> bytes:
    """A 128-bit key of a text; equal texts share it."""
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))


def word_counts(documents: DataFrame, words: Callable[[str], list], kind: str,
                parts: Callable[[], Callable[[str], list]] | None = None) -> DataFrame:
    """(word, n) for every word of ``documents`` (text, weight); a weight of 0 lists words without counting them.

    With ``parts`` a task makes a function that cuts each of its distinct words
    into smaller ones, and those are counted.
    """
    arrow = pa.binary() if kind == "binary" else pa.string()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        cut = parts() if parts else None

        def flush() -> Iterator[pa.RecordBatch]:
            counts: dict = held
            if cut:
                counts = defaultdict(int)
                while held:
                    word, n = held.popitem()
                    for part in cut(word):
                        counts[part] += n
            ordered = sorted(counts)  # neighbours share their beginnings, which packs well
            for i in range(0, len(ordered), BATCH_WORDS):
                some = ordered[i:i + BATCH_WORDS]
                yield pa.RecordBatch.from_arrays([pa.array(some, arrow), pa.array([counts[x] for x in some], pa.int64())], ["word", "n"])
            held.clear()

        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"]):
                found = words(text.as_py())
                if weight.as_py():
                    held.update(found)
                else:
                    for word in found:
                        held.setdefault(word, 0)
                if len(held) > HELD_WORDS:
                    yield from flush()
        yield from flush()

    return (documents.where("text is not null").select("text", F.col("weight").cast("int").alias("weight"))
            .mapInArrow(count, f"word {kind}, n long").groupBy("word").agg(F.sum("n").alias("n")))


def frequent(table: DataFrame, limit: int = FREQUENT_LIMIT) -> DataFrame:
    """The most frequent words of a table with counts ``n``: all those above a count that at most ``limit`` words reach."""
    level = F.floor(F.log2("n") * 16).cast("int")
    sizes = sorted(table.where("n > 0").groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True)
    lowest, held = None, 0
    for size in sizes:
        held += size.words
        if held > limit:
            break
        lowest = size.level
    return table.where((F.col("n") > 0) & (level >= lowest)) if lowest is not None else table.where("false")
