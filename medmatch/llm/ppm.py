"""Language-model scores by prediction by partial matching.

Counts of byte contexts predict each byte from up to ``ORDER`` bytes before
it. If the longest context never had the byte, the model escapes to the next
shorter one; an escape is as likely as the context has different symbols
(method C), and symbols that a longer context knew are excluded below it.
Below the empty context all remaining bytes are equally likely.

A text is read as one stream of bytes: its lower-case words joined by single
spaces, with two spaces at the end. Contexts run on across words. A step is a
context with the byte after it. Each distinct step of the corpus is scored
once, and a document adds up its steps: common ones from a table of bounded
size, the others by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import fold_of, read_table
from .vocabulary import frequent, text_key, word_counts

ORDER = 5
START = b"\n\n\n\n "  # the context of a text's first byte; no stream holds a line feed
SYMBOLS = 256
COMMON_STEPS = 1 << 20
CHUNK = 1 << 22  # steps that are sorted or looked up at a time


def split_text(text: str) -> list[bytes]:
    """Lower-case (A-Z) words of a text and the empty word that ends it."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), b""]


def steps(words: list[bytes]) -> Iterator[np.ndarray]:
    """The steps of a text in order, in chunks; a step's bytes are the digits of a number, the next byte last."""
    stream = np.frombuffer(START + b" ".join(words) + b" ", np.uint8)
    for first in range(0, len(stream) - ORDER, CHUNK):
        part = stream[first:first + CHUNK + ORDER]
        numbers = np.zeros(len(part) - ORDER, np.int64)
        for k in range(ORDER + 1):
            numbers <<= 8
            numbers |= part[k:k + len(numbers)]
        yield numbers


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of counts of each."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is missing; ``keys`` are in order."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


def step_counts(texts: DataFrame) -> DataFrame:
    """(step, n, times) of every step of ``texts`` (text, weight); n counts it where the weight is true, times everywhere."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, times = np.unique(np.concatenate([held[0][:0], *waiting]), return_counts=True)
            waiting.clear()
            return add_up(np.concatenate([held[0], found]), np.concatenate([held[1], times]))

        def rows() -> pa.RecordBatch:
            marked, times = held
            return pa.RecordBatch.from_arrays([pa.array(marked >> 1), pa.array(times * (marked & 1)), pa.array(times)],
                                              ["step", "n", "times"])

        size = 0
        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"]):
                for part in steps(split_text(text.as_py())):
                    waiting.append(part << 1 | int(weight.as_py()))  # the lowest bit tells whether it counts
                    size += len(part)
                    if size >= CHUNK:
                        held, size = merged(), 0
                        if len(held[0]) > CHUNK:
                            yield rows()
                            held = held[0][:0], held[1][:0]
        held = merged()
        yield rows()

    return (texts.select("text", "weight").mapInArrow(count, "step long, n long, times long")
            .groupBy("step").agg(F.sum("n").alias("n"), F.sum("times").alias("times")))


def log10_probabilities(wanted: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probabilities of steps. ``levels`` has, for each order from 0, the steps of that order in training texts and their counts."""
    total, unknown = np.zeros(len(wanted)), np.ones(len(wanted), bool)
    longer = None
    for order in range(ORDER, -1, -1):
        keys, counts = levels[order]
        digits = (1 << 8 * (order + 1)) - 1
        own = wanted & digits
        contexts, place = np.unique(keys >> 8, return_inverse=True)
        kinds = np.bincount(place, minlength=len(contexts))
        seen = look_up(contexts, np.bincount(place, counts, len(contexts)), own >> 8)
        new = look_up(contexts, kinds, own >> 8)
        if longer:
            # What the longer context knows is excluded here.
            known, known_contexts, known_place, known_kinds, asked = longer
            excluded = np.bincount(known_place, look_up(keys, counts, known & digits), len(known_contexts))
            seen = seen - look_up(known_contexts, excluded, asked)
            new = new - look_up(known_contexts, known_kinds, asked)
        hits = look_up(keys, counts, own)
        here = unknown & (new > 0)
        total[here] += np.log10(np.where(hits > 0, hits, new)[here] / (seen + new)[here])
        unknown &= ~(here & (hits > 0))
        longer = keys, contexts, place, kinds, own >> 8
    total[unknown] -= log10(max(SYMBOLS - len(levels[0][0]), 1))
    return total


def step_scores(texts: DataFrame) -> DataFrame:
    """(step, times, log10p) of every step of ``texts`` (text, weight), learned from those whose weight is true.

    Steps are grouped by the last two context bytes, so that all contexts of
    two bytes or more lie in one group; the shorter ones are at most 65,792
    counts, which every task gets.
    """
    counted = cut_lineage(step_counts(texts))
    short = counted.where("n > 0").groupBy((F.col("step") % (1 << 16)).alias("pair")).agg(F.sum("n").alias("n")).collect()
    pairs = add_up(np.array([r.pair for r in short], np.int64), np.array([r.n for r in short], np.int64))
    single = add_up(pairs[0] & 255, pairs[1])

    def score(table: pa.Table) -> pa.Table:
        wanted, n = table["step"].to_numpy(), table["n"].to_numpy()
        learned, counts = wanted[n > 0], n[n > 0]
        near = pairs[0] >> 8 == wanted[0] >> 8 & 255
        levels = [single, (pairs[0][near], pairs[1][near]),
                  *[add_up(learned & (1 << 8 * (order + 1)) - 1, counts) for order in range(2, ORDER + 1)]]
        return pa.table({"step": table["step"], "times": table["times"], "log10p": log10_probabilities(wanted, levels)})

    ending = F.shiftright("step", 8).bitwiseAND(F.lit(0xFFFF))
    return counted.groupBy(ending.alias("ending")).applyInArrow(score, "step long, times long, log10p double")


def score_texts(documents: DataFrame, training: str, key: str = "doc_id") -> DataFrame:
    """Scores of every document under the model learned from rows whose boolean column ``training`` is true.

    Returns the key, n_tokens (words and the end), n_known (tokens that
    training texts have), train_tokens, base_score (a smoothed unigram model
    of words) and score (this model), both as log10 probabilities of the
    text. A null text is empty. Repeated rows come back repeated.
    """
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce(F.col(f"`{training}`"), F.lit(False)).alias("weight"))
    words = cut_lineage(word_counts(texts, split_text, "binary"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    context = texts.sparkSession.sparkContext
    common = context.broadcast({bytes(r.word): r.n for r in frequent(words).collect()})
    scores = cut_lineage(step_scores(texts))
    table = frequent(scores.withColumnRenamed("times", "n"), COMMON_STEPS).select("step", "log10p").toArrow().sort_by("step")
    common_steps = context.broadcast((table["step"].to_numpy(), table["log10p"].to_numpy()))
    nothing = total + distinct + 1  # what the smoothed counts of the word model are divided by

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {w: log10((n + 1) / nothing) for w, n in common.value.items()}
        keys, log10p = common_steps.value
        for batch in batches:
            rows, rare, times, ends = [], [], [], [0]
            for text in batch["text"]:
                text = text.as_py()
                found = split_text(text)
                hits = [x for x in map(table.get, found) if x is not None]
                own, missing = 0.0, []
                for part in steps(found):
                    part.sort()  # neighbours are found faster
                    values = look_up(keys, log10p, part)
                    own += float(values.sum())
                    missing.append(part[values == 0])  # a certain step, of score 0, is looked up again and adds 0
                left, n = np.unique(np.concatenate(missing), return_counts=True)
                rare.append(left)
                times.append(n)
                ends.append(ends[-1] + len(left))
                rows.append((text_key(text), len(found), len(hits), sum(hits), own))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *x])))
                     for x in (rare, times)]
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, columns, types), *lists],
                                             ["key", "text_key", "n_tokens", "hits", "base", "own", "steps", "times"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = common.value, set()
        for batch in batches:
            keys, words, times = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                own = text_key(text)
                if own not in seen:
                    seen.add(own)
                    rare = Counter([x for x in split_text(text) if x not in known])
                    keys += [own] * len(rare)
                    words += rare
                    times += rare.values()
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(words, pa.binary()),
                                              pa.array(times, pa.int64())], ["text_key", "word", "times"])

    # Copies of a text in different tasks ask for the same words; they count once.
    rare = (texts.select("text").mapInArrow(rare_words, "text_key binary, word binary, times long")
            .join(words, "word").dropDuplicates(["text_key", "word"])
            .groupBy("text_key").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_hits"),
                                     F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(nothing))).alias("rare_base")))
    kind = texts.schema["key"].dataType.simpleString()
    known = cut_lineage(texts.select("key", "text").mapInArrow(
        known_part, f"key {kind}, text_key binary, n_tokens long, hits long, base double, own double, "
                    "steps array<long>, times array<long>"))
    rare_steps = (known.where("size(steps) > 0").select("text_key", "steps", "times").dropDuplicates(["text_key"])
                  .select("text_key", F.explode(F.arrays_zip("steps", "times")).alias("x"))
                  .select("text_key", F.col("x.steps").alias("step"), F.col("x.times").alias("n"))
                  .join(scores.select("step", "log10p"), "step")
                  .groupBy("text_key").agg(F.sum(F.col("n") * F.col("log10p")).alias("rare_own")))
    return (known.join(rare, "text_key", "left").join(rare_steps, "text_key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("hits") + F.coalesce("rare_hits", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("own") + F.coalesce("rare_own", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    scored = score_texts(documents.withColumn("training", ~held_out), "training")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
