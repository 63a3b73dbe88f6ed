"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences of one to three characters
in order. A document's own list is compared with each language's: every
sequence adds the distance between its two ranks, or the list length where
the language lacks it, and the language with the smallest sum wins.

Profiles come from labelled documents: each task counts sequences per
language before anything is shuffled, and only the top of each list, a few
hundred rows per language, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import fold_of, read_table

PROFILE_SIZE = 400
UNKNOWN = "und"
BITS = 21  # a code point
SPACE = 32
CHUNK = 1 << 20
FLUSH_ROWS = 1 << 20


class Letters:
    """Lower-case letter of every code point, other characters as spaces; filled in as they turn up."""

    def __init__(self) -> None:
        self.table = np.zeros(0x110000, np.int64)

    def of(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        found = self.table[codes]
        if not found.all():
            for code in np.unique(codes[found == 0]).tolist():
                letter = chr(code)
                self.table[code] = ord(letter.lower()[0]) if letter.isalpha() else SPACE
            found = self.table[codes]
        padded = np.concatenate(([SPACE], found, [SPACE]))
        return padded[np.concatenate(([True], (padded[1:] != SPACE) | (padded[:-1] != SPACE)))]


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One count per key, keys ascending."""
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


def sequence_counts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all sequences of one to three characters, packed into integers."""
    if len(letters) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ended = np.append(letters, 0)
    parts = []
    for start in range(0, len(ended) - 2, CHUNK):
        part = ended[start:start + CHUNK + 2]
        parts.append(np.unique((part[:-2] << 2 * BITS) | (part[1:-1] << BITS) | part[2:], return_counts=True))
    triples, n = merged(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]
    pairs, singles = triples >> BITS, triples >> 2 * BITS
    whole = triples & ((1 << BITS) - 1) != 0
    letter = singles != SPACE
    return merged(np.concatenate((triples[whole], pairs, singles[letter])),
                  np.concatenate((n[whole], n, n[letter])))


def top_sequences(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent sequences, ties to the smaller packed value."""
    return keys[np.lexsort((keys, -counts))[:size]]


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profile of every language in ``labelled`` (text, lang); rows with a null in either are ignored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        held: dict[str, list] = {}
        rows = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts = merged(*map(np.concatenate, zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys),
                                                  pa.array(counts)], ["lang", "sequence", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                part = sequence_counts(letters.of(text.as_py()))
                held.setdefault(lang.as_py(), []).append(part)
                rows += len(part[0])
                if rows > FLUSH_ROWS:
                    held = {k: [merged(*map(np.concatenate, zip(*v)))] for k, v in held.items()}
                    rows = sum(len(v[0][0]) for v in held.values())
                    if rows > FLUSH_ROWS // 2:
                        yield from flush()
                        held, rows = {}, 0
        yield from flush()

    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, sequence long, n long")
              .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "sequence").collect()):
        profiles.setdefault(row.lang, []).append(row.sequence)
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: ranks agree fully, 0: nothing in common) to every document.

    A null text, one without letters, or an empty set of profiles gives
    ``und`` with score 0. Ties go to the language that sorts first.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([x for p in profiles.values() for x in p], np.int64))
    ranks = np.full((len(known) + 1, len(langs)), size, np.int32)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def judge(letters: Letters, text: str | None) -> tuple[str, float]:
        found = letters.of(text) if text and langs else np.empty(0, np.int64)
        if not (found != SPACE).any():
            return UNKNOWN, 0.0
        own = top_sequences(*sequence_counts(found), size)
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        theirs = ranks[at]
        apart = np.where(theirs < size, np.abs(theirs - np.arange(len(own))[:, None]), size).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            found = [judge(letters, text.as_py()) for text in batch["text"]]
            kept = [c for c in batch.schema.names if c not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + [pa.array([x[0] for x in found], pa.string()),
                                            pa.array([x[1] for x in found], pa.float64())],
                [*kept, "lang_pred", "score"])

    schema = documents.drop("lang_pred", "score").schema
    return documents.mapInArrow(run, schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    profiles = language_profiles(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
