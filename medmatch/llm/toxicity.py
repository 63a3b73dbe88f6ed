"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, so that disguised
spellings match. An Aho-Corasick automaton then finds all lexicon terms in
one pass over the text. Terms inside an exception phrase do not count. The
summed weights per word of text become a probability.

The lexicon is learned from a bounded sample of labelled documents
(``SAMPLE_ROWS``, a fixed hash order). A term's evidence is the number of
different surroundings it has in each class, so that many copies of one
document count once. A term is a whole word, or a word's beginning marked
with ``*`` that matches longer words only, which catches inflected forms.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import fold_of, read_table

SAMPLE_ROWS = 20_000
MIN_DOCUMENTS = 4
MIN_SURROUNDINGS = 8
STEM_LENGTHS = range(5, 10)
MIN_SHARE = 0.8
THRESHOLD = 0.7
TERM = re.compile(r"[^\W\d_]+")

# Letters of other scripts that look like Latin ones, each followed by that letter.
LOOKALIKES = ("аa еe оo рp сc уy хx іi ѕs јj һh ԁd ԛq ѡw вb кk мm нh тt гr пn "
              "αa εe οo ρp υu χx ιi κk νv τt ηn ωw βb ıi łl øo đd ɡg ʟl")
# Digits and signs that stand for letters.
DIGITS = "0o 1i 3e 4a 5s 7t @a"


def forms(word: str) -> list[str]:
    """The terms that a word matches: itself and its beginnings."""
    return [word, *[f"{word[:n]}*" for n in STEM_LENGTHS if n < len(word)]]


def folding() -> dict[int, str | None]:
    """Translation table from look-alike characters to plain lower-case letters; accents stay, as they tell words apart."""
    table: dict[int, str | None] = {}
    for start, stop in ((0x2460, 0x2500), (0xFF00, 0xFF60), (0x1D400, 0x1D800)):
        for code in range(start, stop):
            plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
            if plain.isascii() and plain.isalnum():
                table[code] = plain
    table |= {ord(x[0]): x[1] for x in f"{LOOKALIKES} {DIGITS}".split()}
    return table | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF), None)


def fold(text: str, table: dict[int, str | None]) -> str:
    """Fold a text; ``$`` stands for s only in front of a letter."""
    low = text.lower()
    if "$" in low:
        low = re.sub(r"\$(?=[^\W\d_])", "s", low)
    return low.translate(table)


def outside(hits: dict[int, float], spans: list[tuple[int, int]]) -> dict[int, float]:
    """The hits whose place lies in none of the spans (first, last); one walk over both in order."""
    spans, left, at, until = sorted(spans), {}, 0, -1
    for place in sorted(hits):
        while at < len(spans) and spans[at][0] <= place:
            until = max(until, spans[at][1])
            at += 1
        if place > until:
            left[place] = hits[place]
    return left


@dataclass
class Lexicon:
    """Term weights, phrases in which a term is harmless, and the two numbers of the probability curve."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float] = (-3.0, 2.0)
    table: dict[int, str | None] = field(default_factory=folding)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in {x.rstrip("*") for x in [*self.weights, *self.exceptions]}:
            found.add_word(phrase, phrase)
        if len(found):
            found.make_automaton()
        return found

    def density(self, automaton, text: str | None) -> float:
        """Summed weights of matches per thousand words; a word counts with its heaviest term."""
        if not text or not len(automaton):
            return 0.0
        folded = fold(text, self.table)
        hits: dict[int, float] = {}
        free = []
        for last, phrase in automaton.iter(folded):
            start = last + 1 - len(phrase)
            if start and folded[start - 1].isalnum():
                continue
            ended = not folded[last + 1:last + 2].isalnum()
            if ended and phrase in self.exceptions:
                free.append((start, last))
            if weight := self.weights.get(phrase if ended else f"{phrase}*"):
                hits[start] = max(weight, hits.get(start, 0.0))
        if free:
            hits = outside(hits, free)
        return 1000 * sum(hits.values()) / len(text.split()) if hits else 0.0


def probability(density, curve: tuple[float, float]):
    return 1 / (1 + np.exp(-(curve[0] + curve[1] * np.log1p(density))))


def fit_curve(density: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Logistic regression on the logarithm of the density, by Newton's method."""
    x = np.column_stack((np.ones(len(density)), np.log1p(density)))
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), x.T @ (toxic - p) - ridge * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, chosen by a hash of their key."""
    picked = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn terms, exception phrases and the probability curve from (text, toxic) rows.

    Every term with enough evidence enters the lexicon; the size of the sample
    bounds their number. Without toxic examples the lexicon is empty and every
    score is low.
    """
    table = folding()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(TERM.findall(fold(text.as_py(), table)))
                counts[toxic.as_py() == 1].update({form for word in words for form in forms(word)})
        terms = list(counts[1])  # a term that no toxic text holds can't enter the lexicon
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                                          pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "bad", "good"])

    candidates = {r.term for r in sample.mapInArrow(count_terms, "term string, bad long, good long")
                  .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                  .where((F.col("bad") >= MIN_DOCUMENTS) & (F.col("bad") >= MIN_SHARE / 2 * (F.col("bad") + F.col("good")))).collect()}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = ["", *TERM.findall(fold(text.as_py(), table)), ""]
                rows |= {(form, words[i - 1], words[i + 1], toxic.as_py() == 1) for i in range(1, len(words) - 1)
                         for form in forms(words[i]) if form in candidates}
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*sorted(rows))] if rows else
                                             [pa.array([], t) for t in (pa.string(),) * 3 + (pa.bool_(),)],
                                             ["term", "before", "after", "bad"])

    around = sample.mapInArrow(surroundings, "term string, before string, after string, bad boolean").distinct()
    evidence = {r.term: r for r in around.groupBy("term").agg(F.count_if("bad").alias("bad"),
                                                              F.count_if(~F.col("bad")).alias("good")).collect()}
    weights = {t: float(np.log((r.bad + 1) / (r.good + 1))) for t, r in evidence.items()
               if r.bad >= MIN_SURROUNDINGS and r.bad >= MIN_SHARE * (r.bad + r.good)}
    top = max(weights.values(), default=1.0)
    weights = {t: weights[t] / top for t in sorted(weights)}
    whole = sample.sparkSession.createDataFrame([(t,) for t in weights if not t.endswith("*")], "term string")
    phrases = (around.join(F.broadcast(whole), "term")
               .withColumn("phrase", F.explode(F.array(F.concat_ws(" ", "before", "term"), F.concat_ws(" ", "term", "after"))))
               .groupBy("phrase").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
               .where((F.col("bad") == 0) & (F.col("good") >= MIN_SURROUNDINGS)))
    lexicon = Lexicon(weights, frozenset(r.phrase for r in phrases.collect() if " " in r.phrase.strip()))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lexicon.density(automaton, x.as_py()) for x in batch["text"]], pa.float64()),
                 batch["toxic"].cast(pa.int32())], ["density", "toxic"])

    found = sample.mapInArrow(densities, "density double, toxic int").toPandas()
    if len(found) and found.toxic.nunique() > 1:
        lexicon.curve = fit_curve(found.density.to_numpy(), (found.toxic == 1).to_numpy(float))
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (probability) and ``predicted`` (0 or 1) to every document; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            density = np.array([lexicon.density(automaton, x.as_py()) for x in batch["text"]], float)
            score = probability(density, lexicon.curve)
            kept = [c for c in batch.schema.names if c not in ("score", "predicted")]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [
                pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*kept, "score", "predicted"])

    schema = documents.drop("score", "predicted").schema
    return documents.mapInArrow(run, schema.add("score", "double").add("predicted", "integer"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    lexicon = learn_lexicon(labelled_sample(documents, labels))
    return score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), lexicon).drop("text")
