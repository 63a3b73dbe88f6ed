"""Text embeddings learned from the corpus itself.

A text is the set of its words, each with a weight that falls with the share
of texts that hold the word. A truncated singular value decomposition of all
weighted texts finds the directions in which they differ most, so that words
that occur in the same texts point the same way. Texts on one topic come out
close even where they share few words.

Words are hashed into a fixed number of buckets. That bounds the model,
whatever the size of the corpus, and lets every word take part.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession

from ..session import cut_lineage

DIMENSIONS = 64
BUCKETS = 1 << 11
WORD = re.compile(r"[^\W_]+")
# The weight of a word that every text holds; it gives texts of such words alone a direction, too.
LEAST_WEIGHT = 0.05


def buckets_of(text: str, buckets: int) -> list[int]:
    """The distinct buckets of a text's words, in ascending order."""
    return sorted({zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets for word in set(WORD.findall(text.lower()))})


@dataclass(frozen=True)
class TopicEmbedder:
    """Turns texts into vectors: ``weights`` holds a number and ``axes`` a row of coordinates for each bucket of words."""

    weights: np.ndarray
    axes: np.ndarray

    def __call__(self, texts: list[str]) -> list[list[float] | None]:
        """One vector per text; a text without words has none."""
        return [self.vector(text) for text in texts]

    def vector(self, text: str) -> list[float] | None:
        held = buckets_of(text, len(self.weights))
        if not held:
            return None
        own = self.weights[held]
        return (own @ self.axes[held] / np.linalg.norm(own)).tolist()

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as a table (bucket, weight, axis), to be stored."""
        return spark.createDataFrame([(k, float(w), a.tolist()) for k, (w, a) in enumerate(zip(self.weights, self.axes))],
                                     "bucket int, weight double, axis array<double>")

    @classmethod
    def of_table(cls, table: DataFrame) -> TopicEmbedder:
        """The model that ``table`` stored."""
        rows = table.orderBy("bucket").toPandas()
        return cls(rows["weight"].to_numpy(float), np.vstack(rows["axis"].tolist()))


def learn_topics(texts: DataFrame, dimensions: int = DIMENSIONS, buckets: int = BUCKETS) -> TopicEmbedder:
    """Learn word weights and axes from the column ``text``; null texts and texts without words teach nothing.

    The driver receives one matrix of ``buckets`` x ``buckets`` numbers, how
    often two buckets occur together, and finds its main axes. Without texts
    all words weigh the same and each axis is one bucket.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"held": [[str(k) for k in buckets_of(text, buckets)] for text in batch["text"].dropna()]})

    # Null texts are left out in ``run``: a filter on them would make Spark work every text out a second time.
    held = cut_lineage(texts.select("text").mapInPandas(run, "held array<string>").where("size(held) > 0"))
    if held.isEmpty():
        return TopicEmbedder(np.ones(buckets), np.eye(buckets, dimensions))
    names = CountVectorizerModel.from_vocabulary([str(k) for k in range(buckets)], "held", "counts")
    counted = names.transform(held).select("counts")
    weights = IDF(inputCol="counts", outputCol="rare").fit(counted).idf.toArray() + LEAST_WEIGHT
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="weighted").transform(counted)
    unit = Normalizer(inputCol="weighted", outputCol="unit").transform(weighted).select("unit")
    together = RowMatrix(MLUtils.convertVectorColumnsFromML(unit, "unit"), numCols=buckets).computeGramianMatrix().toArray()
    _, axes = np.linalg.eigh(together)
    main = axes[:, ::-1][:, :dimensions]
    signs = np.sign(main[np.abs(main).argmax(axis=0), np.arange(main.shape[1])])
    return TopicEmbedder(weights, main * signs)
