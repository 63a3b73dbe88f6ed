"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Every line is judged on its own by three rules:

* punctuation: it ends like a sentence and is not crowded with marks;
* navigation: it is not a row of menu entries between separators;
* boilerplate: it is no short notice with a stock phrase, such as a licence line, and no short
  line that recurs over many documents of the corpus.

White space around a line and the width of its gaps do not matter to the rules.

A document is rejected when the failing lines hold more than ``MAX_LOSS`` of
its characters. All of it runs as built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import WORD_PATTERN, let, read_table, words_of

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?.,;:=_~^@+/\\{}[]()\"»·"
SEPARATORS = "|»·"
# Characters that end a sentence in any script, by Unicode's Sentence_Terminal property, below U+10000.
SENTENCE_MARKS = ("!.?\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u104A\u104B\u1362\u1367\u1368"
                  "\u166E\u1735\u1736\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F"
                  "\u203C\u203D\u2047-\u2049\u2E2E\u2E3C\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F"
                  "\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61")
LINE_END = f"[{SENTENCE_MARKS}…:;]"
CLOSERS = "\"'»”’」』）)]"
NOTICES = ("all rights reserved", "licensed under", "released under the", "copyright", "uses cookies", "use cookies",
           "accept cookies", "cookie policy", "cookie settings", "privacy policy", "terms of use", "terms of service",
           "enable javascript", "subscribe to", "sign up for", "log in to")
NOTICE_WORDS = 40
# A line recurs if it stands in this many different surroundings, and in this share of all documents.
RECURRING_LEAST = 20
RECURRING_SHARE = 0.001
MAX_LOSS = 0.5
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def only(text: Column, characters: str) -> Column:
    """What is left of ``text`` when all but ``characters`` is taken out."""
    return F.regexp_replace(text, "[^" + re.sub(r"([\\\[\]&^-])", r"\\\1", characters) + "]+", "")


def is_blank(text: Column) -> Column:
    return ~text.rlike(WORD_PATTERN)


def line_hash(tidy: Column) -> Column:
    return F.xxhash64(F.lower(tidy))


def recurring_lines(documents: DataFrame, least: int = RECURRING_LEAST, share: float = RECURRING_SHARE) -> list[int]:
    """Hashes of the short lines that recur over many documents, learned from all of them.

    A line counts once for each line that it follows, and once for each text.
    So neither copies of one document nor repetition inside a text make
    boilerplate. No more lines than the mean number of lines per document,
    divided by ``share``, can recur; that bounds the list.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.array_join(words_of(x), " ")), lambda x: x != "")
    placed = let(lines, lambda all_lines: F.transform(all_lines, lambda x, i: F.struct(
        line_hash(x).alias("line"), line_hash(F.coalesce(F.get(all_lines, i - 1), F.lit(""))).alias("before"),
        (F.length(x) - F.length(F.replace(x, F.lit(" "))) < NOTICE_WORDS).alias("short"))))
    seen = (documents.where("text is not null").select(F.xxhash64("text").alias("document"), F.inline(placed)).where("short")
            .groupBy("line", "before").agg(F.min("document").alias("document"))
            .groupBy("line").agg(F.countDistinct("document").alias("n")))
    enough = max(least, share * documents.count())
    return sorted(r.line for r in seen.where(F.col("n") >= enough).select("line").collect())


def line_passes(line: Column, recurring: Sequence[int] = ()) -> Column:
    """Whether a line passes the three rules; a blank line does. ``recurring`` lists the hashes of boilerplate lines."""
    def rules(words: Column) -> Column:
        n_words = F.size(words)
        return let(F.array_join(words, " "), lambda tidy: (
            F.substring(F.rtrim(tidy, F.lit(CLOSERS)), -1, 1).rlike(LINE_END)
            & let(only(tidy, MARKS), lambda marks: (F.length(marks) <= 3 + n_words / 2)
                  & (F.length(only(marks, SEPARATORS)) < F.greatest(F.lit(2), n_words / 8)))
            & ~((n_words <= NOTICE_WORDS) & let(F.lower(tidy), lambda low: reduce(
                Column.__or__, [F.contains(low, F.lit(notice)) for notice in NOTICES])))
            & ~line_hash(tidy).isin(list(recurring))))
    return is_blank(line) | let(words_of(line), rules)


def clean_lines(text: Column, recurring: Sequence[int] = ()) -> Column:
    """The text without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: line_passes(line, recurring)), "\n")


def keeps_enough(text: Column, recurring: Sequence[int] = (), max_loss: float = MAX_LOSS) -> Column:
    """Whether the lines that pass hold enough of the text; null and blank texts do not."""
    return F.coalesce(let(clean_lines(text, recurring), lambda left: (
        ~is_blank(left) & (F.length(left) >= F.length(text) * (1 - max_loss)))), F.lit(False))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: ~is_blank(x))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def window_hashes(words: Column, window: int = WINDOW) -> Column:
    """A 64-bit hash of every window of ``window`` words, by its first word."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return F.when(F.size(words) <= window, F.array().cast("array<bigint>")).otherwise(
        let(F.transform(words, lambda x: F.xxhash64(x)), hashes))


def sorted_windows(hashes: Column) -> Column:
    """Window numbers of a text with repeated windows, in the order of their hashes; else empty.

    The low bits of each hash make room for its window number, so that one
    sort of plain numbers brings equal windows together.
    """
    room = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes) + 1))).cast("long")
    keys = let(room, lambda r: F.transform(hashes, lambda h, i: h - F.pmod(h, r) + i))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.array().cast("array<bigint>")).otherwise(
        let(F.struct(room.alias("room"), F.sort_array(keys).alias("keys")),
            lambda x: F.transform(x["keys"], lambda key: F.pmod(key, x["room"]))))


def repeated_words(hashes: Column, order: Column, window: int = WINDOW) -> Column:
    """Words inside windows that occur twice or more in the text.

    ``hashes`` and ``order`` are the columns made by ``window_hashes`` and ``sorted_windows``.
    """
    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get(hashes, i.cast("int")) == F.get(hashes, j.cast("int")), F.lit(False))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    found = F.filter(order, lambda x, k: same(x, F.get(order, k - 1)) | same(x, F.get(order, k + 1)))
    return let(F.sort_array(found), covered)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, folder, "documents")
    recurring = recurring_lines(documents)
    counted = (documents
               .select("doc_id", "text", words_of(F.col("text")).alias("words"))
               .withColumn("hashes", window_hashes(F.col("words")))
               .withColumn("order", sorted_windows(F.col("hashes")))
               .select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.length(only(text, SYMBOLS)).cast("long").alias("n_symbols"),
                       repeated_lines(F.col("text")).alias("n_dup_lines"),
                       repeated_words(F.col("hashes"), F.col("order")).alias("n_repeat_words"),
                       keeps_enough(F.col("text"), recurring).alias("enough")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & F.col("enough")).alias("kept"))
