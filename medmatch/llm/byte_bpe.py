"""Byte-level BPE by a shuffle of distinct pieces.

A text is split into pieces (a word with the space before it, a number, a run
of marks or white space). Each distinct piece of the corpus is encoded once.
Texts then look their pieces up: frequent ones in a table of bounded size,
the others by a join on the piece, after which their ids go back to the
text's key and into their positions. Decoding joins ids with the table of
token bytes.

Until its ids come together, a text travels as an outline: one number for
each piece, packed byte by byte.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import read_table, small_batches
from .vocabulary import frequent, word_counts

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARKS = tuple(".,;:!?)'\"")
COMMON_PIECES = 1 << 19  # held by every worker, about 100 MB; twice as many halve the rare pieces that travel
# The Unicode white-space characters, as a character class.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word with all white space before it. No piece reaches across such words.
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
HELD_WORDS = 200_000
# Where one of these occurs, white space may come in runs that pieces share, and only ``WORD`` cuts rightly.
MARK = "\0"
OTHER_WHITE = "\t\x0b\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))
LONG_RUNS = [a + b + c for a in " \n" for b in " \n" for c in " \n"]


def cut_words(text: str) -> list[str]:
    """Cut a text where no piece reaches across: before each space and line feed, or by ``WORD`` if white space comes in longer runs."""
    if text[-1:].isspace() or any(x in text for x in (MARK, *OTHER_WHITE, *LONG_RUNS)):
        return WORD.findall(text)
    return text.replace("\n", MARK + "\n").replace(" ", MARK + " ").split(MARK)


@dataclass(frozen=True)
class Tokenizer:
    """Ranks of the token byte strings, and the pattern that splits texts into pieces."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines)
            return cls({base64.b64decode(p[0]): int(p[1]) for p in pairs if p}, pattern)

    def splitter(self) -> Callable[[str], list[str]]:
        import regex

        # \s of the rank files' pattern means the Unicode white-space property.
        pattern = self.pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
        findall = regex.compile(pattern.replace(r"\S", r"\P{White_Space}")).findall
        if self.pattern != SPLIT_PATTERN:
            return findall

        def split(text: str) -> list[str]:
            """Most words are letters behind a space, maybe with a mark at their end; they need no pattern."""
            letters = text[1:] if text[:1] == " " else text
            if letters.isalpha():
                return [text]
            if letters[-1:] in END_MARKS and letters[:-1].isalpha():
                return [text[:-1], text[-1]]
            return findall(text)

        return split

    def encoder(self) -> Callable[[str], list[int]]:
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks,
                                 special_tokens={}).encode_ordinary

    @property
    def packing(self) -> str:
        """How ids are packed while they travel: in two bytes each if all fit."""
        return "<u2" if max(self.ranks.values(), default=0) < 1 << 16 else "<u4"

    def token_bytes(self) -> list[bytes]:
        table = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table


def piece_ids(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(word, n, ids) of every distinct piece; ids are packed as the tokenizer's ``packing`` says."""
    packing = tokenizer.packing

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = tokenizer.encoder()
        for batch in batches:
            ids = [encoded(x) for x in batch["word"].to_pylist()]
            packed = np.fromiter(chain.from_iterable(ids), packing)
            ends = np.cumsum([0, *map(len, ids)]) * packed.itemsize
            column = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], column], ["word", "n", "ids"])

    counts = word_counts(documents.select("text", F.lit(1).alias("weight")), cut_words, "string", tokenizer.splitter)
    return counts.mapInArrow(encode, "word string, n long, ids binary")


def text_numbers(text: str) -> tuple[int, int]:
    """95 bits that stand for a text: a 64-bit number to join on, and 31 more above 32 zero bits, where a place fits in."""
    digest = xxhash.xxh3_128_intdigest(text.encode("utf-8", "surrogatepass"))
    return (digest & ((1 << 64) - 1)) - (1 << 63), digest >> 97 << 32


class Outlines:
    """Turns texts into numbers of pieces: below ``COMMON_PIECES`` for common ones, above it the place among the text's rare ones."""

    def __init__(self, split: Callable[[str], list[str]], common: list[str]) -> None:
        numbers = np.arange(len(common), dtype="<u4").tobytes()
        self.split, self.common = split, dict(zip(common, (number for number, in struct.iter_unpack("4s", numbers))))
        # Words that are no common piece themselves; the others need not be held.
        self.words: dict[str, bytes] = {}
        self.mixed: dict[str, list] = {}  # words with a rare piece: numbers of common pieces, rare ones as text

    def learn(self, words: set[str]) -> None:
        if len(self.words) > HELD_WORDS:
            self.words.clear()
            self.mixed.clear()
        for word in words.difference(self.words):
            numbers = [self.common.get(piece, piece) for piece in self.split(word)]
            if str in map(type, numbers):
                self.mixed[word], self.words[word] = numbers, b""
            else:
                self.words[word] = b"".join(numbers)

    def rare(self, words: set[str]) -> tuple[dict[str, int], set[str]]:
        """The rare pieces of a text's distinct words with their places, in the order of the pieces, and the words that are no common piece."""
        own = words.difference(self.common)  # a common piece is not split further
        self.learn(own)
        mixed = filter(None, map(self.mixed.get, own))
        return {piece: k for k, piece in enumerate(sorted({x for numbers in mixed for x in numbers if type(x) is str}))}, own

    def of(self, text: str) -> bytes:
        """The packed numbers of a text."""
        found = cut_words(text)
        places, own = self.rare(set(found))
        numbers = {piece: (COMMON_PIECES + place).to_bytes(4, "little") for piece, place in places.items()}
        filled = {word: b"".join([numbers.get(x, x) for x in self.mixed[word]]) if word in self.mixed else self.words[word] for word in own}
        return b"".join(map(filled.get, found, map(self.common.get, found)))


def pack(numbers: bytes, packer: zstandard.ZstdCompressor) -> bytes:
    """Compress 32-bit numbers, all lowest bytes first, then the next ones."""
    return packer.compress(np.ascontiguousarray(np.frombuffer(numbers, np.uint8).reshape(-1, 4).T).tobytes())


def unpack(packed: bytes, unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
    planes = np.frombuffer(unpacker.decompress(packed), np.uint8).reshape(4, -1)
    return planes.T.copy("C").view("<u4").ravel()


def unpacked(values: pa.Array) -> list:
    """The values of an Arrow array as a list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def encode_texts(documents: DataFrame, tokenizer: Tokenizer, key: str = "doc_id") -> DataFrame:
    """(key, ids) of every document, ids packed as unsigned 32-bit little-endian numbers.

    Null and empty texts have no ids. Equal texts share their lookups;
    repeated rows come back repeated.
    """
    small_batches(documents.sparkSession)
    pieces = cut_lineage(piece_ids(documents, tokenizer))
    table = frequent(pieces, COMMON_PIECES).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    least = pc.min(table["n"]).as_py()  # every piece that is as frequent as this is in the table
    context = documents.sparkSession.sparkContext
    # Workers keep broadcast values while they wait for work, so these stay packed; each task unpacks its own.
    words_by_number = context.broadcast(table["word"].combine_chunks())
    ids_by_number = context.broadcast(table["ids"].combine_chunks())
    packing = tokenizer.packing

    def outlines_of_task() -> Outlines:
        return Outlines(tokenizer.splitter(), unpacked(words_by_number.value))

    def rare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outlines, seen = outlines_of_task(), set()
        for batch in batches:
            keys, places, words = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                own = text_numbers(text)
                if own not in seen:
                    seen.add(own)
                    rare, _ = outlines.rare(set(cut_words(text)))
                    keys += [own[0]] * len(rare)
                    places += [own[1] + place for place in rare.values()]
                    words += rare
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(places, pa.int64()),
                                              pa.array(words, pa.string())], ["text_key", "place", "word"])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outlines, packer = outlines_of_task(), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch["text"]]
            own = [text_numbers(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([x[0] for x in own], pa.int64()), pa.array([x[1] for x in own], pa.int64()),
                 pa.array([pack(outlines.of(x), packer) for x in texts], pa.binary())],
                ["key", "text_key", "first_place", "outline"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, ids = zstandard.ZstdDecompressor(), unpacked(ids_by_number.value) or [b""]
        for batch in batches:
            filled = []
            for packed, first_place, rare in zip(batch["outline"], batch["first_place"].to_pylist(), batch["rare"]):
                found = unpack(packed.as_py(), unpacker)
                rarely = np.nonzero(found >= COMMON_PIECES)[0].tolist()
                places = (found[rarely] - COMMON_PIECES).tolist()
                found[rarely] = 0
                parts = list(map(ids.__getitem__, found.tolist()))
                own = {x["place"]: x["ids"] for x in rare.as_py() or ()}
                for at, place in zip(rarely, places):
                    parts[at] = own[first_place + place]
                filled.append(np.frombuffer(b"".join(parts), packing).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(filled, pa.binary())], ["key", "ids"])

    rare = (documents.where("text is not null").select("text")
            .mapInArrow(rare_pieces, "text_key long, place long, word string")
            .join(pieces.where(F.lit(least is None) | (F.col("n") < least)).select("word", "ids"), "word")
            .select("text_key", "place", "ids")
            .repartition("text_key")  # single ids travel; arrays of one, made by a partial grouping, are larger
            .groupBy("text_key").agg(F.collect_set(F.struct("place", "ids")).alias("rare")))
    outlined = documents.select(F.col(f"`{key}`").alias("key"), "text")
    kind = outlined.schema["key"].dataType.simpleString()
    return (outlined.mapInArrow(outline, f"key {kind}, text_key long, first_place long, outline binary")
            .join(rare, "text_key", "left").select("key", "first_place", "outline", "rare")
            .mapInArrow(fill, f"key {kind}, ids binary").withColumnRenamed("key", key))


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for. Null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer.token_bytes()
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch["ids"]]
            kept = [c for c in batch.schema.names if c != "decoded"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(texts, pa.binary())], [*kept, "decoded"])

    return encoded.mapInArrow(run, encoded.drop("decoded").schema.add("decoded", "binary"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    tokenizer = Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
