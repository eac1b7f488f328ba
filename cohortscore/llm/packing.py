"""Pack token pieces into sequences of a fixed length by column generation.

The lengths of all pieces form a histogram of bounded size. A linear program
over packing patterns (how many pieces of each length class share a sequence)
is grown pattern by pattern: its dual prices value each class, and a knapsack
over those prices finds the pattern that would help most, until none does. The
pattern counts are rounded down, the few pieces left over are packed first fit,
and every piece takes its place by its rank within its length class.

Only the histogram reaches the driver; pieces are ranked, placed and laid out
by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import WordTable

SEQUENCE_TOKENS = 4096
#: Lengths are rounded up to a multiple of this for the linear program.
CLASS_TOKENS = 16
END_OF_DOCUMENT = 2

#: The word pattern of the tokenizer, for lower-case text.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Below this letter there are no combining marks and lower case has no exceptions.
_PLAIN_BELOW = "ɐ"


class WordTokenizer:
    """Ids of whole texts from a lower-casing byte-pair tokenizer file, word by word.

    Words of Latin letters go straight to the file's merges; all others through
    its whole pipeline.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.merges = self.whole.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))  # bytes without a printable character take the next free ones
        self.letters = {b: chr(b if b in printable else next(others)) for b in range(256)}
        self.parts = WordTable(lambda parts: [self._merge(p) for p in parts])
        self.words = WordTable(lambda words: [self._word(w) for w in words])

    def _merge(self, part: str) -> bytes:
        tokens = self.merges.tokenize(part.encode().decode("latin-1").translate(self.letters))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word and (max(word) >= _PLAIN_BELOW or "<|" in word or "İ" in word):
            return np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return self.parts.join(_WORD.findall(word.lower()))

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text, without special tokens."""
        return self.words.join(text.replace("\n", " ").split(" "))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """doc_id and the ids of the whole text with ``end_id`` after it; a null text is empty.

    Ids are little-endian unsigned 32-bit numbers. ``tokenizer_path`` must be
    readable on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [tokenizer.ids(t or "") + end for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def cut_pieces(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ids into pieces of ``length`` tokens and a last one with the rest.

    Returns doc_id, start, length, doc_tokens and the piece's ids.
    """
    n = F.length("ids") / 4
    start = F.explode(F.sequence(F.lit(0), (F.ceil(n / length) - 1).cast("int")))
    return (tokens.select("doc_id", "ids", n.cast("long").alias("doc_tokens"), start.alias("number"))
            .select("doc_id", (F.col("number").cast("long") * length).alias("start"), "doc_tokens",
                    F.substring("ids", F.col("number") * (4 * length) + 1, F.lit(4 * length)).alias("ids"))
            .withColumn("length", (F.length("ids") / 4).cast("long")))


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, dict[int, int]]:
    """The most valuable set of pieces that fits: dynamic programme over the room left."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = int(np.searchsorted(sizes, r, "right"))
        value[r] = value[r - 1]
        if fits:
            gains = value[r - sizes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > value[r] + 1e-12:
                value[r], choice[r] = gains[best], best
    pattern: dict[int, int] = {}
    r = room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[int(choice[r])] = pattern.get(int(choice[r]), 0) + 1
            r -= sizes[choice[r]]
    return float(value[room]), pattern


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, room: int,
                   max_columns: int = 4_000) -> list[tuple[int, dict[int, int]]]:
    """Patterns, each with how many sequences follow it, that together hold every piece.

    ``sizes`` are ascending and at most ``room``. Column generation ends when no
    pattern has a reduced cost, or after ``max_columns`` patterns; either way
    the plan is whole.
    """
    m = len(sizes)
    if not m:
        return []
    columns = [{i: int(room // sizes[i])} for i in range(m)]
    inverse = np.diag([1 / c[i] for i, c in enumerate(columns)])
    amounts = demand / np.array([c[i] for i, c in enumerate(columns)])
    for _ in range(max_columns):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, room)
        if worth <= 1 + 1e-7:
            break
        column = np.zeros(m)
        column[list(pattern)] = list(pattern.values())
        change = inverse @ column
        ratios = np.full(m, np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        amounts -= step * change
        amounts[leaves] = step
        np.maximum(amounts, 0, out=amounts)
        inverse[leaves] /= change[leaves]
        others = np.arange(m) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
        columns[leaves] = pattern
    plan, left = [], demand.astype(np.int64).copy()
    for column, amount in sorted(zip(columns, amounts), key=lambda x: -x[1]):
        times = min([int(amount + 1e-6), *(int(left[i] // k) for i, k in column.items())])
        if times > 0:
            plan.append((times, column))
            for i, k in column.items():
                left[i] -= times * k
    return plan + _first_fit(sizes, left, room)


def _first_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[int, dict[int, int]]]:
    """Fill one sequence after another with the longest pieces that still fit."""
    plan, left = [], left.copy()
    while left.any():
        free, pattern = room, {}
        for i in np.flatnonzero(left)[::-1]:
            if take := min(int(left[i]), int(free // sizes[i])):
                pattern[int(i)] = take
                free -= take * int(sizes[i])
        times = min(int(left[i] // k) for i, k in pattern.items())
        plan.append((times, pattern))
        for i, k in pattern.items():
            left[i] -= times * k
    return plan


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``pieces`` has doc_id, start and length (1 to ``sequence_tokens``); other
    columns stay. Adds sequence_id and offset; offsets of a sequence run from 0
    without gaps. Pieces that are alike in doc_id and start are each placed.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_class = F.ceil(F.col("length") / class_tokens)
    placed = pieces.withColumns({"_class": size_class.cast("int"),
                                 "_group": F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int")})
    counts = placed.groupBy("_class", "_group").agg(F.count("*").alias("n"))
    histogram = counts.groupBy("_class").agg(F.sum("n").alias("n")).orderBy("_class").toPandas()
    plan = plan_sequences(histogram["_class"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64),
                          sequence_tokens // class_tokens)
    seats, taken, sequence = [], dict.fromkeys(range(len(histogram)), 0), 0
    for times, pattern in plan:
        seat = 0
        for i, k in pattern.items():
            seats.append((int(histogram["_class"][i]), taken[i], taken[i] + times * k, k, sequence, seat))
            taken[i] += times * k
            seat += k
        sequence += times
    seats = spark.createDataFrame(
        seats, "_class int, _from long, _to long, _each long, _sequence long, _seat long")

    # Rank within a class: the pieces before this one's group, then those before it in the group.
    before = counts.select("_class", "_group", (F.sum("n").over(
        Window.partitionBy("_class").orderBy("_group")) - F.col("n")).alias("_before"))
    in_group = Window.partitionBy("_class", "_group").orderBy("doc_id", "start")
    ranked = (placed.withColumn("_rank", F.row_number().over(in_group) - 1)
              .join(before, ["_class", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The seats are bounded by the number of length classes, not by the pieces.
    nth = F.col("_rank") - F.col("_from")
    seated = (ranked.join(F.broadcast(seats), "_class")
              .where((nth >= 0) & (F.col("_rank") < F.col("_to")))
              .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
              .withColumn("_seat", F.col("_seat") + nth % F.col("_each")))
    in_sequence = Window.partitionBy("sequence_id").orderBy("_seat")
    return (seated.withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
