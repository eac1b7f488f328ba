"""Find the phrases of two or three words that stand together more often than chance has it.

Each task reads its share of the texts and builds transducers: acyclic automata that
read up to three words and give how often they were seen. They are built from the
share's sorted n-grams, one arc after another, so phrases with the same beginning
share its arcs. Prefixes are dealt to parts by hash. A part's transducers are united
into one whose weights are their sums, and the weight of a prefix is the sum over all
that follow it. The counts of the parts into which a phrase can be cut are then looked
up among those of the other prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: What a transducer may hold before it is handed on, and the text bytes behind one part of the prefixes.
TRANSDUCER_WORDS, TRANSDUCER_NAMES = 2_000_000, 1_000_000
PART_BYTES = 12_000_000
#: Texts are taken apart in pieces of about so many bytes.
_PIECE_BYTES = 1_000_000
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b",,,,,,,,,, ")
_TRANSDUCER = ("lang string, part int, names array<binary>, first array<int>, first_at array<int>, second array<int>, "
               "second_at array<int>, third array<int>, weight array<int>")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, with a comma wherever no phrase may reach across."""
    text = text.lower().translate(_BREAKS)
    start = 0
    while start < len(text):
        end = text.find(b",", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end + 1
        yield text[start:end].replace(b",", b" , ").split()
        start = end


def sum_sorted(labels: list[np.ndarray], weights: np.ndarray, names: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct label triples in order, with the sums of their weights; labels are below ``names``."""
    pairs, pair = np.unique(labels[0].astype(np.int64) * names + labels[1], return_inverse=True)
    keys, where = np.unique(pair * names + labels[2], return_inverse=True)
    pair, third = np.divmod(keys, names)
    first, second = np.divmod(pairs[pair], names)
    return [first, second, third], np.bincount(where, weights, len(keys)).astype(np.int64)


def build_transducer(labels: list[np.ndarray], weights: np.ndarray) -> dict[str, np.ndarray]:
    """The automaton that reads exactly the given triples, which are distinct and sorted.

    ``first`` are the arcs that leave the start; arc i leads to the arcs
    ``first_at[i]`` to ``first_at[i + 1]`` of ``second``, and so on.
    """
    first, second, third = labels
    new_first = np.r_[True, first[1:] != first[:-1]][:len(first)]
    new_second = new_first | np.r_[True, second[1:] != second[:-1]][:len(first)]
    seconds = np.flatnonzero(new_second)
    firsts = np.flatnonzero(new_first[seconds])
    return {"first": first[seconds][firsts], "first_at": np.r_[firsts, len(seconds)],
            "second": second[seconds], "second_at": np.r_[seconds, len(third)], "third": third, "weight": weights}


def read_transducer(arcs: dict[str, np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The triples that an automaton reads, in order, with their weights."""
    first = np.repeat(arcs["first"], np.diff(arcs["first_at"]))
    widths = np.diff(arcs["second_at"])
    return [np.repeat(first, widths), np.repeat(arcs["second"], widths), arcs["third"]], arcs["weight"]


class _Share:
    """The words of one language in the order read; number 0 stands where no phrase may reach across."""

    def __init__(self):
        self.numbers, self.read, self.size = {b",": 0}, [], 0

    def add(self, words: list[bytes]) -> None:
        coded = pa.array([*words, b","], pa.binary()).dictionary_encode()
        known = [self.numbers.setdefault(w, len(self.numbers)) for w in coded.dictionary.to_pylist()]
        self.read.append(np.array(known, np.int32)[coded.indices.to_numpy()])
        self.size += len(words)

    def full(self) -> bool:
        return self.size >= TRANSDUCER_WORDS or len(self.numbers) >= TRANSDUCER_NAMES

    def transducers(self, lang: str, parts: int) -> Iterator[pa.RecordBatch]:
        """One transducer for each part of the prefixes.

        A word alone, followed by 0 twice, has all its occurrences as its weight; after
        two words comes the third, or 0 where none follows.
        """
        names = np.array(list(self.numbers), object)
        names[0] = b""
        order = np.argsort(names)
        rank = np.empty(len(names), np.int64)
        rank[order] = np.arange(len(names))
        names = names[order]
        read = np.concatenate([*(rank[r] for r in self.read), [0, 0]])
        first, second, third = read[:-2], read[1:-1], read[2:]
        phrases = (first > 0) & (second > 0)
        alone = np.bincount(first, minlength=len(names))
        alone[0] = 0
        seen = np.flatnonzero(alone)
        none = np.zeros(len(seen), np.int64)
        labels, weights = sum_sorted(
            [np.concatenate(pair) for pair in ((first[phrases], seen), (second[phrases], none), (third[phrases], none))],
            np.concatenate([np.ones(np.count_nonzero(phrases), np.int64), alone[seen]]), len(names))
        codes = pd.util.hash_array(names, categorize=False)
        part = (codes[labels[0]] * np.uint64(0x9E3779B97F4A7C15) + codes[labels[1]]) >> np.uint64(20)
        part = (part % np.uint64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        for rows in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
            if not len(rows):
                continue
            used, own = np.unique(np.concatenate([x[rows] for x in labels]), return_inverse=True)
            arcs = build_transducer(np.split(own, 3), weights[rows])
            columns = {"lang": pa.array([lang]), "part": pa.array([part[rows[0]]], pa.int32()),
                       "names": pa.array([list(names[used])], pa.list_(pa.binary()))}
            columns |= {k: pa.array([v.astype(np.int32)], pa.list_(pa.int32())) for k, v in arcs.items()}
            yield pa.RecordBatch.from_pydict(columns)


def shard_transducers(documents: DataFrame, parts: int) -> DataFrame:
    """Transducers of each task's share of the texts; ``documents`` has lang and text, neither null."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, _Share] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                for words in _words(text.as_py()):
                    share = shares.setdefault(lang, _Share())
                    share.add(words)
                    if share.full():
                        yield from shares.pop(lang).transducers(lang, parts)
        for lang, share in shares.items():
            yield from share.transducers(lang, parts)

    return documents.select("lang", "text").mapInArrow(build, _TRANSDUCER)


def count_phrases(transducers: DataFrame, min_count: int) -> DataFrame:
    """Unite the transducers of each part and read out all that occurs ``min_count`` times or more.

    Returns lang, a, b and c (the words; null beyond the phrase's end), n and
    ``head``, the count of a three-word phrase's first two words. A row without
    words has the number of all words in the part.
    """
    def unite(shards: pa.Table) -> pa.Table:
        coded = shards["names"].combine_chunks().flatten().dictionary_encode()
        names = coded.dictionary
        number = coded.indices.to_numpy().astype(np.int64)
        # The empty name stands for "no word"; it takes the number 0, and what had that takes its number.
        none = names.index(pa.scalar(b"", names.type)).as_py()
        if none > 0:
            number = np.where(number == none, 0, np.where(number == 0, none, number))
        swap = np.arange(len(names))
        swap[[0, max(none, 0)]] = swap[[max(none, 0), 0]]
        names = names.take(pa.array(swap))
        labels, weights, at = [], [], 0
        for row in range(len(shards)):
            arcs = {k: shards[k][row].values.to_numpy() for k in
                    ("first", "first_at", "second", "second_at", "third", "weight")}
            own = number[at:at + len(shards["names"][row])]
            at += len(own)
            triples, weight = read_transducer(arcs)
            labels.append([own[x] for x in triples])
            weights.append(weight)
        triples, weight = sum_sorted([np.concatenate(x) for x in zip(*labels)], np.concatenate(weights), len(names))
        arcs = build_transducer(triples, weight)
        first = np.repeat(arcs["first"], np.diff(arcs["first_at"]))
        prefix = np.add.reduceat(weight, arcs["second_at"][:-1])
        heads = np.repeat(prefix, np.diff(arcs["second_at"]))
        often = prefix >= min_count
        long = (weight >= min_count) & (triples[2] > 0)
        a, b = np.concatenate([first[often], triples[0][long]]), np.concatenate([arcs["second"][often], triples[1][long]])
        c = np.concatenate([np.zeros(np.count_nonzero(often), np.int64), triples[2][long]])
        words = int(prefix[arcs["second"] == 0].sum())

        def named(x: np.ndarray) -> pa.Array:
            return pa.concat_arrays([names.take(pa.array(x, mask=x == 0)), pa.nulls(1, pa.binary())])

        return pa.table({
            "lang": pa.array([shards["lang"][0].as_py()] * (len(a) + 1)), "a": named(a), "b": named(b), "c": named(c),
            "n": np.concatenate([prefix[often], weight[long], [words]]),
            "head": pa.array(np.concatenate([prefix[often], heads[long], [0]]))})

    return transducers.groupBy("lang", "part").applyInArrow(
        unite, "lang string, a binary, b binary, c binary, n long, head long")


def collocations(documents: DataFrame, min_count: int = 10, top: int = 2_000, covered_percent: int = 50) -> DataFrame:
    """The phrases of two or three words that hold together best, for each language.

    Letters A to Z count as lower case. Phrases lie between full stops, commas,
    semicolons, colons, exclamation and question marks and line breaks. A phrase that
    occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, give
    the lowest ``score``, a million times a * a / (l * r), rounded down; of equal cuts
    the first counts. Left out are phrases that occur less than ``min_count`` times,
    and those within a longer one that has ``covered_percent`` of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for
    the first ``top`` of each language: highest score first, then the more frequent,
    then by the phrase's bytes. A null lang is ``und``; null and empty texts have no
    phrases; repeated rows count each time; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text") != "")
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = 1 + size // PART_BYTES
    counted = materialize(count_phrases(shard_transducers(texts, parts), min_count), "phrase_counts")

    words = counted.where("a IS NOT NULL AND b IS NULL").select("lang", "a", "n")
    pairs = counted.where("b IS NOT NULL AND c IS NULL").select("lang", "a", "b", "n")
    totals = counted.where("a IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    triples = counted.where("c IS NOT NULL")

    # How often the most frequent longer phrase around each pair occurs.
    inside = triples.select("lang", "n", F.inline(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))))
    around = inside.groupBy("lang", "a", "b").agg(F.max("n").alias("longer"))
    open_pairs = (pairs.join(around, ["lang", "a", "b"], "left")
                  .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
                  .select("lang", "a", "b", F.lit(None).cast("binary").alias("c"), F.col("n").alias("count"),
                          F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail")))
    tails = pairs.select("lang", F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("tail"))
    phrases = open_pairs.unionByName(
        triples.withColumnRenamed("n", "count").join(tails, ["lang", "b", "c"]))
    phrases = (phrases.withColumn("last", F.coalesce("c", "b"))
               .join(words.select("lang", "a", F.col("n").alias("first_n")), ["lang", "a"])
               .join(words.select("lang", F.col("a").alias("last"), F.col("n").alias("last_n")), ["lang", "last"]))

    def cut(after: int, left: str, right: str):
        """Null where a side is null; decimals hold the products exactly."""
        score = F.expr(f"(CAST(count AS DECIMAL(19, 0)) * count * 1000000) DIV (CAST({left} AS DECIMAL(19, 0)) * {right})")
        return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(), F.struct(
            score.alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r")))

    cuts = F.when(F.col("c").isNull(), cut(1, "first_n", "last_n")).otherwise(
        F.least(cut(1, "first_n", "tail"), cut(2, "head", "last_n")))
    text = F.concat_ws(" ", *(F.col(w).cast("string") for w in "abc"))
    scored = phrases.select("lang", text.alias("phrase"), F.col("count").alias("a"), cuts.alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
