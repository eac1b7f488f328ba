"""Find stretches of text that repeat themselves over and over, and cut the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, that no neighbouring word extends, and that holds its smallest period at
least four times and at least six words. Language models and scrapers leave such
loops in text.

Periods are searched by octave, from a power of two up to the next. For each
octave a document is cut into tiles that overlap by several periods. A tile is
solved on its own: at every boundary (a multiple of the octave's least period) the
words that follow are looked up one period further on, and Z-functions over the
words around the boundary tell how far the repetition reaches to both sides. What
a tile finds is a fragment of a run; the fragments of a document and period are
brought together and those that overlap are stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import materialize

#: A tile holds this many words and the overlap; in high octaves eight times the least period.
TILE_WORDS = 4_096
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Texts are split and tiles handed on in batches of about so many bytes.
_BATCH_BYTES = 4_000_000


@F.arrow_udf(StringType())
def _without_cuts(text: pa.Array, kept: pa.Array, rest: pa.Array) -> pa.Array:
    """The words in the (start, end) pairs of ``kept`` and from ``rest`` on, joined by single spaces."""
    out = []
    for t, pairs, last in zip(text.cast(pa.binary()), kept.to_pylist(), rest.to_pylist()):
        words = t.as_py().split()
        if pairs is not None:
            words = [w for start, end in zip(pairs[::2], pairs[1::2]) for w in words[start:end]] + words[last:]
        out.append(b" ".join(words))
    return pa.array(out, pa.binary()).cast(pa.string())


def z_function(x: list) -> list[int]:
    """For each place in ``x``, how many items from there on equal those from the start on."""
    z = [len(x)] + [0] * (len(x) - 1)
    left = right = 0
    for i in range(1, len(x)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < len(x) and x[k] == x[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _window_codes(words: np.ndarray, width: int) -> np.ndarray:
    """One number for each ``width`` words in a row; ``width`` is a power of two."""
    codes, size = words, 1
    while size < width:
        if len(codes) <= size:
            return codes[:0]
        codes = codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + codes[size:]
        codes ^= codes >> np.uint64(29)
        codes *= np.uint64(0xBF58476D1CE4E5B9)
        size *= 2
    return codes


def tile_fragments(words: np.ndarray, starts: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Repetitions with a period from ``least`` up to twice that, in tiles of word numbers laid end to end.

    ``starts`` are the places where tiles begin, and the end of the last. Yields
    the tile's number, the period, and the first and last place (exclusive, from
    the tile's start) whose word comes again one period later. Repetitions of less
    than two least periods are left out.
    """
    codes = _window_codes(words, 2 * least)
    lengths = np.diff(starts)
    tile = np.repeat(np.arange(len(lengths)), lengths)[:len(codes)]
    place = np.arange(len(codes))
    within = place - starts[tile]
    boundary = place - least - within % least
    whole = (within >= least) & (place + 2 * least <= starts[tile + 1])
    hits = np.flatnonzero(whole & (codes == codes[np.maximum(boundary, 0)]))
    boundaries = boundary[hits]
    # Two periods at one boundary have a common divisor that is a period too: another octave's run.
    alone = np.ones(len(hits), bool)
    same = boundaries[1:] == boundaries[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    boundaries, periods = boundaries[alone], (hits - boundary[hits])[alone]
    order = np.lexsort((boundaries, periods, tile[boundaries]))
    boundaries, periods = boundaries[order], periods[order]
    follows = ((boundaries[1:] - boundaries[:-1] == least) & (periods[1:] == periods[:-1])
               & (tile[boundaries[1:]] == tile[boundaries[:-1]]))
    first = np.flatnonzero(np.r_[True, ~follows][:len(boundaries)])
    last = np.r_[first[1:] - 1, len(boundaries) - 1][:len(first)]
    for i, j in zip(first, last):
        number, period, a, b = int(tile[boundaries[i]]), int(periods[i]), int(boundaries[i]), int(boundaries[j])
        begin, end = int(starts[number]), int(starts[number + 1])
        ahead = z_function(words[b:min(b + period + 3 * least, end)].tolist())
        if any(ahead[p] >= period - p for p in range(1, period // 2 + 1) if period % p == 0):
            continue  # a smaller period, found in a lower octave
        behind = z_function(words[max(a - least, begin):a + period][::-1].tolist())
        back = behind[period] if len(behind) > period else 0
        yield number, period, a - back - begin, b + ahead[period] - begin


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles of each text, for every octave of periods that it has room for.

    ``words`` holds 32-bit numbers, the same for the same word of a text.
    """
    names = ["content", "least", "origin", "words"]
    for batch in batches:
        rows, size = [], 0
        for content, text in zip(batch["content"].to_pylist(), batch["text"].cast(pa.binary())):
            words = text.as_py().split()
            if len(words) < LEAST_WORDS:
                continue
            codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
            least = 1
            while least * LEAST_REPEATS <= len(codes):
                step = max(TILE_WORDS, 8 * least)
                for origin in range(0, len(codes), step):
                    rows.append((content, least, origin, codes[origin:origin + step + 6 * least].tobytes()))
                    size += len(rows[-1][-1])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows, size = [], 0
                least *= 2
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _in_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches again, cut where the values of ``column`` exceed the batch size."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(total // _BATCH_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches, "words"):
        least = batch["least"].to_numpy()
        origin = batch["origin"].to_numpy()
        found = []
        for octave in np.unique(least):
            rows = np.flatnonzero(least == octave)
            tiles = [tile.as_py() for tile in batch["words"].take(pa.array(rows))]
            starts = np.cumsum([0, *map(len, tiles)]) // 4
            codes = np.frombuffer(b"".join(tiles), np.int32).astype(np.uint64)
            for number, period, start, stop in tile_fragments(codes, starts, int(octave)):
                length = starts[number + 1] - starts[number]
                if stop - start >= (LEAST_REPEATS - 1) * period or start == 0 or stop + period == length:
                    row = int(rows[number])
                    found.append((row, period, origin[row] + start, origin[row] + stop))
        columns = np.array(found, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch["content"].take(pa.array(columns[0])), *map(pa.array, columns[1:])],
            ["content", "period", "start", "stop"])


def _stitched_runs(fragments: DataFrame) -> DataFrame:
    """content, start, length and period of whole runs; equal texts share their fragments."""
    in_order = Window.partitionBy("content", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    length = F.max("stop") - F.min("start") + F.col("period")
    return (fragments.distinct()
            .withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(in_order))
            .groupBy("content", "period", "run").agg(F.min("start").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), F.col("period") * LEAST_REPEATS))
            .select("content", "start", "length", "period"))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The documents with their runs, and their text with each run cut down to its first period.

    Adds ``runs``, an array of (start, period, length) in words, in that order, and
    ``collapsed``, the words that are left, joined by single spaces. Columns of
    these names are replaced, all others stay as they are. A null or empty text has
    no runs and an empty ``collapsed``; repeated rows and ids are each judged by
    their own text; an empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(text.cast("binary")))
    fragments = documents.select(content.alias("content"), text.alias("text")).mapInArrow(
        lambda batches: _solve_tiles(_cut_tiles(batches)), "content binary, period long, start long, stop long")
    runs = _stitched_runs(fragments)
    # The words between the cuts: where a cut begins beyond the furthest end of all cuts before it.
    cuts = runs.withColumns({"cut": F.col("start") + F.col("period"), "end": F.col("start") + F.col("length")})
    before = Window.partitionBy("content").orderBy("cut", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = cuts.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    gap = F.when(F.col("cut") > F.col("reached"), F.array("reached", "cut"))
    by_text = gaps.groupBy("content").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"),
        F.flatten(F.sort_array(F.collect_list(gap))).alias("kept"), F.max("end").alias("rest"))
    by_text = materialize(by_text, "periodic_runs")

    columns = [c for c in documents.columns if c not in ("runs", "collapsed")]
    rows = documents.select(F.struct(*columns).alias("row"), content.alias("content"), text.alias("text"))
    no_runs = F.array().cast(by_text.schema["runs"].dataType)
    return (rows.join(by_text, "content", "left")
            .select("row", F.coalesce("runs", no_runs).alias("runs"), _without_cuts("text", "kept", "rest").alias("collapsed"))
            .select("row.*", "runs", "collapsed"))
