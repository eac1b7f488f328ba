"""Delete later copies of repeated runs of lines.

A line goes when it lies in a run of lines that is long enough to be no chance
and also stands earlier in the corpus. Every such run is covered by its shortest
parts that are still long enough: for each line the one that starts with it, and
the one that ends with it. So only those parts are hashed and compared, and
their number is at most twice that of the lines, however long the copied runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .columns import own_prefix
from .rolling import BYTE_CODES, PrefixHash, mix, text_slices, word_bounds

#: Shorter runs are no copies but the same few words by chance.
LEAST_WORDS = 5
#: So many bytes of letters and digits count for a word, as not all scripts set words apart: three Chinese characters.
WORD_BYTES = 8
LETTERS = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def _shortest_runs(data: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Hash, row, first line and number of lines of the shortest runs that are long enough."""
    breaks = np.flatnonzero(data == 10) + 1
    # A text's first line starts at its bound, also where the text before it is empty or ends with a line feed.
    row = np.concatenate((np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks - 1, "right") - 1))
    start = np.concatenate((bounds[:-1], breaks))
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    first = np.searchsorted(row, np.arange(len(bounds)))  # line of each text, and the end
    last = np.append(row[1:] != row[:-1], True)
    end = np.where(last, bounds[row + 1], np.append(start[1:], 0) - 1)
    line = np.arange(len(row))
    ahead, behind = np.full(len(row), len(row) + 1), np.full(len(row), -1)
    for size, least in _sizes(data, bounds, start, least_words):
        ahead = np.minimum(ahead, np.searchsorted(size, size[:-1] + least))
        behind = np.maximum(behind, np.searchsorted(size, size[1:] - least, "right") - 1)
    forth, back = ahead <= first[row + 1], behind >= first[row]
    runs = np.unique(np.concatenate((np.stack((line[forth], ahead[forth]), 1), np.stack((behind[back], line[back] + 1), 1))), axis=0)
    a, b = runs[:, 0], runs[:, 1]
    return PrefixHash(BYTE_CODES[data]).between(start[a], end[b - 1]), row[a], a - first[row[a]], b - a


def _sizes(data: np.ndarray, bounds: np.ndarray, start: np.ndarray, least_words: int) -> list[tuple[np.ndarray, int]]:
    """Measures of a run, each as its running total at the line starts and the end, with the least that is enough."""
    at = np.append(start, len(data))
    letters = np.append(0, np.cumsum(LETTERS[data]))
    return [(np.searchsorted(word_bounds(data, bounds)[0], at), least_words), (letters[at], least_words * WORD_BYTES)]


def _version(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, version, line and lines: runs of lines that stand earlier in the corpus too.

    Lines count from 0. Documents are in the order of doc_id. Rows with the same
    id and text are one document; different texts of one id are documents of their
    own, told apart by ``version``. A run needs ``least_words`` words, or letters
    for as many. Longer runs are covered by overlapping ones.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, data, bounds in text_slices(batch["text"]):
                run, row, line, lines = _shortest_runs(data, bounds, least_words)
                found.append((run, first + row, line, lines))
            if not found:
                continue
            run, row, line, lines = map(np.concatenate, zip(*found))
            doc, version = (batch[c].to_numpy()[row] for c in ("doc_id", "version"))
            order = np.lexsort((line, version, doc, run))
            run, doc, version, line, lines = (x[order] for x in (run, doc, version, line, lines))
            at = np.arange(len(run))
            head = np.maximum.accumulate(np.where(np.append(True, run[1:] != run[:-1])[:len(run)], at, 0))
            repeats = (doc != doc[head]) | (version != version[head]) | (line != line[head])
            # A run with many copies is sent on once per batch; the others get keys that spread them.
            key = np.where(repeats, mix(run + (doc + line).astype(np.uint64)), run)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(doc), pa.array(version), pa.array(line.astype(np.int32)),
                 pa.array(lines.astype(np.int32)), pa.array(repeats)],
                ["run", "doc_id", "version", "line", "lines", "repeats"])

    runs = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), _version(F.col("text")).alias("version"), "text").mapInArrow(
            find, "run long, doc_id long, version long, line int, lines int, repeats boolean")
    place = F.when(~F.col("repeats"), F.struct("doc_id", "version", "line"))
    return (runs.withColumn("first", F.min(place).over(Window.partitionBy("run")))
            .where(F.col("repeats") | (place > F.col("first"))).select("doc_id", "version", "line", "lines"))


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
    """The texts without the runs of lines that start and count as given."""
    out = []
    for text, first, many in zip(texts.to_pylist(), starts.to_pylist(), counts.to_pylist()):
        if first is not None:
            lines = text.split("\n")
            gone = bytearray(len(lines))
            for start, n in zip(first, many):
                gone[start:start + n] = b"\1" * n
            text = "\n".join(line for line, dead in zip(lines, gone) if not dead)
        out.append(text)
    return pa.array(out, pa.string())


def delete_repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs of lines; all columns and rows stay.

    A text that loses all its lines becomes empty. Null texts and rows without an
    id stay as they are, and rows that repeat a document as a whole are cut like
    it. Adds ``lines_deleted``.
    """
    own = own_prefix(documents)
    runs = repeated_runs(documents, least_words).groupBy("doc_id", "version").agg(
        F.collect_list("line").alias(f"{own}starts"), F.collect_list("lines").alias(f"{own}counts"))
    joined = documents.join(runs.withColumnsRenamed({"doc_id": f"{own}id", "version": f"{own}version"}), (
        F.col("doc_id") == F.col(f"{own}id")) & (_version(F.col("text")) == F.col(f"{own}version")), "left")
    kept = _without_lines("text", f"{own}starts", f"{own}counts")
    lines = F.flatten(F.zip_with(f"{own}starts", f"{own}counts", lambda start, n: F.sequence(start, start + n - 1)))
    rows = joined.select(*(F.col(c) for c in documents.columns if c != "lines_deleted"),
                         F.when(F.col(f"{own}id").isNull(), F.col("text")).otherwise(kept).alias(f"{own}kept"),
                         F.when(lines.isNotNull(), F.size(F.array_distinct(lines))).otherwise(0).cast("long")
                         .alias(f"{own}deleted"))
    return (rows.withColumn("lines_deleted", F.col(f"{own}deleted")).withColumn("text", F.col(f"{own}kept"))
            .select(*(c for c in documents.columns if c != "lines_deleted"), "lines_deleted"))
