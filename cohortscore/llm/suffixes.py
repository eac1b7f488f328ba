"""Remove passages that repeat an earlier part of the corpus, found with suffix arrays.

A passage repeats when a string of ``length`` bytes also starts earlier: in a
document with a smaller id, or further up in the same one. All such strings are
found, wherever they begin, in three steps:

1. Every string of that length holds one landmark, its lowest-hashed n-gram, so
   equal strings have equal landmarks at equal places. Neighbouring strings with
   the same landmark form a stretch, and stretches meet by landmark.
2. A stretch that is equal to an earlier one repeats as a whole.
3. Stretches that share a landmark but differ may still share strings, as where a
   copied passage ends. Those that share nearly a whole string go into suffix
   arrays, where equal strings lie next to each other. A landmark with more
   stretches than one task should hold, as at the edges of a passage that was
   pasted into many documents, has its strings dealt out by their hashes.

Only stretches, not texts, are shuffled in the first two steps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .columns import former_ids, one_text_per_id
from .rolling import BYTE_CODES, PrefixHash, mix, text_slices, whole_groups

LENGTH = 100
LANDMARK_BYTES = 32
#: Strings whose landmark offsets fall into one block of this size are compared together.
BLOCK = 8
#: Bytes of text per suffix array, and the most for stretches that all share one core.
ARRAY_BYTES, LARGEST_ARRAY_BYTES = 1 << 16, 1 << 20
#: Most stretches of one landmark that are compared in one task.
CROWDED = 1_000


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in order, in linear time by grouping.

    ``text`` ends with a symbol that is smaller than all others. Suffixes are
    grouped by their longest Lyndon prefix: the groups are taken from the highest
    down, and each hands its prefix on to the nearest previous suffix in a lower
    group, which moves up within that group's place. Once all groups stand, the
    suffixes of a group are in the order of what follows their prefixes, so one
    pass from the smallest suffix on puts every suffix in its final place.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n  # of each suffix in order
    group = [0] * n  # where its group starts
    size = [0] * n  # of the group that starts here
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1

    previous = [-1] * n  # nearest suffix to the left in a lower group
    end = n
    while end:
        start = group[order[end - 1]]
        counts: Counter[int] | dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                counts[j] = counts.get(j, 0) + 1
        end = start
        if not counts:
            continue
        # Those that were handed the prefix more often stand higher; they leave their groups first.
        moving: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in counts.items():
            moving[-times, group[j]].append(j)
        for (_, old), members in sorted(moving.items()) if len(moving) > 1 else moving.items():
            if len(members) == size[old]:
                continue  # the whole group takes the longer prefix where it stands
            size[old] -= len(members)
            new = old + size[old]
            size[new] = len(members)
            for k, j in enumerate(members, new):
                other, at = order[k], place[j]
                order[at], place[other] = other, at
                order[k], place[j] = j, k
            for j in members:
                group[j] = new

    result, free, done = [0] * n, list(range(n)), [False] * n
    result[0] = n - 1
    done[n - 1] = True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not done[j]:
            result[free[group[j]]] = j
            free[group[j]] += 1
            done[j] = True
            j = previous[j]
    return result


def stretches(documents: DataFrame, length: int = LENGTH, landmark: int = LANDMARK_BYTES) -> DataFrame:
    """All strings of ``length`` bytes, as stretches of neighbours with the same landmark.

    Returns landmark and content (hashes), doc_id, start (of the first string),
    strings (how many), lead (from the first string's start to the landmark) and repeats: true where an equal stretch stands earlier in
    the same batch of rows, so that a stretch with many copies is sent on once
    per batch.
    """
    window = length - landmark + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = [_stretches(first, data, bounds, length, landmark, window)
                     for first, data, bounds in text_slices(batch["text"]) if len(data) >= length]
            if not found:
                continue
            key, content, row, start, strings, lead = map(np.concatenate, zip(*found))
            in_order = np.lexsort((start, ids[row], content))
            same = np.concatenate(([False], content[in_order][1:] == content[in_order][:-1]))
            head = in_order[np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))]
            later = (ids[row[in_order]] != ids[row[head]]) | (start[in_order] != start[head])
            repeats = np.zeros(len(same), bool)
            repeats[in_order] = same & later
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(repeats, mix(content + start.astype(np.uint64)), key).view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(ids[row]), pa.array(start.astype(np.int32)),
                 pa.array(strings.astype(np.int16)), pa.array(lead.astype(np.int16)), pa.array(repeats)],
                ["landmark", "content", "doc_id", "start", "strings", "lead", "repeats"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        find, "landmark long, content long, doc_id long, start int, strings short, lead short, repeats boolean")


def _stretches(first: int, data: np.ndarray, bounds: np.ndarray, length: int, landmark: int,
               window: int) -> tuple[np.ndarray, ...]:
    """Landmark, content, row, start, number of strings and lead of each stretch of a slice of texts."""
    hashed = PrefixHash(BYTE_CODES[data])
    grams = hashed.grams(landmark)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    # The position in the low bits makes the first of equal n-grams the lowest, wherever the string stands.
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    blocks = -(-len(ranked) // window)
    padded = np.full(blocks * window, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranked)] = ranked
    padded = padded.reshape(blocks, window)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    lowest = (np.minimum(behind[:n], ahead[window - 1:window - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))
              ).astype(np.int64)
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    begins = np.arange(len(row)) + np.repeat(
        bounds[:-1] - np.concatenate(([0], np.cumsum(np.maximum(sizes - length + 1, 0))[:-1])),
        np.maximum(sizes - length + 1, 0))
    mark = lowest[begins]
    cut = np.flatnonzero(np.concatenate(([True], (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])))[:len(row)])
    strings = np.diff(np.append(cut, len(row)))
    start, mark, row = begins[cut], mark[cut], row[cut]
    content = mix(hashed.between(start, start + strings + length - 1) + (mark - start).astype(np.uint64))
    return grams[mark], content, first + row, start - bounds[row], strings, mark - start


SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _later_strings(group: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans of the strings that are not at the earliest place of their group of equal ones."""
    by_place = np.lexsort((place, doc, group))
    group, doc, place = group[by_place], doc[by_place], place[by_place]
    new = np.concatenate(([True], group[1:] != group[:-1]))[:len(group)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0)) if len(group) else by_place
    later = (doc != doc[head]) | (place != place[head])
    doc, place = doc[later], place[later]
    by_place = np.lexsort((place, doc))
    doc, place = doc[by_place], place[by_place]
    new = np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(place) > 1)))[:len(doc)]
    last = np.append(new[1:], True)[:len(doc)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[new].astype(np.int64)), pa.array(place[new].astype(np.int32)),
         pa.array((place[last] + length).astype(np.int32))], schema=SPANS)


def _equal_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, offset and group of every string of ``length`` bytes, read from one suffix array."""
    symbols: list[int] = []
    for text in texts:
        symbols.extend([b + 2 for b in text])
        symbols.append(1)
    symbols.append(0)
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    order = np.array(suffix_array(symbols))
    which = np.maximum(np.searchsorted(begin, order, "right") - 1, 0)
    whole = order + length < begin[which] + sizes[which]
    order, which = order[whole], which[whole]
    views = np.lib.stride_tricks.sliding_window_view(np.array(symbols, np.int16), length)
    new = [np.array([True])]
    for i in range(0, len(order) - 1, 4096):
        rows = views[order[i:i + 4097]]
        new.append((rows[1:] != rows[:-1]).any(axis=1))
    return which, order - begin[which], np.cumsum(np.concatenate(new))[:len(order)]


def compare_stretches(rows: pa.Table, length: int = LENGTH) -> Iterator[pa.RecordBatch]:
    """Spans of the strings in these stretches that stand earlier in another one.

    ``rows`` has doc_id, start, lead and text and holds all stretches of each of
    its landmarks. Strings are taken in blocks by the place of their landmark.
    What all strings of a block share is its core; only blocks with equal cores
    can share strings.
    """
    texts = rows["text"].combine_chunks()
    doc, start, lead = (rows[c].to_numpy() for c in ("doc_id", "start", "lead"))
    (_, data, bounds), = text_slices(texts, limit=1 << 40)
    hashed = PrefixHash(BYTE_CODES[data])
    strings = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(rows)), strings)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    block = (lead[row] - offset) // BLOCK
    first = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(block) != 0))))
    count = np.diff(np.append(first, len(row)))
    row, offset, block = row[first], offset[first], block[first].astype(np.int64)
    begin = bounds[row] + offset
    ahead = (lead[row] - offset).astype(np.uint64)
    shared = bounds[row] + lead[row] - block * BLOCK
    core = hashed.between(shared, shared + length - BLOCK + 1) + mix(block.astype(np.uint64))
    content = hashed.between(begin, begin + count + length - 1) + mix(ahead)
    place = start[row] + offset
    # Equal blocks: all but the earliest repeat as a whole, and one stands for them below.
    order = np.lexsort((place, doc[row], content, core))
    new = np.concatenate(([True], content[order][1:] != content[order][:-1]))
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = (doc[row[order]] != doc[row[head]]) | (place[order] != place[head])
    again = order[later]
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[row[again]]), pa.array(place[again].astype(np.int32)),
         pa.array((place[again] + count[again] + length - 1).astype(np.int32))], schema=SPANS)
    heads = order[new]
    cuts = np.flatnonzero(np.concatenate(([True], core[heads][1:] != core[heads][:-1], [True])))
    batch: list[int] = []

    def solve(members: np.ndarray) -> pa.RecordBatch:
        own = [data[begin[m]:begin[m] + count[m] + length - 1].tobytes() for m in members]
        if sum(map(len, own)) > LARGEST_ARRAY_BYTES:  # one hot core: its strings are grouped by their hashes
            which = np.repeat(np.arange(len(members)), count[members])
            at = np.arange(len(which)) - np.repeat(np.cumsum(count[members]) - count[members], count[members])
            group = hashed.between(begin[members][which] + at, begin[members][which] + at + length)
        else:
            which, at, group = _equal_strings(own, length)
        return _later_strings(group, doc[row[members]][which], place[members][which] + at, length)

    size = 0
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            if batch and size + (b - a) * length > ARRAY_BYTES:
                yield solve(np.array(batch))
                batch, size = [], 0
            batch.extend(heads[a:b])
            size += (b - a) * length
    if batch:
        yield solve(np.array(batch))


def _crowded_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of the strings in these stretches that stand earlier in another one, whatever their number.

    Each batch of stretches settles its own repeats and sends on the earliest
    place of each string, so a string with many copies has one row per batch.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch["text"], limit=1 << 40):
                strings = np.diff(bounds) - length + 1
                row = np.repeat(np.arange(len(strings)), strings)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                begin = bounds[row] + offset
                string = PrefixHash(BYTE_CODES[data]).between(begin, begin + length)
                doc, start = (batch[c].to_numpy()[first + row] for c in ("doc_id", "start"))
                place = start + offset
                later = _later_strings(string, doc, place, length)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(later), pa.int64()), *later.columns],
                                                 ["string", *SPANS.names])
                order = np.lexsort((place, doc, string))
                heads = order[np.concatenate(([True], string[order][1:] != string[order][:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(string[heads].view(np.int64)), pa.array(doc[heads]), pa.array(place[heads].astype(np.int32)),
                     pa.array((place[heads] + length).astype(np.int32))], ["string", *SPANS.names])

    found = materialize(texts.select("doc_id", "start", "text").mapInArrow(
        find, "string long, doc_id long, start int, end int"), "crowded_strings")
    place = F.struct("doc_id", "start")
    later = (found.where("string IS NOT NULL").withColumn("first", F.min(place).over(Window.partitionBy("string")))
             .where(place > F.col("first")))
    return found.where("string IS NULL").select(*SPANS.names).unionByName(later.select(*SPANS.names))


def repeated_spans(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """doc_id, start and end (bytes) of passages that repeat earlier ones; spans may overlap.

    Landmarks with more than ``crowded`` stretches are spread over many tasks.
    """
    found = stretches(documents, length)
    place = F.struct("doc_id", "start")
    alike, marked = Window.partitionBy("landmark", "content"), Window.partitionBy("landmark")
    settled = materialize(
        found.withColumn("first", F.min(place).over(alike))
        .withColumn("one", F.min("content").over(marked) == F.max("content").over(marked))
        .withColumn("crowded", F.count("*").over(marked) > crowded)
        .withColumn("repeats", F.col("repeats") | (place > F.col("first")))
        .where(F.col("repeats") | ~F.col("one"))
        .select("landmark", "doc_id", "start", "strings", "lead", "repeats", "crowded"), "repeated_stretches")
    whole = settled.where("repeats").select(
        "doc_id", "start", (F.col("start") + F.col("strings") + F.lit(length - 1)).cast("int").alias("end"))
    open_ones = settled.where("NOT repeats").drop("repeats")

    def texts(some: DataFrame) -> DataFrame:
        return (documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                .join(some, "doc_id")
                .select("landmark", "doc_id", "start", "lead", F.substring(
                    "text", F.col("start") + 1, F.col("strings") + F.lit(length - 1)).alias("text")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "landmark"):
            yield from compare_stretches(table, length)

    shared = (texts(open_ones.where("NOT crowded")).repartition("landmark").sortWithinPartitions("landmark")
              .mapInArrow(compare, "doc_id long, start int, end int"))
    spans = whole.unionByName(shared)
    many = open_ones.where("crowded")
    return spans if many.isEmpty() else spans.unionByName(_crowded_spans(texts(many), length))


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Documents are ordered by doc_id; strings are judged on the input, not on what
    is left. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes)
    and kept, the bytes that remain. A null text is empty; rows without an id are
    left out. Rows with the same id and text are one document; different texts of
    one id are documents of their own.
    """
    documents, ids = one_text_per_id(documents.where("doc_id IS NOT NULL").select("doc_id", "text"))
    spans = repeated_spans(documents, length, crowded).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                text = text.as_py()
                if not starts.is_valid:
                    kept.append(text), removed.append(0), runs.append(0)
                    continue
                depth = np.zeros(len(text) + 1, np.int32)
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, ends.values.to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in kept], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_kept", "n_removed", "n_spans", "kept"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = (texts.join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_kept long, n_removed long, n_spans long, kept binary")
            .select("doc_id", (F.col("n_kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept"))
    return former_ids(rows, ids, "doc_id")
