"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

An exact set-similarity join with adaptive multi-match prefixes. The shingles of
each document are put in one global order, rare ones first. Two sets that are
alike enough must share at least ``m`` of their first ``n - t + m`` shingles,
where ``t`` is the overlap they need. Each document picks its own ``m`` by what
its candidates would cost: a longer prefix asks for more shared shingles before
a pair is compared in full. A partner that is no smaller must share more, so the
smaller set of a pair is looked up by the first part of its prefix only. Documents
that have a common passage but are not alike mostly do not meet at all.

Documents with equal sets are one node of the join, named by its smallest document.
Where many nodes share a prefix shingle, each is first tested against a few of them,
which connects large groups of copies without comparing all their pairs. Then every
pair of nodes that shares enough of its prefixes and is not connected yet is tested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .columns import former_ids, one_text_per_id
from .components import components
from .rolling import BYTE_CODES, PrefixHash, mix, text_slices, whole_groups, word_bounds

WORDS = 5
#: Documents are linked from this similarity on, in hundredths.
LIKE_PERCENT = 80
#: Shingles are counted in so many cells, which is what the driver and each task hold.
COUNT_CELLS = 1 << 21
#: How many shared prefix shingles a document may ask for, and the cost of comparing one shingle against reading an entry.
MATCHES, COMPARISON_COST = (1, 2, 4, 8, 16, 32, 64, 128, 256), 0.25
MEMBERS_PER_TASK = 2_000
#: Nodes of lists with more unconnected partners for each than the first number are tested against so many hubs only,
#: in rounds, for as long as a round halves what is left.
PARTNERS, HUBS = 16, 16

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = BYTE_CODES[_LOWER]


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, with A-Z in lower case.

    A text with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    for _, data, bounds in text_slices(texts):
        starts, ends, at = word_bounds(data, bounds)
        hashed = PrefixHash(PrefixHash(_LOWER_CODES[data]).between(starts, ends))
        grams = hashed.grams(words)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            if last - first >= words:
                yield np.unique(grams[first:last - words + 1])
            elif last > first:
                yield mix(hashed.between(np.array([first]), np.array([last])) + np.uint64(last - first))
            else:
                yield np.empty(0, np.uint64)


def shingle_counts(documents: DataFrame, cells: int = COUNT_CELLS) -> np.ndarray:
    """In how many documents the shingles of each cell occur, beyond what is usual for a cell.

    Shingles fall into cells by their hash, and every shingle of every document is
    counted, wherever it stands. What the median cell holds is the share of rare
    shingles, so it is taken off. The counts only set the order of shingles and the
    cost of prefixes, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                np.add.at(total, (shingles % np.uint64(cells)).astype(np.int64), 1)
        cell = np.flatnonzero(total)
        for part in np.array_split(cell, 1 + len(cell) // 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["cell", "n"])

    sums = documents.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(cells, np.int64)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return np.maximum(counts - int(np.median(counts)), 1)


def prefix(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The prefix of one set, how much of it a partner of at least its size must meet, and how many shingles it must share."""
    n = len(shingles)
    overlap = -(-n * LIKE_PERCENT // 100)
    others = counts[(shingles % np.uint64(len(counts))).astype(np.int64)] - 1
    order = np.argsort(others, kind="stable")
    shingles, others = shingles[order], others[order]
    met = np.cumsum(others)
    options = [m for m in MATCHES if m <= overlap]
    lengths = [n - overlap + m for m in options]
    # Entries written, entries met, and whole sets compared: a partner is met m times before that.
    prices = [p + met[p - 1] * (1 + COMPARISON_COST * n / m) for p, m in zip(lengths, options)]
    m = options[int(np.argmin(prices))]
    return shingles[:n - overlap + m], n + -2 * n * LIKE_PERCENT // (100 + LIKE_PERCENT) + m, m


def _sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node (hash of the set), matches and the prefix, as its first part and the rest, of every document."""
    counts = shingle_counts(documents)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, matches, early, late = [], [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                first, cut, m = prefix(shingles, counts) if len(shingles) else (shingles, 0, 0)
                sizes.append(len(shingles))
                nodes.append(int(mix(shingles.sum(keepdims=True) * np.uint64(3) + np.uint64(len(shingles)))
                                 .view(np.int64)[0]) if len(shingles) else None)
                matches.append(m)
                early.append(first[:cut].view(np.int64))
                late.append(first[cut:].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(matches, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in (early, late))],
                ["doc_id", "n_shingles", "node", "matches", "early", "late"])

    return materialize(documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, matches int, early array<bigint>, late array<bigint>"), "shingle_prefixes")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix shingle."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            for half in ("early", "late"):
                row = pc.list_parent_indices(part[half])
                yield pa.RecordBatch.from_arrays(
                    [part[half].flatten(), *(part[c].take(row) for c in ("node", "component", "matches", "n", "others")),
                     pa.array(np.full(len(row), half == "early"))],
                    ["shingle", "node", "component", "matches", "n", "others", "early"])


def _entries(sets: DataFrame) -> DataFrame:
    """shingle, node, component, matches and n for each shingle of each set's prefix.

    ``early`` tells whether it is in the first part of the prefix, and ``others`` how many nodes the whole prefix meets.
    """
    return sets.select("node", "component", "matches", "n", "others", "early", "late").mapInArrow(
        _spread, "shingle long, node long, component long, matches int, n long, others long, early boolean")


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of shingles that can make pairs, each with the number of other nodes.

    Several nodes must have such a shingle, one of them in the first part of its prefix.
    """
    for table in whole_groups(batches, "shingle"):
        _, which, size = np.unique(table["shingle"].to_numpy(), return_inverse=True, return_counts=True)
        others = size[which] - 1
        met = np.bincount(which, table["early"].to_numpy())[which] > 0
        yield from (table.drop_columns(["component", "others"]).append_column("others", pa.array(others))
                    .filter(pa.array((others > 0) & met)).to_batches())


_PAIRS = pa.schema([("times", pa.int64()), ("a", pa.int64()), ("a_matches", pa.int32()),
                    ("a_n", pa.int64()), ("b", pa.int64()), ("b_matches", pa.int32()), ("b_n", pa.int64())])


def _pairs_of_lists(turn: int | None):
    """A function from entries, sorted by shingle, to pairs of unconnected nodes that share a list.

    The smaller set of a pair must have the shingle in the first part of its prefix.
    Pairs whose sets differ too much in size to be alike are left out at once.

    Each batch's equal pairs are one row with their number. Without ``turn`` all
    pairs are made. With it, nodes of crowded lists are paired with a few hubs
    only, others each turn, and a row without nodes tells how many pairs such lists hold.
    The first hubs are those whose prefixes meet most nodes: the text that many
    edited copies come from is like all of them, while two copies may differ too much.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingle"):
            node, group, size, early = (table[c].to_numpy() for c in ("node", "component", "n", "early"))
            which = np.unique(table["shingle"].to_numpy(), return_inverse=True)[1]
            kinds, kind = np.unique(group, return_inverse=True)
            key = which * len(kinds) + kind
            # Every entry is paired with early ones: an early entry with those of components before its own, a late
            # one with those of all other components.
            hubs = np.flatnonzero(early)
            hubs = hubs[np.argsort(key[hubs], kind="stable")]
            first, end = (np.searchsorted(which[hubs], which, side) for side in ("left", "right"))
            own, after = (np.searchsorted(key[hubs], key, side) for side in ("left", "right"))
            partners = np.where(early, own - first, end - first - (after - own))
            if turn is not None:
                crowded = (np.bincount(which, partners) > PARTNERS * np.bincount(which))[which]
                left = int(partners[crowded].sum())
                if left:
                    yield pa.RecordBatch.from_pylist([{"times": left}], _PAIRS)
                    dealt = mix(node.view(np.uint64) + mix(np.array([turn], np.uint64)))
                    central = -table["others"].to_numpy() * (turn == 0)
                    order = (np.where(crowded, x, 0)[hubs] for x in (dealt, central))
                    hubs = hubs[np.lexsort((*order, which[hubs]))]
                    place = np.full(len(node), len(node))
                    place[hubs] = np.arange(len(hubs))
                    partners = np.where(crowded, np.minimum(np.minimum(end, place) - first, HUBS), partners)
                    own, after = np.where(crowded, end, own), np.where(crowded, end, after)
            ends = np.cumsum(partners)
            for part in np.split(np.arange(len(node)), np.searchsorted(ends, np.arange(500_000, int(partners.sum()), 500_000))):
                times = partners[part]
                b = np.repeat(part, times)
                at = np.arange(len(b)) - np.repeat(np.cumsum(times) - times, times) + first[b]
                a = hubs[at + np.where(at >= own[b], after[b] - own[b], 0)] if len(b) else b
                open_ = (group[a] != group[b]) & (
                    np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * LIKE_PERCENT) & (
                    early[b] | (size[a] < size[b]) | ((size[a] == size[b]) & (node[a] < node[b])))
                a, b = a[open_], b[open_]
                low, high = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
                order = np.lexsort((node[high], node[low]))
                low, high = low[order], high[order]
                heads = np.flatnonzero(np.concatenate(
                    ([True], (np.diff(node[low]) != 0) | (np.diff(node[high]) != 0)))[:len(low)])
                columns = [pa.array(np.diff(np.append(heads, len(low))))]
                columns += [table[c].take(pa.array(i[heads])) for i in (low, high) for c in ("node", "matches", "n")]
                yield from pa.table(columns, _PAIRS).to_batches()

    return pair


def _candidates(sets: DataFrame, turn: int | None) -> DataFrame:
    """Pairs (a, b) of unconnected nodes that share enough prefix shingles and are of similar size.

    A row without nodes has in ``times`` how many pairs were left for another turn.
    """
    pairs = _entries(sets).repartition("shingle").sortWithinPartitions("shingle").mapInArrow(
        _pairs_of_lists(turn), "times long, a long, a_matches int, a_n long, "
                               "b long, b_matches int, b_n long")
    # Shared shingles that are not in both prefixes lie behind the shorter-reaching one, so there are at most as many
    # as that set has there; what is missing to the needed overlap must be shared in the prefixes. Nodes of crowded
    # lists are seen together in some of their lists only; what that hides comes up in the last round, without such lists.
    # The smaller set's prefix counts by its first part, behind which more of the set lies.
    overlap = F.ceil((F.col("a_n") + F.col("b_n")) * LIKE_PERCENT / (100 + LIKE_PERCENT))
    smaller = {"a": F.col("a_n") <= F.col("b_n"), "b": F.col("b_n") < F.col("a_n")}
    behind = F.greatest(*(F.when(smaller[x], F.ceil(F.col(f"{x}_n") * 2 * LIKE_PERCENT / (100 + LIKE_PERCENT)))
                          .otherwise(F.ceil(F.col(f"{x}_n") * LIKE_PERCENT / 100)) - F.col(f"{x}_matches") for x in "ab"))
    return (pairs.groupBy("a", "b")
            .agg(F.sum("times").alias("times"), F.min(overlap - behind).alias("needed"))
            .where("a IS NULL OR times >= needed").select("a", "b", "times"))


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose whole sets are alike enough.

    Each text goes once to every node ``a`` that it is compared with; a node with
    many partners is compared in several tasks.
    """
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("tasks"))
    part = F.pmod(F.xxhash64("b"), F.col("tasks")).cast("int")
    visits = (pairs.join(tasks, "a").select(F.col("b").alias("doc_id"), "a", part.alias("part"))
              .unionByName(tasks.select(F.col("a").alias("doc_id"), "a",
                                        F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("part"))))
    visitors = visits.groupBy("doc_id").agg(F.collect_list(F.struct("a", "part")).alias("visits"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.slice(start, 200)
                shingles = [s.tobytes() for s in shingle_sets(rows["text"])]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["visits"], pa.array(shingles, pa.binary())],
                                                 ["node", "visits", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, shingles in zip(*(batch[c].to_pylist() for c in ("a", "node", "shingles"))):
                other = np.frombuffer(shingles, np.uint64)
                if a == b:  # a node's own set comes before those it is compared with
                    hub, own = a, other
                    continue
                assert hub == a
                both = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * both >= LIKE_PERCENT * (len(own) + len(other) - both):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    visit_type = "array<struct<a: bigint, part: int>>"
    return (documents.select("doc_id", "text").join(visitors, "doc_id")
            .mapInArrow(sets, f"node long, visits {visit_type}, shingles binary")
            .select("node", F.explode("visits").alias("visit"), "shingles")
            .select("visit.a", "visit.part", "node", "shingles")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
            .select("a", "node", "shingles").mapInArrow(compare, "a long, b long"))


def _connected(shared: DataFrame, documents: DataFrame) -> DataFrame:
    """node and component of all nodes that have links."""
    pairs = shared.agg(F.coalesce(F.sum("others") / 2, F.lit(0))).head()[0]
    turn = 0
    connected = shared.select("node", F.col("node").alias("component")).limit(0)
    tested = None
    while pairs:
        sets = shared.withColumn("component", F.col("node")) if tested is None else (
            shared.join(connected, "node", "left").withColumn("component", F.coalesce("component", "node")))
        found = _candidates(sets, turn)
        if tested is not None:
            found = found.join(tested, ["a", "b"], "left_anti")
        found = materialize(found, "candidates")
        left = found.where("a IS NULL").agg(F.sum("times")).head()[0] or 0
        found = found.where("a IS NOT NULL").select("a", "b")
        links = _linked(found, documents)
        if tested is not None:  # one link per node says as much as all that were found
            links = links.unionByName(connected.select(F.col("component").alias("a"), F.col("node").alias("b")))
        connected = components(links)
        tested = found if tested is None else tested.unionByName(found)
        # What the first round connects shows in the second.
        turn = None if turn is None or (turn and left > pairs / 2) else turn + 1
        pairs = left
    return connected


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every document.

    A null text is empty; documents without words are linked with none and are
    their own component. Rows without an id are left out. Rows with the same id
    and text are one document; different texts of one id are compared like others.
    """
    documents, ids = one_text_per_id(documents.where("doc_id IS NOT NULL").select("doc_id", "text"))
    sketches = _sketches(documents)
    alike = sketches.where("node IS NOT NULL").groupBy("node")
    sets = alike.agg(F.min("doc_id").alias("doc_id"), F.first(F.struct(
        "matches", F.col("n_shingles").alias("n"), "early", "late")).alias("set")).select(
            F.col("doc_id").alias("node"), F.col("doc_id").alias("component"), F.lit(0).cast("long").alias("others"), "set.*")
    # From here on a prefix is what other nodes have in theirs too.
    shared = materialize(
        _entries(sets).repartition("shingle").sortWithinPartitions("shingle")
        .mapInArrow(_shared_lists, "shingle long, node long, matches int, n long, early boolean, others long")
        .groupBy("node", "matches", "n").agg(F.collect_list(F.when(F.col("early"), F.col("shingle"))).alias("early"),
                                           F.collect_list(F.when(~F.col("early"), F.col("shingle"))).alias("late"),
                                           F.sum("others").alias("others")),
        "shared_prefixes")
    connected = _connected(shared, documents)
    labels = (alike.agg(F.min("doc_id").alias("first")).join(
        connected.withColumnRenamed("node", "first"), "first", "left")
        .select("node", F.coalesce("component", "first").alias("component_id")))
    rows = (sketches.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    return former_ids(rows, ids, "doc_id", "component_id")
