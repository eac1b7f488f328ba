"""Fingerprint documents by a hash tree over their sections and paragraphs.

A section ends at a blank line and a paragraph at a line break. Each paragraph
is hashed, a section's hash is that of its paragraphs' hashes, and the root is
that of the sections' hashes: equal roots mean equal texts, and where roots
differ, following the branches that differ leads to the edited paragraphs. Each
paragraph also carries short codes of its phrases, which tell how much of two
texts is the same when an edit runs through a paragraph. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A phrase: up to 32 characters that do not go beyond the end of a sentence.
PHRASE = r"[^.]{1,32}\.*|\.+"


def paragraph_tree(text: Column) -> Column:
    """Sections of paragraphs of phrase codes, below the hashes of each level.

    A struct of ``root``, ``sections`` (hash per section), ``paragraphs`` (per
    section the hash per paragraph) and ``phrases`` (24-bit codes of all phrases).
    """
    sections = F.split(text, "\n\n", -1)
    paragraphs = F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), lambda p: F.sha2(p, 256)))
    hashes = F.transform(paragraphs, lambda s: F.sha2(F.array_join(s, "/"), 256))
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)),
                          lambda p: (F.xxhash64(p).bitwiseAND(F.lit(0xFFFFFF))).cast("int"))
    return F.struct(F.sha2(F.array_join(hashes, "|"), 256).alias("root"), hashes.alias("sections"),
                    paragraphs.alias("paragraphs"), F.array_distinct(phrases).alias("phrases"))


def likeness(one: Column, other: Column) -> Column:
    """Share of phrases that two trees have in common, from 0 to 1; 1 for equal roots."""
    shared = F.size(F.array_intersect(one["phrases"], other["phrases"]))
    return (F.when(one["root"] == other["root"], F.lit(1.0))
            .otherwise(F.coalesce(2.0 * shared / F.nullif(F.size(one["phrases"]) + F.size(other["phrases"]),
                                                          F.lit(0)), F.lit(0.0))))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Where two trees differ: section and paragraph numbers from 0, by following differing branches."""
    def differing(a: Column, b: Column) -> Column:
        longest = F.greatest(F.size(a), F.size(b))
        return F.filter(F.sequence(F.lit(0), longest - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))

    def below(section: Column) -> Column:
        none = F.array().cast("array<string>")
        return F.transform(
            differing(F.coalesce(F.get(one["paragraphs"], section), none),
                      F.coalesce(F.get(other["paragraphs"], section), none)),
            lambda p: F.struct(section.alias("section"), p.alias("paragraph")))

    return F.when(one["root"] != other["root"], F.flatten(F.transform(
        differing(one["sections"], other["sections"]), below))).otherwise(F.array())


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root, a short hash per section, and the codes of its phrases."""
    return F.concat_ws(":", tree["root"],
                       F.array_join(F.transform(tree["sections"], lambda s: F.left(s, F.lit(8))), ""),
                       F.array_join(F.transform(tree["phrases"], F.hex), ","))


def with_next_document(documents: DataFrame, *columns: Column) -> DataFrame:
    """doc_id, text and ``columns``, and ``following``: those of the next document, the first after the last.

    Documents stand in the order of doc_id, then of a hash of the text; rows
    without an id are left out and a null text is empty. Ids are dealt into
    blocks of about even size; the first row of a block also visits the block
    before, so each text moves once and no block is read whole by one neighbour.
    """
    rows = documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = rows.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10 * blocks)).head()[0]
    bounds = F.array(*map(F.lit, sorted(set(splits or [0])))).cast("array<bigint>")
    block = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    firsts = sorted((r["first"], r["block"]) for r in  # one row per block
                    rows.groupBy(block.alias("block")).agg(F.min("doc_id").alias("first")).collect())
    visits = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)} or {0: 0}
    guest = F.element_at(F.create_map(*(F.lit(x).cast("bigint") for pair in visits.items() for x in pair)),
                         F.col("doc_id"))
    dealt = rows.select("*", F.explode(F.array_compact(F.array(
        F.struct(F.lit(False).alias("guest"), block.cast("bigint").alias("block")),
        F.when(guest.isNotNull(), F.struct(F.lit(True).alias("guest"), guest.alias("block")))))).alias("at")
    ).select("doc_id", "text", "at.guest", "at.block").repartition("block")
    own = dealt.select("*", *columns)
    names = [c for c in own.columns if c not in ("guest", "block")]
    order = Window.partitionBy("block").orderBy("guest", "doc_id", F.xxhash64("text"))
    return (own.withColumn("following", F.lead(F.struct(*names)).over(order))
            .where(~F.col("guest")).select(*names, "following"))


def compare_with_edit(documents: DataFrame) -> DataFrame:
    """Each document's tree, that of its edited text, and the likeness to it and to the next document.

    The edited text has its last quarter replaced by as much of the beginning of
    the next document.
    """
    rows = with_next_document(documents, paragraph_tree(F.col("text")).alias("tree"))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.left("text", size - cut), F.left("following.text", cut))
    return (rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "tree",
                        F.col("following.tree").alias("next_tree"))
            .withColumn("edited_tree", paragraph_tree(F.col("edited")))
            .withColumns({"near_edited": likeness(F.col("tree"), F.col("edited_tree")),
                          "near_next": likeness(F.col("tree"), F.col("next_tree"))}))
