"""The text operators applied to whole tables of documents, conversations and vectors.

Each function takes a session and the folder with the tables and returns one
row per document, piece, query or conversation, with digests in place of long
values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_path
from ..sources.tables import read_table
from . import (chat, inner_products, line_runs, merkle, neighbours, packing, phrases, pieces, quality, secrets,
               shingles, suffixes)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rendered_chats(spark: SparkSession, base: str) -> DataFrame:
    """Every logged conversation that no longer log continues, as one text."""
    return chat.render_chats(read_table(spark, base, "conversations"))


def piece_round_trip(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Number and digest of each document's piece ids, and of the text decoded from them."""
    coded = pieces.encode_pieces(read_table(spark, base, "documents"), model or _tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
                        F.sha2("ends", 256).alias("ends_sha256"))


def secret_spans(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Where each document holds passwords, access keys and long hex strings.

    ``ledger`` names the folder with what earlier runs have scanned; without it a new one is begun.
    """
    found = secrets.secrets_with_ledger(read_table(spark, base, "documents"), ledger or work_path(spark, "secret_ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), spans.alias("spans")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, and how alike they are."""
    rows = merkle.compare_with_edit(read_table(spark, base, "documents"))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       merkle.fingerprint(F.col("tree")).alias("fingerprint"),
                       merkle.fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
                       "near_edited", "near_next")


def packed(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents' token pieces with their places in sequences of 4096 tokens."""
    cut = packing.cut_pieces(packing.tokenize(documents, tokenizer or _tokenizer("word_bpe_49k.json")))
    digests = cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(materialize(digests, "token_pieces"))  # packing reads the pieces three times


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packed(read_table(spark, base, "documents"))


def in_training_fold(doc_id: Column) -> Column:
    """True for the three quarters of the ids whose labels may be learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw the held-out labels."""
    documents = read_table(spark, base, "documents")
    trains = in_training_fold(F.col("doc_id"))
    model = quality.fit_quality(documents, read_table(spark, base, "labels"), trains)
    scored = documents.select("doc_id", quality.quality_score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", (~trains).alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of two or three words that hold together best, in each language of the documents."""
    return phrases.collocations(read_table(spark, base, "documents"))


def largest_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector, among all others."""
    return inner_products.largest_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and a digest of the rest."""
    rows = suffixes.remove_repeats(read_table(spark, base, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and the group of near copies it is in."""
    return shingles.near_duplicates(read_table(spark, base, "documents"))


def without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document repeat earlier runs, and what is left of its text."""
    rows = line_runs.delete_repeated_runs(read_table(spark, base, "documents"))
    return rows.select("doc_id", "lines_deleted", F.length("text").cast("long").alias("n_chars_left"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
