"""Piece encoding, packing and the classifier against the libraries, exact round trips and held-out rows."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from cohortscore.llm import packing, pieces, quality

TEXTS = [None, "", " ", "a ", "  a   b", "tab\tand\nline", "▁ marks ab▁c", "漢字 😀 z", "İstanbul ΑΣ", "don't 12x", "x" * 9000]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("other"))


def test_pieces_equal_the_library_and_spans_cover_the_source(spark, tokenizer_dir, odd_documents):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = TEXTS + [t for _, t in odd_documents[:60]]
    for row in pieces.encode_pieces(_documents(spark, texts), model).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)
        ends = np.frombuffer(row.ends, "<u4").tolist()
        assert ends == sorted(ends) and ends[-1] == len(text.encode())


def test_character_map_takes_the_longest_match_and_keeps_places():
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = dict(pieces._fields(b"".join(v for k, v in pieces._fields(normaliser.serialized_model_proto()) if k == 3)))
    characters = pieces.CharacterMap(spec[2])
    source = "ｶﾞ①é".encode()
    size, new = characters.longest(source, 0)
    assert (size, new.decode()) == (6, "ガ")  # two half-width letters become one
    assert characters.longest(source, size)[1] == b"1"
    assert characters.longest(b"plain", 0) is None


def test_packing_places_every_token_once(spark, tokenizer_dir, odd_documents):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = packing.WordTokenizer(path).whole
    texts = TEXTS + [t for _, t in odd_documents[:100]]
    tokens = packing.tokenize(_documents(spark, texts), path)
    want = {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokens.collect()} == want
    rows = packing.pack_pieces(packing.cut_pieces(tokens)).collect()
    seen, sequences = {i: [] for i in want}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(seen[r.doc_id])
        seen[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == want
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS


def test_packing_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, start long, length long")
    assert packing.pack_pieces(none).collect() == []


def test_plan_is_whole_and_near_the_bound():
    rng = np.random.default_rng(1)
    sizes = np.arange(1, 65)
    demand = rng.integers(1, 50, 64) * (65 - sizes)  # enough short pieces to fill every gap
    plan = packing.plan_sequences(sizes, demand, 64)
    placed = np.zeros(64, int)
    for times, pattern in plan:
        assert sum(int(sizes[i]) * k for i, k in pattern.items()) <= 64
        for i, k in pattern.items():
            placed[i] += times * k
    assert (placed == demand).all()
    assert sum(t for t, _ in plan) <= (sizes * demand).sum() / 64 * 1.01 + 1


def test_classifier_tells_held_out_junk_from_prose(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re", "in"]) for _ in range(rng.randint(1, 4)))
    prose = [" ".join(word() for _ in range(60)) for _ in range(300)]
    junk = [" ".join(word().upper() + "!!" for _ in range(60)) for _ in range(100)]  # made up for the test
    rows = [(i, t, int(i < 300)) for i, t in enumerate(prose + junk)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), F.col("doc_id") % 4 != 2)
    scored = table.where("doc_id % 4 = 2").withColumn("score", quality.quality_score(model, F.col("text"))).collect()
    assert sum((r.score >= quality.KEEP_FROM) == bool(r.quality) for r in scored) >= 0.97 * len(scored)
    assert ((0 <= (s := model.score(pa.array([None, "", "a"])))) & (s <= 1)).all()


def test_classifier_without_labels_scores_all_texts_alike(spark):
    documents = _documents(spark, ["a b", "c"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert set(quality.fit_quality(documents, none).score(pa.array(["a b", ""]))) <= {0.5}
