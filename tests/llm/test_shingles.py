"""Groups of near copies against a plain comparison of all pairs."""

import random

from cohortscore.llm import shingles


def _set(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def test_edited_copies_near_the_limit_match_all_pairs(spark):
    # Copies of two made-up texts with a common passage; their edits leave some pairs alike and others just not.
    dice = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for n in range(160):
        words = passage + [f"{'ab'[n % 2]}{i}" for i in range(20 + n % 2 * 5)]
        for edit in range(dice.randrange(4)):
            words[dice.randrange(len(words))] = f"edit{n}x{edit}"
        texts.append(" ".join(words[:len(words) - dice.randrange(12)]))
    sets = [_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(documents).collect()}
    assert 1 < len(set(group)) < len(texts)
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
