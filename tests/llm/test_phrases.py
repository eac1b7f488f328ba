"""Collocations against counts with plain dictionaries."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortscore.llm import phrases


def brute(rows, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= 10 and len(p) > 1}
        scored = []
        for p, a in often.items():
            if len(p) == 2 and any(100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in often.items() if len(q) == 3):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s)
                for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("share", [40, 4_000_000])
def test_equal_to_plain_counts(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "PART_BYTES", 5_000)
    monkeypatch.setattr(phrases, "TRANSDUCER_WORDS", share)
    rng = random.Random(5)
    vocabulary = ["New", "york", "times", "der", "über", "über all", "a\x00b", "O'Neill", "-", "💡", "É", "é"]
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", " \t ", ", ", ".", "\n", "!"])
                 for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "de", None]), "".join(words)))
    rows += [("en", None), ("fr", ""), ("fr", "one two"), *[("en", "Copies of the same text")] * 30]
    documents = spark.createDataFrame(rows, "lang string, text string").withColumn("part", F.lit("x"))
    got = phrases.collocations(documents)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows)
    assert sorted(map(tuple, phrases.collocations(documents, top=3).collect())) == brute(rows, top=3)


def test_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []
