"""Quality classifier: learned vectors of hashed word and character n-grams, averaged per document.

Every n-gram of a text falls into one of ``2**BUCKET_BITS`` buckets; each
bucket has a learned vector, a document is the mean of its n-grams' vectors,
and a softmax layer turns that mean into the probability of each label. The
vectors and the layer are trained by stochastic gradient descent in NumPy on a
bounded sample of labelled documents.

For scoring, the layer is folded into the vectors: the log-odds of a document
are the mean of one number per n-gram, so every whole text is scored from its
bytes with a table look-up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rolling import BYTE_CODES, PrefixHash, mix, text_slices, word_bounds

BUCKET_BITS = 18
CHARACTER_NGRAMS = (2, 4)
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 4_000
KEEP_FROM = 0.7
_REPEATED = np.uint64(0x5EED)


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of n-gram its buckets, and where those of each text start and end.

    Kinds are the byte n-grams of each length, single words and word pairs. A
    word pair of the same word twice has a bucket of its own, whatever the word.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    hashed = PrefixHash(BYTE_CODES[data])
    kinds = []
    for n in CHARACTER_NGRAMS:
        buckets = (mix(hashed.grams(n) + np.uint64(n)) >> shift).astype(np.int32)
        kinds.append((buckets, np.minimum(bounds[:-1], len(buckets)), np.maximum(bounds[1:] - n + 1, bounds[:-1])))
    starts, ends, at = word_bounds(data, bounds)
    words = hashed.between(starts, ends)
    kinds.append(((words >> shift).astype(np.int32), at[:-1], at[1:]))
    if len(words) > 1:
        pairs = np.where(words[:-1] == words[1:], _REPEATED, words[:-1] * np.uint64(3) + words[1:])
        kinds.append(((mix(pairs) >> shift).astype(np.int32), np.minimum(at[:-1], len(pairs)),
                      np.maximum(at[1:] - 1, at[:-1])))
    return [(b, np.minimum(s, len(b)), np.minimum(np.maximum(e, s), len(b))) for b, s, e in kinds]


@dataclass
class QualityModel:
    """``log_odds`` of label 1 per bucket; ``prior`` is the score of a text without n-grams."""

    log_odds: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null and empty texts get the prior."""
        scores = np.full(len(texts), self.prior)
        for first, data, bounds in text_slices(texts):
            total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for buckets, start, end in ngram_buckets(data, bounds):
                sums = np.concatenate(([0.0], np.cumsum(self.log_odds[buckets], dtype=np.float64)))
                total += sums[end] - sums[start]
                count += end - start
            some = count > 0
            logit = total[some] / count[some] + self.bias
            scores[first:first + len(count)][some] = 1 / (1 + np.exp(-logit))
        return scores


def train(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 3, rate: float = 1.0,
          seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent, one document a step.

    Without both labels in the sample there is nothing to tell apart, and every
    text gets the share of label 1 (a half without any rows).
    """
    prior = float(labels.mean()) if len(labels) else 0.5
    vectors = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    if not 0 < prior < 1:
        return QualityModel(vectors[:, 0], float(np.log((prior + 1e-3) / (1 - prior + 1e-3))), prior)
    random = np.random.default_rng(seed)
    vectors += random.uniform(-1 / dimensions, 1 / dimensions, vectors.shape).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for first, data, bounds in text_slices(texts):
        kinds = ngram_buckets(data, bounds)
        for i in range(len(bounds) - 1):
            own = np.concatenate([b[s[i]:e[i]] for b, s, e in kinds])
            if len(own):
                ids, counts = np.unique(own, return_counts=True)
                documents.append((ids, (counts / len(own)).astype(np.float32), int(labels[first + i])))
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for k in random.permutation(len(documents)):
            ids, share, label = documents[k]
            now = np.float32(rate * (1 - done / steps))
            mean = share @ vectors[ids]
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            pull = layer @ error
            layer -= now * np.outer(mean, error)
            bias -= np.float32(0.1) * now * error
            # An n-gram's gradient is its share of the text; scaling by the distinct n-grams keeps steps even.
            vectors[ids] -= (now * np.minimum(share * len(ids), 50))[:, None] * pull[None, :] * np.float32(0.1)
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]), prior)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                max_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``usable`` restricts the rows of ``labels`` that may be learned from. Rows
    without id or label are left out; a document with several labels counts
    with the lowest. Only the sample reaches the driver.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    if usable is not None:
        labels = labels.where(usable)
    sample = (labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
            .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy())


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's probability that a text is of good quality, over the whole text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def keep_good(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose score reaches ``keep_from``, with their columns as they are.

    A model that did not learn from both labels cannot tell documents apart, so all stay.
    """
    if not model.log_odds.any():
        return documents
    return documents.where(quality_score(model, F.col("text")) >= keep_from)
