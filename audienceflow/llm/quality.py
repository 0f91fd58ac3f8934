"""Quality classifier on learned vectors of hashed words and byte n-grams.

A text is the mean of the vectors of its words, its four-byte n-grams and its places where a word
follows itself. A softmax layer turns the mean into a probability. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample. As both are linear up to the softmax,
each feature then has one number, its vector's share in the log odds, and scoring a text is a
lookup and a mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import annotate, bounded_sample, fold_of, read_corpus, with_label
from .text_arrays import Block, hash_spans, runs, text_blocks

#: Most labelled texts to train on.
TRAINING_TEXTS = 3000
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5
#: The last bucket stands for "the same word again".
AGAIN = 1 << BUCKET_BITS


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and of the n-grams of a block, each with the text it is in."""
    starts, ends, owner = runs(block)
    words = hash_spans(block.data, starts, ends, fold_case=False)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    buckets = np.r_[(words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32),
                    np.full(int(again.sum()), AGAIN, np.int32)]
    data = block.data.astype(np.uint32)
    if len(data) < 4:
        return buckets, np.r_[owner, owner[1:][again]], np.zeros(0, np.int32), np.zeros(0, np.int64)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams = (grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets))
    own = text[:-3] == text[3:]
    return buckets, np.r_[owner, owner[1:][again]], grams[own], text[:-3][own]


def train_quality(texts: list[str], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """The log odds that each bucket adds, with the constant as last entry."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (AGAIN + 1, DIMENSIONS)) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    documents = []
    for block in text_blocks(pa.array(texts, pa.large_string()), 1):
        words, _, grams, _ = features(block)
        counts = [np.unique(p, return_counts=True) for p in (words, grams) if len(p)]
        documents.append([(b.astype(np.int32), (c / c.sum()).astype(np.float32)) for b, c in counts])
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            mean = sum((share @ vectors[bucket] for bucket, share in documents[i]), np.zeros(DIMENSIONS))
            odds = mean @ layer + constant
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            rate = RATE * (1 - done / steps)
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            constant -= rate * 0.1 * error
            for bucket, share in documents[i]:
                # Scaled up, as a mean gives each vector only a small share of the gradient.
                vectors[bucket] -= rate * 10 * np.outer(share, back)
            done += 1
    return np.r_[vectors @ (layer[:, 1] - layer[:, 0]), constant[1] - constant[0]].astype(np.float32)


def learn_quality(labelled: DataFrame) -> np.ndarray:
    """Train on at most about ``TRAINING_TEXTS`` rows of ``doc_id``, ``text`` and ``label``."""
    rows = bounded_sample(labelled.withColumn("all", F.lit(0)), "all", TRAINING_TEXTS)
    known = rows.select("text", "label", "doc_id").toPandas().sort_values(["doc_id", "text"])
    if known["label"].nunique() < 2:
        share = (known["label"].sum() + 1) / (len(known) + 2)
        return np.r_[np.zeros(AGAIN + 1), np.log(share / (1 - share))].astype(np.float32)
    return train_quality(known["text"].tolist(), known["label"].to_numpy())


def score_quality(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1 (a column so named is replaced).

    Null and empty texts have no features and get the score of the constant alone.
    """
    at = docs.columns.index("text")
    shipped = docs.sparkSession.sparkContext.broadcast(odds)

    def mean(buckets: np.ndarray, owner: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
        return np.bincount(owner, table[buckets], n) / np.maximum(np.bincount(owner, minlength=n), 1)

    def make():
        table = shipped.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = []
            for block in text_blocks(batch.column(at)):
                words, word_owner, grams, gram_owner = features(block)
                found.append(mean(words, word_owner, block.n_texts, table)
                             + mean(grams, gram_owner, block.n_texts, table) + table[-1])
            return [pa.array(1 / (1 + np.exp(-np.concatenate(found))))]
        return compute

    return annotate(docs, "score double", make)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from three folds of four."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out)
    odds = learn_quality(with_label(docs, labels, "quality"))
    return score_quality(docs.withColumn("held_out", held_out), odds).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
