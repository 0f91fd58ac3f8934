"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models predict each word from the one before it. Word pairs back off to how many different
words a word follows in the class, and from there to the same count over both classes, so an
expression that is rare everywhere says nothing about either. A text is judged by the mean of
log P(word | toxic) - log P(word | ordinary), over all its words and over its worst passage.

The counts cover every labelled text that may be learnt from. Words and word pairs are kept in tables
that grow with them, dealt over shards by hash; a task has some shards in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sharded_table import ShardedTable
from .tables import annotate, bounded_sample, fold_of, read_corpus, stored, with_label
from .text_arrays import byte_set, hash_spans, runs, text_blocks

#: Occurrences from which on a word, or a word pair, has an entry of its own.
MIN_COUNT, MIN_PAIR_COUNT = 25, 2
#: Taken off the count of a word pair, and off the number of words that a word follows.
PAIR_DISCOUNT, WORD_DISCOUNT = 0.75, 0.75
#: Words of the passage that is judged by itself.
PASSAGE = 2
#: Texts of each class for setting the decision; they are kept out of the counts.
CALIBRATION_TEXTS = 3000
#: Bytes of text looked up at once; every shard is gone through for each block.
LOOKUP_BYTES = 1 << 21

PUNCTUATION = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Hashed words of some rows: ``owner`` is the row of each word, counted from ``first_row``."""

    first_row: int
    n_texts: int
    hashes: np.ndarray
    owner: np.ndarray


def words_of(column: pa.Array) -> Iterator[Words]:
    """The words of a string column, for about ``LOOKUP_BYTES`` of text at a time.

    Hashing takes many bytes for each one of the text, so it goes by smaller blocks.
    """
    first, rows, size, parts = 0, 0, 0, []
    for block in text_blocks(column):
        starts, ends, owner = runs(block, PUNCTUATION)
        parts.append((hash_spans(block.data, starts, ends), owner + rows))
        rows, size = rows + block.n_texts, size + len(block.data)
        if size >= LOOKUP_BYTES:
            yield Words(first, rows, *map(np.concatenate, zip(*parts)))
            first, rows, size, parts = first + rows, 0, 0, []
    if parts:
        yield Words(first, rows, *map(np.concatenate, zip(*parts)))


def _class_counts(labelled: DataFrame, items) -> DataFrame:
    """Sum, by class, the 64-bit items that ``items(words)`` makes of each word."""
    def count(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(0)):
                toxic = labels[words.first_row + words.owner] == 1
                item, at = np.unique(items(words), return_inverse=True)
                sums = [np.bincount(at[c], minlength=len(item)) for c in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item.view(np.int64)), *[pa.array(s.astype(np.int64)) for s in sums]],
                    names=["item", "toxic", "ordinary"])

    return (labelled.select("text", "label").mapInArrow(count, "item long, toxic long, ordinary long")
            .groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _pairs(vocabulary: ShardedTable, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word, 0 outside the vocabulary, and that of the word before it times 2^32 plus its own."""
    number, _ = vocabulary.find(words.view(np.int64))
    before = np.r_[0, number[:-1]]
    before[np.r_[True, owner[1:] != owner[:-1]]] = 0
    return number, before << 32 | number


@dataclass
class ToxicityModel:
    vocabulary: ShardedTable
    words: ShardedTable       # by number: for each class the probability without a context,
                              # the occurrences before another word, and the weight of the backoff then
    pairs: ShardedTable       # for each class the discounted count
    other: np.ndarray         # what ``words`` has for number 0: starts of texts and words outside the vocabulary
    weights: np.ndarray       # decision: constant, whole text, worst passage

    def log_ratios(self, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of every word."""
        number, pair = _pairs(self.vocabulary, words, owner)
        # Words and pairs repeat: each is looked up once, with number 0 in front.
        present, word = np.unique(np.r_[0, number], return_inverse=True)
        known = self.words.find(present)[1]
        known[:, 0] = self.other
        word, before = word[1:], np.searchsorted(present, pair >> 32)
        distinct, nth = np.unique(pair, return_inverse=True)
        likely = self.pairs.find(distinct)[1][:, nth] / np.maximum(known[2:4, before], 1)
        likely += known[4:, before] * known[:2, word]
        return np.log(likely[0] / likely[1])

    def features(self, texts: Words) -> np.ndarray:
        """Per text: 1, the mean log ratio, and that of its worst passage; 0 without words."""
        words, owner = texts.hashes, texts.owner
        out = np.zeros((texts.n_texts, 3))
        out[:, 0] = 1
        if len(words):
            sums = np.r_[0, np.cumsum(self.log_ratios(words, owner))]
            n = np.bincount(owner, minlength=texts.n_texts)
            last = np.cumsum(n)
            first = last - n
            out[:, 1] = (sums[last] - sums[first]) / np.maximum(n, 1)
            end = np.minimum(np.arange(len(words)) + PASSAGE, last[owner])
            passage = (sums[end] - sums[:-1]) / PASSAGE
            full = n > 0
            out[full, 2] = np.maximum.reduceat(passage, first[full])
        return out


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the models on ``doc_id``, ``text`` and ``label`` (1 is toxic)."""
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(10)) == 0
    counted = labelled.where(~aside)
    total = F.col("toxic") + F.col("ordinary")
    vocabulary = ShardedTable.of(_class_counts(counted, lambda words: words.hashes).where(total >= MIN_COUNT).select("item"), "vocabulary")
    n = vocabulary.size + 1

    def pairs_of(words: Words) -> np.ndarray:
        return _pairs(vocabulary, words.hashes, words.owner)[1]

    pairs = stored(_class_counts(counted, pairs_of), "word-pairs")
    classes = ("toxic", "ordinary")
    frequent = total >= MIN_PAIR_COUNT

    def discounted(c: str):
        return F.when(frequent, F.greatest(F.col(c) - PAIR_DISCOUNT, F.lit(0.0))).otherwise(0.0)

    follows = pairs.groupBy(F.col("item").bitwiseAND(0xFFFFFFFF).alias("word")).agg(
        F.count("*").alias("both"), *[F.sum((F.col(c) > 0).cast("long")).alias(f"after_{c}") for c in classes])
    context = pairs.groupBy(F.shiftright("item", 32).alias("word")).agg(
        *[F.sum(c).alias(f"before_{c}") for c in classes], *[F.sum(discounted(c)).alias(f"own_{c}") for c in classes])
    words = stored(follows.join(context, "word", "full").na.fill(0), "word-measures")

    def lowered(c: str):
        return F.greatest(F.col(f"after_{c}") - WORD_DISCOUNT, F.lit(0.0))

    sums = words.agg(F.sum("both").alias("both"), *[F.sum(f"after_{c}").alias(f"after_{c}") for c in classes],
                     *[F.sum(lowered(c)).alias(f"lowered_{c}") for c in classes]).na.fill(0).first()
    shared = (F.col("both") + 1) / float(sums["both"] + n)
    kinds = {c: float(max(sums[f"after_{c}"], 1)) for c in classes}
    measures = words.select(
        "word", *[(lowered(c) / kinds[c] + shared * (1 - sums[f"lowered_{c}"] / kinds[c])).alias(f"backoff_{c}") for c in classes],
        *[F.col(f"before_{c}").cast("double") for c in classes],
        *[F.greatest(1 - F.col(f"own_{c}") / F.greatest(f"before_{c}", F.lit(1)), F.lit(1e-9)).alias(f"left_{c}")
          for c in classes])
    outside = measures.where("word = 0").first()
    unseen = [(1 - sums[f"lowered_{c}"] / kinds[c]) / (sums["both"] + n) for c in classes] + [0, 0, 1, 1]
    model = ToxicityModel(
        vocabulary, ShardedTable.of(measures.where("word != 0"), "words"),
        ShardedTable.of(pairs.where(frequent).select("item", *[discounted(c).alias(c) for c in classes]), "pairs"),
        np.array(outside[1:] if outside else unseen, float), np.array([-1.0, 0.0, 1.0]))
    model.weights = _decision(model, labelled.where(aside))
    return model


def _decision(model: ToxicityModel, texts: DataFrame) -> np.ndarray:
    """Logistic regression on the two mean log ratios, by Newton's method."""
    known = _features(model, bounded_sample(texts, "label", CALIBRATION_TEXTS)).toPandas()
    label = known["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return model.weights
    x = np.c_[np.ones(len(known)), known[["whole", "passage"]].to_numpy()]
    # The sample may hold one class more densely than the corpus does.
    totals = dict(texts.groupBy("label").count().collect())
    weight = np.array([totals[k] / (label == k).sum() for k in (0, 1)])[label]
    weight /= weight.mean()
    w, ridge = np.zeros(3), np.diag([0, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - label)) + ridge @ w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(3), slope)
    return w


def _features(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    at = docs.columns.index("text")
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shipped.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = np.concatenate([own.features(words) for words in words_of(batch.column(at))])
            return [pa.array(found[:, 1]), pa.array(found[:, 2])]
        return compute

    return annotate(docs, "whole double, passage double", make)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``whole`` and ``passage``, the mean log ratios, and ``score``, 0 to 1.

    Columns so named are replaced. Null texts, empty texts and texts without a letter or digit
    have ratios of 0 and the score that follows from them.
    """
    constant, whole, passage = map(float, model.weights)
    line = F.lit(constant) + F.col("whole") * whole + F.col("passage") * passage
    return _features(model, docs).withColumn("score", 1 / (1 + F.exp(-line)))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four folds of five."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out)
    model = learn_toxicity(with_label(docs, labels, "toxic"))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "whole", "passage")
