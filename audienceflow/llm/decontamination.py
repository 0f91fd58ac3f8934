"""Benchmark decontamination: find passages of benchmark items in texts, edits included.

Words are the symbols. An item that may differ by ``e`` edits is cut into ``e + 1`` pieces. Edits
can't break them all, so every passage of the item holds one of its pieces unchanged, wherever the
edits are. Where a text holds a piece, the item's edit distance to the words around it is worked
out exactly, if enough of these words' pairs are in the benchmark at all: an edit breaks at most
two pairs of neighbouring words, so a passage keeps all but ``2 e`` of the item's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import annotate, read_corpus
from .text_arrays import byte_set, hash_spans, mix, runs, text_blocks

#: Edits allowed for each word of an item.
EDIT_SHARE = 0.2
#: Benchmark items sent to the tasks at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 20_000
#: Cells of the tables that tell words outside the benchmark at once.
CELL_BITS = 22

PUNCTUATION = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with all but letters, marks, digits and ASCII replaced by spaces."""
    texts = pc.utf8_lower(texts)
    # Letters with two lower-case forms for one in capitals: STRASSE and Straße, ΛΟΓΟΣ and λογος.
    for letter, same in (("ß", "ss"), ("ς", "σ")):
        texts = pc.replace_substring(texts, letter, same)
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")


def edit_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each item into some passage of the text in the same row."""
    n = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(n)), np.int64)
    for k in range(1, items.shape[1] + 1):
        other = np.minimum(row[:, :-1] + (texts != items[:, k - 1:k]), row[:, 1:] + 1)
        # Insertions: the least of all cells to the left plus their distance.
        row = np.minimum.accumulate(np.c_[np.full(len(row), k), other] - n, axis=1) + n
    return row.min(axis=1)


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on; places too near the end are left out."""
    n = len(words) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out = mix(out * np.uint64(3) + words[k:k + n])
    return out


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


@dataclass
class _Pieces:
    """All pieces of one length, sorted by hash."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray        # where in its item each piece begins
    has: np.ndarray           # whether a cell holds a piece


class BenchmarkIndex:
    """Benchmark items as word hashes, with their pieces by length."""

    def __init__(self, ids: list[int], texts: list[str]):
        column, self.ids, self.words = _plain(pa.array(texts, pa.large_string())), [], []
        for block in text_blocks(column, 1):
            starts, ends, _ = runs(block, PUNCTUATION)
            if len(starts):
                self.ids.append(ids[block.first_row])
                self.words.append(hash_spans(block.data, starts, ends))
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.edits = (EDIT_SHARE * self.sizes).astype(np.int64)
        every = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        # Pairs across two items do no harm: they only let a few more places be compared.
        self.has_pair = np.zeros(1 << CELL_BITS, dtype=bool)
        self.has_pair[_cells(_sequences(every, 2))] = True
        found: dict[int, list[tuple[int, int]]] = {}
        for i, (size, edits) in enumerate(zip(self.sizes.tolist(), self.edits.tolist())):
            cuts = [size * k // (edits + 1) for k in range(edits + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                found.setdefault(end - begin, []).append((i, begin))
        first_words, self.pieces = np.cumsum(self.sizes) - self.sizes, {}
        for length, rows in found.items():
            items, places = np.array(rows).T
            hashes, has = _sequences(every, length)[first_words[items] + places], np.zeros(1 << CELL_BITS, dtype=bool)
            has[_cells(hashes)] = True
            order = np.argsort(hashes)
            self.pieces[length] = _Pieces(hashes[order], items[order], places[order], has)

    def candidates(self, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Text, item and the item's likely first word, in order, wherever a text holds a piece."""
        pairs = np.r_[0, np.cumsum(self.has_pair[_cells(_sequences(words, 2))])]
        out = [np.zeros((0, 3), np.int64)]
        for length, own in self.pieces.items():
            hashes = _sequences(words, length)
            at = np.flatnonzero(own.has[_cells(hashes)])
            at = at[owner[at] == owner[at + length - 1]]
            low = np.searchsorted(own.hashes, hashes[at])
            n = np.searchsorted(own.hashes, hashes[at], side="right") - low
            piece = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            at, item = np.repeat(at, n), own.items[piece]
            start, edits = at - own.places[piece], self.edits[item]
            first = np.clip(start - edits, 0, len(pairs) - 1)
            last = np.clip(start + self.sizes[item] + edits - 1, 0, len(pairs) - 1)
            full = pairs[last] - pairs[first] >= self.sizes[item] - 1 - 2 * edits
            out.append(np.stack([owner[at], item, start], axis=1)[full])
        return np.unique(np.concatenate(out), axis=0)

    def leaks(self, words: np.ndarray, owner: np.ndarray) -> list[tuple[int, dict]]:
        """(text, leak) of every item found in a text, with the fewest edits of all its passages."""
        # One comparison covers all candidates that begin within an item's size of the first.
        places, last = [], (-1, -1, 0)
        for text, i, start in self.candidates(words, owner).tolist():
            if (text, i) != last[:2] or start > last[2]:
                last = (text, i, start + int(self.sizes[i]))
                places.append((text, i, start))
        if not places:
            return []
        text, item, start = np.array(places).T
        best: dict[tuple[int, int], int] = {}
        for size in np.unique(self.sizes[item]):
            own = np.flatnonzero(self.sizes[item] == size)
            edits = int(self.edits[item[own[0]]])
            for part in np.array_split(own, len(own) * size // 100_000 + 1):
                at = start[part, None] + np.arange(-edits, 2 * size + edits)
                inside = np.clip(at, 0, len(words) - 1)
                # Words of other texts are edits like any other: they match no word of an item.
                same = (inside == at) & (owner[inside] == text[part, None])
                near = np.where(same, words[inside], np.uint64(0))
                distance = edit_distances(np.stack([self.words[i] for i in item[part]]), near)
                for t, i, d in zip(text[part].tolist(), item[part].tolist(), distance.tolist()):
                    if d <= edits:
                        best[t, i] = min(d, best.get((t, i), d))
        return [(t, {"item_id": self.ids[i], "distance": d}) for (t, i), d in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark items of which each text holds a passage.

    ``benchmark`` has ``item_id`` and ``text``. An item leaks if some passage of the text differs
    from it by at most one word edit in five; case and punctuation don't count. Each leak gives
    ``item_id`` and ``distance``, the fewest edits of any such passage. Null and empty texts have no leaks;
    items without an id or a word are passed over. A column named ``leaks`` is replaced.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()) \
        .select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    at = docs.columns.index(text)
    out, names = docs, []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        rows.sort()
        shipped = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def make(shipped=shipped):
            index = BenchmarkIndex(*shipped.value)

            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                leaks = [[] for _ in range(batch.num_rows)]
                for block in text_blocks(_plain(batch.column(at)), 1 << 20):
                    starts, ends, owner = runs(block, PUNCTUATION)
                    if len(starts) and index.words:
                        for i, leak in index.leaks(hash_spans(block.data, starts, ends), owner):
                            leaks[block.first_row + i].append(leak)
                return [pa.array(leaks, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))]
            return compute

        names.append(f"_leaks_{k}" if passes > 1 else "leaks")
        out = annotate(out, f"{names[-1]} array<struct<item_id: long, distance: int>>", make)
    return out if passes == 1 else out.withColumn("leaks", F.concat(*names)).drop(*names)


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of."""
    found = find_leaks(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"),
                       read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.item_id", "leak.distance")
