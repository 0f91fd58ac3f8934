"""SentencePiece BPE by rounds of merges over many words at once, and its decoding.

The symbols of all words lie in one flat array. In every round each word finds the best-ranked
pair of neighbours it has and merges it, leftmost first; finished words leave the arrays. This
gives the ids of the sentencepiece library for BPE models with byte fallback. The library itself
is only used to read the vocabulary.
"""

from __future__ import annotations

import codecs
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import annotate, read_corpus
from .word_ids import WordIds

SPACE = "▁"
NEVER = np.iinfo(np.int32).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceBpe:
    """A BPE model of the sentencepiece library as lookup tables."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        n = self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(n)]
        is_byte = [model.is_byte(i) for i in range(n)]
        probe = " a  ① ﬁ "
        if any(model.is_unused(i) for i in range(n)) or sum(is_byte) != 256 or \
                model.decode(model.encode(probe)) != probe:
            raise ValueError("only BPE models with byte fallback that leave texts as they are")
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[int(pieces[i][3:5], 16)] = i
        normal = [i for i in range(n) if not special[i] and not is_byte[i]]
        ids = {pieces[i]: i for i in normal}
        # Symbols are piece ids; a character that is no piece is its code point above them.
        self.of_char = np.arange(0x110000, dtype=np.int64) + n
        for p, i in ids.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        self.of_char[32] = ids[SPACE]
        # Equal scores share a rank; of them the leftmost pair goes first.
        scores = np.array([-model.get_score(i) for i in range(n)])
        rank = np.searchsorted(np.unique(scores[normal]), scores).astype(np.int32)

        def symbol(text: str) -> int | None:
            return ids.get(text, int(self.of_char[ord(text)]) if len(text) == 1 else None)

        pairs = [(left << 32 | right, i) for p, i in ids.items() for k in range(1, len(p))
                 if (left := symbol(p[:k])) is not None and (right := symbol(p[k:])) is not None]
        pairs.sort()
        self.pair_keys = np.array([k for k, _ in pairs], np.int64)
        self.pair_ids = np.array([i for _, i in pairs], np.int64)
        self.pair_ranks = rank[self.pair_ids]
        # All places of a pair may merge in one round if nothing that the merged piece forms with
        # a neighbour comes before the other places.
        self.at_once = np.ones(int(rank.max()) + 1, dtype=bool)
        for side in (self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF):
            real = side < n
            sooner = self.pair_ranks[real] <= rank[side[real]]
            multi = np.array([len(pieces[i]) > 1 for i in side[real]], dtype=bool)
            self.at_once[rank[side[real][sooner & multi]]] = False
        # Spaces only begin pieces, so no merge crosses from a word to the space after it.
        self.by_words = not any(SPACE in p.lstrip(SPACE) for p in ids)
        self.bytes = [b"" if special[i] else bytes([int(pieces[i][3:5], 16)]) if is_byte[i]
                      else pieces[i].replace(SPACE, " ").encode() for i in range(n)]
        self.bytes[model.unk_id()] = " ⁇ ".encode()
        self.lookup = WordIds(self.merge)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair of neighbours."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NEVER), self.pair_ids[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, with a space before it, as bytes of 32-bit integers."""
        if not words:
            return []
        text = "".join([" " + w for w in words])
        symbols = self.of_char[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        rank = np.full(len(symbols), NEVER, np.int32)
        merged = np.zeros(len(symbols), np.int64)
        rank[:-1], merged[:-1] = self._pairs(symbols[:-1], symbols[1:])
        rank[np.cumsum(sizes) - 1] = NEVER
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.r_[first, len(word)])
            if (over := best == NEVER).any():
                out = np.repeat(over, size)
                done_symbols.append(symbols[out])
                done_words.append(word[out])
                symbols, word, rank, merged = (x[~out] for x in (symbols, word, rank, merged))
                best, size = best[~over], size[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            own = word[at]
            leading = np.r_[True, own[1:] != own[:-1]]
            # In a chain of overlapping places every second one merges.
            chain = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | leading[1:]])
            odd = (np.arange(len(at)) - np.repeat(chain, np.diff(np.r_[chain, len(at)]))) % 2 == 1
            at = at[leading | (self.at_once[rank[at]] & ~odd)]
            symbols[at] = merged[at]
            last = np.r_[word[1:] != word[:-1], True]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            last[at] |= last[at + 1]
            place = np.cumsum(stay) - 1
            symbols, word, rank, merged, last = (x[stay] for x in (symbols, word, rank, merged, last))
            at = place[at]
            new = np.unique(np.r_[at, at[at > 0] - 1])
            rank[new] = NEVER
            new = new[~last[new]]
            rank[new], merged[new] = self._pairs(symbols[new], symbols[new + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        ids, word = self._bytes_for_unknown(symbols[order], word[order])
        ends = np.searchsorted(word, np.arange(len(words)), side="right") * 4
        raw = ids.astype("<i4").tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _bytes_for_unknown(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the ids of their UTF-8 bytes."""
        code = symbols - self.size
        if (code < 0).all():
            return symbols, word
        n = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        first = np.cumsum(n) - n
        ids, long_code = np.repeat(symbols, n), np.repeat(code, n)
        later = np.arange(len(ids)) - np.repeat(first, n)
        length = np.repeat(n, n)
        bits = long_code >> (6 * (length - 1 - later))
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[length]
        value = np.where(later > 0, 0x80 | (bits & 0x3F), lead | bits)
        unknown = long_code >= 0
        ids[unknown] = self.byte_ids[value[unknown]]
        return ids, np.repeat(word, n)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes of 32-bit integers; the empty text has none."""
        words = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                words.append([])
            elif not self.by_words:
                words.append([text])
            else:
                cut = text.split(" ")
                # Several spaces in a row belong to the word after them.
                words.append([w[1:] for w in re.findall(" +[^ ]*", " " + text)] if "" in cut else cut)
        return self.lookup(words)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become one replacement character each."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return text[1:] if text[:1] == " " else text


def encode_texts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the sentencepiece ids of each text, and ``decoded``, the text they stand for.

    ``model`` is the path of a BPE model with byte fallback, readable on every machine. No begin
    or end ids are added. Null and empty texts have no ids and decode to the empty text. Columns
    of these two names are replaced.
    """
    at = docs.columns.index(text)

    def make():
        model_of_task = PieceBpe(model)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = pc.fill_null(batch.column(at), "")
            ids, decoded = [], []
            for k in range(0, len(texts), 500):
                encoded = model_of_task.encode(texts.slice(k, 500).to_pylist())
                decoded += [model_of_task.decode(np.frombuffer(x, "<i4")) for x in encoded]
                ids += encoded
            offsets = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    pa.array(decoded, pa.string())]
        return compute

    return annotate(docs, "ids array<int>, decoded string", make)


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document: number and digest of its ids, and digest of the text decoded from them."""
    return encode_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces_job(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    return piece_digests(read_corpus(spark, tables_dir, "documents"), model or default_model())
