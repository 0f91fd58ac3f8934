"""Token ids of a corpus in Arrow files of equal-length sequences.

The documents are dealt out by ranges of their ids. Each task tokenises one range and writes two
Arrow files: ``.sequences`` holds record batches of two fixed-size-list columns, the ids and a
mask that is false on the padding of the last sequence; ``.documents`` says where each document
begins. Every batch but the last has the same number of sequences, so sequence ``i`` is found by
a division, and a memory-mapped file gives it without copying.

A task writes files of new names and returns them in its row of the manifest. Only the manifest
tells which files count, so files of a task that was lost or ran twice do no harm.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared_files import locate
from .tables import read_corpus, shared_path, stored
from .word_ids import REMEMBERED

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 64
#: Texts that are encoded together.
PART_ROWS, PART_BYTES = 2000, 8_000_000
#: Ids of remembered words after which all are forgotten; long words have many.
MOST_IDS = 8_000_000
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

# A space after other white space: there the library may join the two, so such texts go whole.
_JOINED_SPACE = re.compile(r" (?<=\s )").search
#: The letters and numbers below U+0250, where the split of byte-level BPE is written out here.
LETTERS, NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Words that begin with white space would be joined with the space before them, and with the word before that.
_LATIN = re.compile("[!-~\xa1-\u024f][\n!-~\xa1-\u024f]*").fullmatch
_SPLIT = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^ \n{LETTERS}{NUMBERS}]+"
                    "|[ \n]+(?![^ \n])|[ \n]+").findall


class ByteBpe:
    """Encodes texts with a byte-level BPE of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.library = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.merge = self.library.model.tokenize
        as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.symbols = {c: as_symbols(chr(c))[0][0] for c in range(0x250)}
        vocabulary = self.library.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for t, i in vocabulary.items() if t.startswith(self.symbols[32])]] = True
        # Added tokens are found before a text is split, so texts that hold one go whole too.
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Start with no words: ``known`` has their numbers, and word ``i`` has ``ids[ends[i]:ends[i + 1]]``."""
        self.known: dict[str, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def goes_whole(self, text: str) -> bool:
        return _JOINED_SPACE(text) is not None or any(t in text for t in self.added)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype) for e in found]

    def _merge(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that are not split any further."""
        kind, merge = "H" if self.dtype.itemsize == 2 else "I", self.merge
        # One call turns all of them into symbols; the character between them is none.
        symbols = "\uffff".join(pieces).translate(self.symbols).split("\uffff")
        self.pieces.update(zip(pieces, [array(kind, [t.id for t in merge(s)]).tobytes() for s in symbols]))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with a space before them.

        Plain words are split into pieces all at once: only the first id of each begins with a space.
        """
        plain, others = [], []
        for w in words:
            (plain if _LATIN(w) else others).append(w)
        found = _SPLIT(" " + " ".join(plain)) if plain else []
        if new := list(set(found).difference(self.pieces)):
            self._merge(new)
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, found)), self.dtype)
        sizes = np.diff(np.r_[np.flatnonzero(self.after_space[ids]), len(ids)])
        rest = self._ids([" " + w for w in others])
        self.known.update(zip(plain + others, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.r_[sizes, [len(r) for r in rest]].astype(np.int64))]
        self.ids = np.concatenate([self.ids, ids, *rest])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes of ``dtype``.

        The library never joins the end of a word with the space after it, so a text can be cut
        before its spaces and each word, with its space, be encoded by itself.
        """
        if not texts:
            return []
        whole = [self.goes_whole(t) for t in texts]
        first = self._ids([t if w else t.partition(" ")[0] for t, w in zip(texts, whole)])
        split = pc.split_pattern(pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > 2 * REMEMBERED or len(self.ids) > MOST_IDS:
            self._forget()
        new = [w for w in names if w not in self.known]
        if new:
            self._learn(new)
        begin = split.offsets.to_numpy()
        begin = begin - begin[0]
        number = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[words.indices.to_numpy()]
        at, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        size[begin[:-1]] = 0  # the first words have no space before them
        done = np.cumsum(size)
        ids = self.ids[np.arange(done[-1]) + np.repeat(at - done + size, size)]
        ends = done[begin[1:] - 1].tolist()
        return [f.tobytes() + ids[a:b].tobytes() for f, a, b in zip(first, [0, *ends], ends)]


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of this process, which keeps the words it knows from one task to the next."""
    return ByteBpe(path)


class _Writer:
    """Cuts a stream of ids into sequences and writes them a batch at a time."""

    def __init__(self, path: str, dtype: np.dtype, end_id: int):
        self.files, inner = locate(path)
        self.end = np.array([end_id], dtype).tobytes()
        self.dtype, self.waiting, self.size, self.written = dtype, [], 0, 0
        ids = pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.sequences = pa.ipc.new_file(self.files.open_output_stream(inner + ".sequences"), self.schema)
        self.documents = pa.ipc.new_file(self.files.open_output_stream(inner + ".documents"), DOCUMENTS)

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        sizes = np.array([len(t) // self.dtype.itemsize + 1 for t in texts], np.int64)
        starts = self.written + np.cumsum(sizes) - sizes
        self.documents.write(pa.record_batch([doc_ids, pa.array(starts), pa.array(sizes)],
                                             schema=DOCUMENTS))
        self.written += int(sizes.sum())
        for t in texts:
            self.waiting += (t, self.end)
            self.size += len(t) + len(self.end)
        full = SEQUENCE * SEQUENCES_PER_BATCH * self.dtype.itemsize
        if self.size >= full:
            ready = b"".join(self.waiting)
            cut = len(ready) - len(ready) % full
            for at in range(0, cut, full):
                self._write(np.frombuffer(ready, self.dtype, full // self.dtype.itemsize, at))
            self.waiting, self.size = [ready[cut:]], len(ready) - cut

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, self.dtype)
        padded[:len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        self.sequences.write(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (padded, mask)],
            schema=self.schema))

    def close(self) -> int:
        if self.size:
            self._write(np.frombuffer(b"".join(self.waiting), self.dtype))
        self.sequences.close()
        self.documents.close()
        return self.written


class TokenFile:
    """Random access to one pair of files, by sequence or by position."""

    def __init__(self, path: str):
        files, inner = locate(path)
        local = files.type_name == "local"
        self.sources = [pa.memory_map(inner + end) if local else files.open_input_file(inner + end)
                        for end in (".sequences", ".documents")]
        self.sequences, self.documents = map(pa.ipc.open_file, self.sources)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``, without copying them from a mapped file."""
        batch = self.sequences.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        ids, mask = (batch.column(c).flatten().slice(row * SEQUENCE, SEQUENCE) for c in (0, 1))
        return ids.to_numpy(), mask

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """The ids at each span of positions; ascending spans read every batch once."""
        per_batch, loaded, ids = SEQUENCE * SEQUENCES_PER_BATCH, -1, None
        for start, size in zip(starts.tolist(), sizes.tolist()):
            parts, end = [], start + size
            while start < end:
                if start // per_batch != loaded:
                    loaded = start // per_batch
                    ids = self.sequences.get_batch(loaded).column(0).flatten().to_numpy()
                stop = min(end, (loaded + 1) * per_batch)
                parts.append(ids[start - loaded * per_batch:stop - loaded * per_batch])
                start = stop
            yield parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])

    def close(self) -> None:
        for source in self.sources:
            source.close()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows to encode together: their common words are looked up once, and long texts stay few."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)), 0
    while at < batch.num_rows:
        full = np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, side="right")
        size = min(max(int(full) - at, 1), PART_ROWS)
        yield batch.slice(at, size)
        at += size


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> DataFrame:
    """Tokenise ``text`` and write the ids in ascending order of ``doc_id`` under ``path``.

    Every document ends with ``end_id``; a null text is an empty one. The name of a special token in a
    text becomes that token, as the library reads it. Rows without an id come
    first, and rows with the same id in the order of a hash of their texts. Returns the manifest:
    for each pair of files its number in that order, its path, and the ids before and in it.
    """
    spark = docs.sparkSession
    locate_dir, inner = locate(path)
    locate_dir.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        writer = encode = None
        for batch in batches:
            for part in _parts(batch):
                if writer is None:
                    encode, name = byte_bpe(tokenizer), f"{path}/{uuid.uuid4().hex}"
                    writer = _Writer(name, encode.dtype, end_id)
                writer.add(part.column(0), encode(pc.fill_null(part.column(1), "").to_pylist()))
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "path": [name], "n_tokens": [writer.close()]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    dealt = (docs.select(F.col("doc_id").cast("long"), "text")
             .repartitionByRange(*order).sortWithinPartitions(*order))
    parts = stored(dealt.mapInArrow(write, "part int, path string, n_tokens long"), "token-manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return parts.select("part", "path", before.alias("start"), "n_tokens")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = TokenFile(path)
                for k in range(tokens.documents.num_record_batches):
                    index = tokens.documents.get_batch(k)
                    starts, sizes = (index.column(c).to_numpy() for c in (1, 2))
                    sums = [zlib.crc32(ids.astype("<u4")) for ids in tokens.spans(starts, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [index.column(0), pa.array(starts + before), index.column(2),
                         pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                tokens.close()

    files = manifest.select("path", "start").repartition(
        max(1, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "path")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents, then report every document from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_tokens(read_corpus(spark, tables_dir, "documents"), tokenizer, shared_path(spark, "tokens"))
    return read_documents(manifest)
