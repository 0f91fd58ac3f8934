"""Language identification by compression.

Each language has a zstandard raw-content dictionary, cut from texts known to be in it. A text is
compressed with every dictionary in pieces short enough that the dictionary, not the text's own
past, decides their size. The language with the smallest total wins; if the runner-up comes too
close, the text is rejected. Upper and lower case are taken as one.
"""

from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import annotate, bounded_sample, fold_of, read_corpus

UNDETERMINED = "und"
#: Labelled texts taken of each language to cut its dictionary from.
SAMPLE_PER_LANGUAGE = 600
DICTIONARY_BYTES = 110_000
#: Bytes compressed at once.
PIECE = 2048
LEVEL = 5
#: Texts whose best language saves less than this share over the second are rejected.
LEAST_MARGIN = 0.002


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language, from ``doc_id``, ``text`` and ``lang`` of labelled rows.

    Up to about ``SAMPLE_PER_LANGUAGE`` texts of each language are taken, spread over all rows by
    a hash of their ids. Each gives the same number of bytes, so no long text dominates.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    each = 2 * DICTIONARY_BYTES // SAMPLE_PER_LANGUAGE
    # A slice from the middle of a sampled text, where greetings and headings are rare.
    begin = F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - each // 2)
    sampled = bounded_sample(rows, "lang", SAMPLE_PER_LANGUAGE).select(
        "lang", F.substring("text", begin, F.lit(each)).alias("text")).distinct().collect()
    slices: dict[str, list[str]] = {}
    for row in sorted(sampled):
        slices.setdefault(row["lang"], []).append(row["text"])
    # By checksum: in alphabetical order the cut would keep texts that begin alike.
    return {lang: "\n".join(sorted(own, key=lambda t: zlib.crc32(t.encode())))
            .lower().encode()[-DICTIONARY_BYTES:] for lang, own in sorted(slices.items())}


class Compressors:
    """Compressed sizes of texts under the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages, self.compress = list(dictionaries), []
        for content in dictionaries.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False,
                write_dict_id=False).compress)

    def sizes(self, text: str) -> list[int]:
        raw = text.lower().encode()
        pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
        return [sum(len(compress(p)) for p in pieces) for compress in self.compress]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each text (columns so named are replaced).

    ``lang_pred`` is the language whose dictionary compresses the whole text best, ties going to
    the first in alphabetical order. ``score``, 0 to 1, grows with the margin over the second. A
    margin under ``least_margin`` rejects the text. Null texts and texts without a letter are
    ``und``, score 0, and rejected; so is everything if there are no dictionaries. With one
    language every text with a letter is in it.
    """
    at = docs.columns.index(text)

    def make():
        compressors = Compressors(dictionaries)

        def judge(value: str | None, letters: bool | None) -> tuple[str, float, bool]:
            if not letters or not compressors.languages:
                return UNDETERMINED, 0.0, True
            sizes = compressors.sizes(value)
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1:]
            if not others:
                return compressors.languages[best], 1.0, False
            saved = min(others) - sizes[best]
            margin = saved / max(min(others), 1.0)
            return compressors.languages[best], 1 - math.exp(-saved / 4) / 2, margin < least_margin

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            letters = pc.match_substring_regex(batch.column(at), r"\pL").to_pylist()
            found = [judge(v.as_py() if has else None, has) for v, has in zip(batch.column(at), letters)]
            lang, score, rejected = zip(*found)
            return [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
        return compute

    return annotate(docs, "lang_pred string, score double, rejected boolean", make)


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two folds of three."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 3) == 1
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
