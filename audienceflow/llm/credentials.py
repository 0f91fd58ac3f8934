"""Credentials in texts: known formats, and values that would take long to guess.

Tokens, access keys and hexadecimal keys are told by their format. Other values that stand where a
credential is expected (``pwd: ...``, ``user:...@host``) may be passwords, or only words such as
"see below". They are judged by what guessing them would cost: the cheapest way to put the value
together from common words, dates, repeats, walks over the keyboard and single characters.
"""

from __future__ import annotations

import base64
import math
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.folds import ship_by_value
from .tables import annotate, read_corpus

#: Formats: the pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)"), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: What a text must hold for a format to be looked for, in the syntax of Arrow's matcher.
HINTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
    "guess": r"(?i:pass|pwd|secret|token|key|credentials?|pin|login|auth)[a-z]{0,6}[\"']?\x20*[:=]|://[^\s/@:]*:",
}
#: Places of values that may be passwords: after a name with a colon or equals sign, and in addresses.
CONTEXT = re.compile(r"""(?ai:(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?|pin"""
                     r"""|login|auth))["']?\x20*[:=]\x20*(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>]+))"""
                     r"""|://[^\s/@:]*:([^\s/@]+)@""")
#: A value is a credential if guessing it takes more than two to this power attempts.
MIN_BITS = 47.0

KEY_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("4301!5$7@", "aeoiissta")
DATE = re.compile(r"(?:(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\1(?:19|20)\d\d"
                  r"|(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01]))")
YEAR = re.compile(r"(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,12}?)\1+", re.DOTALL)
LONGEST_WORD = 24


def _steps() -> dict[str, int]:
    """Pairs of neighbouring keys, each with its direction."""
    lines = [(0, row) for row in [*KEY_ROWS, ALPHABET]]
    for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:]):
        lines += [(1, a + b) for a, b in zip(upper, lower)] + [(2, a + b) for a, b in zip(upper[1:], lower)]
    out = {}
    for way, line in lines:
        for a, b in zip(line, line[1:]):
            out.setdefault(a + b, 2 * way)
            out.setdefault(b + a, 2 * way + 1)
    return out


STEPS = _steps()


def common_words(path: str) -> dict[str, int]:
    """Words of a tiktoken vocabulary with their ranks: frequent words come first."""
    words: dict[str, int] = {}
    with open(path, "rb") as lines:
        for line in lines:
            token, rank = line.split()
            word = base64.b64decode(token).decode("utf-8", "ignore").strip().lower()
            if len(word) > 2 and word.isalpha():
                words.setdefault(word, int(rank) + 1)
    return words


def _alphabet_size(value: str) -> int:
    kinds = {"a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else
             "!" if c.isascii() else "other" for c in value}
    return sum({"a": 26, "A": 26, "0": 10, "!": 33, "other": 100}[k] for k in kinds)


def guess_bits(value: str, words: dict[str, int]) -> float:
    """Logarithm to base two of the attempts needed to guess ``value``.

    ``cost[i]`` is the least for the first ``i`` characters; every part that can start at ``i``
    may lower the cost of the place where it ends. A part costs one bit for being a part.
    """
    n, char = len(value), math.log2(max(_alphabet_size(value), 2))
    lower = value.lower()
    if len(lower) != n:  # a few letters become two in lower case
        lower = value
    plain = lower.translate(LOOKALIKES)
    cost = [i * char for i in range(n + 1)]
    walked = repeated = 0  # a walk or repeat is only looked for where none is under way
    for i in range(n):
        here = cost[i]

        def reach(end: int, bits: float) -> None:
            if here + bits + 1 < cost[end]:
                cost[end] = here + bits + 1

        reach(i + 1, char - 1)  # a single character, as part of the one before
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = words.get(lower[i:end])
            if rank is None and (rank := words.get(plain[i:end])) is not None:
                rank *= 4  # which letters were replaced
            if rank is not None:
                part = value[i:end]
                capitals = 0 if part == lower[i:end] else 1 if part.istitle() or part.isupper() else end - i
                reach(end, math.log2(rank) + capitals)
        if value[i].isdigit():
            if match := DATE.match(value, i):
                reach(match.end(), math.log2(365 * 200) + 2)
            if match := YEAR.match(value, i):
                reach(match.end(), math.log2(200))
        end, turns, way = i + 1, 0, None
        while i >= walked and end < n and (step := STEPS.get(lower[end - 1:end + 1])) is not None:
            turns, way, end = turns + (step != way), step, end + 1
            if end - i > 2:
                reach(end, math.log2(47) + turns * math.log2(6) + math.log2(end - i))
        walked = max(walked, end if end - i > 2 else 0)
        if i >= repeated and (match := REPEAT.match(value, i)) and match.end() - i > 2:
            repeated = match.end()
            unit = match[1]
            once = min(len(unit) * char, math.log2(words[unit.lower()]) if unit.lower() in words else math.inf)
            reach(match.end(), once + math.log2((match.end() - i) / len(unit)))
    return cost[n]


def spans_of_format(text: str, kind: str) -> list[tuple[int, int]]:
    """Places of one format: matches from left to right, less those that are too short."""
    pattern, group, least = FORMATS[kind]
    return [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def guessed_spans(text: str, known: list[tuple[int, int]], words: dict[str, int],
                  min_bits: float = MIN_BITS) -> list[tuple[int, int]]:
    """Values in a credential's place that are hard to guess and touch no span of ``known``."""
    out = []
    for match in CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        end = start + len(text[start:end].rstrip(",;.)"))
        if any(start < b and a < end for a, b in known):
            continue
        if guess_bits(text[start:end], words) >= min_bits:
            out.append((start, end))
    return out


def find_credentials(docs: DataFrame, words: dict[str, int], min_bits: float = MIN_BITS) -> DataFrame:
    """Add ``credentials``: the kind, start and end of every credential in ``text``.

    Kinds are those of ``FORMATS`` and ``guess``, for a value whose guessing cost tells it from
    ordinary words; spans are code points, ordered by start and then kind. Null and empty texts have
    none. Every input column is kept but one named ``credentials``, which is replaced; repeated rows
    and null ids are treated like any others. ``words`` maps common words to their ranks, see
    ``common_words``; its size does not depend on the corpus.
    """
    text_at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(words)
    ship_by_value(__name__)

    def make():
        ranks = shared.value

        def credentials(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(text_at)
            found: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
            for order, (kind, hint) in enumerate(HINTS.items()):
                hits = pc.fill_null(pc.match_substring_regex(texts, hint), False)
                for i in pc.indices_nonzero(hits).to_pylist():
                    text = texts[i].as_py()
                    if kind == "guess":
                        spans = guessed_spans(text, [s[1:] for s in found[i]], ranks, min_bits)
                    else:
                        spans = spans_of_format(text, kind)
                    found[i] += [(kind, *span) for span in spans]
            kinds = list(HINTS)
            rows = [[{"kind": k, "start": a, "end": b}
                     for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))] for spans in found]
            return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                                       ("end", pa.int64())])))]

        return credentials

    return annotate(docs, "credentials array<struct<kind: string, start: long, end: long>>", make)


def credential_report(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """For each document the number of credentials by format, and all spans as text."""
    found = F.col("credentials")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str):
        return F.size(F.filter(found, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_format = joined(F.filter(found, lambda s: s.kind != "guess"))
    return find_credentials(docs.select("doc_id", "text"), words).select(
        "doc_id", *map(count, FORMATS), F.sha2(by_format, 256).alias("base_sha256"), joined(found).alias("spans"))


def credentials_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Credentials in every document; common words come from a public vocabulary."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return credential_report(read_corpus(spark, tables_dir, "documents"), common_words(vocabulary))
