"""Licence scan: find licence statements by the positions of their rarest words.

Every statement of ``STATEMENTS`` is a template. The words of all templates are counted over the
whole corpus, and each template is indexed under its rarest words together with their positions
in it. A text is cut into words once; each occurrence of an indexed word proposes the place where
the template would have to begin, and only places on which all indexed words of a template agree
are compared with its mandatory phrase, word by word.

All steps are DataFrame functions on the row itself, so nothing but the word counts is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus

# Label, mandatory phrase, and the words that usually follow it; the phrase alone decides, the
# rest only raises the score. Words are lower case, without punctuation.
STATEMENTS = [
    ("mit", "under the mit license", ""),
    ("apache-2", "apache license version 2", ""),
    ("cc-by-nc", "cc by nc", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license version 2", ""),
    ("gpl-3", "gnu general public license version 3", ""),
    ("lgpl", "gnu lesser general public license", ""),
    ("agpl-3", "gnu affero general public license", "version 3"),
    ("mpl-2", "mozilla public license", "version 2 0"),
    ("cc-by-sa", "cc by sa", ""),
    ("cc0", "cc0 1 0 universal", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
]
#: Labels whose places are counted in ``n_base``: the first three statements.
BASE_STATEMENTS = 3

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    phrase: list[str]
    usual: list[str]
    base: bool


TEMPLATES = [Template(label, phrase.split(), usual.split(), i < BASE_STATEMENTS)
             for i, (label, phrase, usual) in enumerate(STATEMENTS)]


def _split(text: Column) -> Column:
    # lower() also turns the Kelvin sign and the dotted capital I into ASCII letters; they are
    # letters of their own here.
    own = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")),
                    F.lit("İ"), F.lit("ı"))
    return F.split(F.lower(own), SEPARATORS)


def word_document_counts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many texts each word of the templates occurs, over all texts."""
    vocabulary = sorted({w for t in TEMPLATES for w in t.phrase + t.usual})
    found = F.array_intersect(_split(F.col(text)), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def scan_licenses(docs: DataFrame, text: str = "text", rare_words: int = 2) -> DataFrame:
    """Add the licence statements found in each text.

    New columns (an input column of the same name is replaced):

    * ``n_words``: words of the text, runs of characters other than ASCII punctuation, white
      space and controls;
    * ``places``: array of (label, start, base, share), one for each statement found, where
      ``start`` counts words from 0 and ``share`` is the part of the template's words in place.

    Null and empty texts have 0 words and no places. Repeated rows are scanned alike.
    """
    counts = word_document_counts(docs, text)
    anchors = [sorted({w: i for i, w in reversed(list(enumerate(t.phrase)))}.items(),
                      key=lambda a: (counts[a[0]], a[0]))[:rare_words] for t in TEMPLATES]
    indexed = sorted({w for a in anchors for w, _ in a})

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "places")]
    words = docs.select(*[F.col(f"`{c}`") for c in kept], _split(F.col(text)).alias("_words"))
    # A separator at either end leaves an empty string there, which is no word.
    lead = (F.element_at("_words", 1) == "").cast("int")
    tail = ((F.size("_words") > 1) & (F.element_at("_words", -1) == "")).cast("int")
    hits = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(indexed), F.struct(
        w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    rows = words.select(*[F.col(f"`{c}`") for c in kept], "_words", lead.alias("_lead"),
                        (F.size("_words") - lead - tail).cast("long").alias("n_words"),
                        hits.alias("_hits"))

    def proposed(word: str, at: int) -> Column:
        """Where a template would begin, by each occurrence of its word number ``at``."""
        return F.transform(F.filter("_hits", lambda h: h["word"] == word), lambda h: h["at"] - at)

    def places(t: Template, rare: list[tuple[str, int]]) -> Column:
        begin = proposed(*rare[0])
        for word, at in rare[1:]:
            begin = F.array_intersect(begin, proposed(word, at))
        phrase = F.array(*map(F.lit, t.phrase))
        sure = F.filter(begin, lambda s: (s >= 0) & (F.slice("_words", F.greatest(s, F.lit(0)) + 1,
                                                             len(t.phrase)) == phrase))
        total = len(t.phrase) + len(t.usual)

        def share(s: Column) -> Column:
            more = F.lit(len(t.phrase))
            for k, w in enumerate(t.usual):
                more += F.coalesce(F.get("_words", s + len(t.phrase) + k) == w,
                                   F.lit(False)).cast("int")
            return more / F.lit(float(total))

        return F.transform(sure, lambda s: F.struct(
            F.lit(t.label).alias("label"), (s - F.col("_lead")).cast("long").alias("start"),
            F.lit(t.base).alias("base"), share(s).alias("share")))

    every = F.concat(*[places(t, a) for t, a in zip(TEMPLATES, anchors)])
    none = F.filter(every, lambda p: F.lit(False))
    found = F.when(F.size("_hits") > 0, every).otherwise(none)
    return rows.select(*[F.col(f"`{c}`") for c in kept], "n_words", found.alias("places"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its licence labels and where the base statements stand."""
    base = F.filter("places", lambda p: p["base"])
    found = scan_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "places", F.transform(base, lambda p: p["start"]).alias("starts"),
        F.transform(base, lambda p: p["label"]).alias("base"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.transform("places", lambda p: p["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def license_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_report(read_corpus(spark, tables_dir, "documents"))
