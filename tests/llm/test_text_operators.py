"""Each text operator against a plain statement of its rule, on small rows with odd cases."""

import collections
import hashlib
import os
import pathlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from audienceflow.llm import (decontamination, language_id, licenses, line_dedup, near_duplicates,
                              quality, sentence_pieces, sharded_table, token_files, toxicity)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG_LINE = "This line is long enough to count as repeated."
# Made-up texts; ids repeat and are missing on purpose.
ROWS = [(1, None), (2, ""), (3, f"one\n  {LONG_LINE.upper()} \ntwo"), (4, f"{LONG_LINE}\n\nshort"),
        (5, LONG_LINE), (5, LONG_LINE), (None, f"x\n{LONG_LINE}"), (6, " \t\n "), (7, "word " * 30_000),
        (8, "Under the MIT License. Under the MIT-License; CC BY-NC"), (9, "é ßü 漢字 😀  a"), (10, "two words")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in ROWS], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_lines_stay_in_the_last_document_only(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for i, t in ROWS:
        for line in (t or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, t in ROWS:
        own = -1 if i is None else i
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_repeated_lines(docs)
    assert collections.Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) \
        == collections.Counter(expected)
    assert {r.score for r in got.collect()} == {"kept"}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    hashed = line_dedup.PerfectHash.of(keys)
    assert sorted(hashed.numbers(keys)) == list(range(5000))


def test_base_licence_phrases_are_found_where_they_stand(docs, empty):
    got = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, t in ROWS:
        assert got[i].n_words == len(word.findall((t or "").translate(LOWER)))
    row = got[8]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (3, 0, 8, "cc-by-nc,mit")
    assert got[1].first_word is None and got[1].labels == "" and got[1].score == 0
    assert licenses.license_report(empty).count() == 0


def test_tokens_read_from_files_are_the_library_s(spark, docs, empty, workdir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = token_files.read_documents(token_files.write_tokens(docs, path, workdir)).collect()
    start = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in ROWS]
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == collections.Counter(
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert token_files.read_documents(token_files.write_tokens(empty, path, workdir)).count() == 0


def test_words_are_encoded_as_in_their_text():
    encode = token_files.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(4)
    # Made up from characters at which the library splits, joins or replaces something.
    parts = list("ab Z 9 ²½ª\n\t.,'s\"é×中の\u0085\xad\x1c-") + ["<|endoftext|>", "'re", " the", "\n\n"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(5000)] + ["a<|endoftext|>b"]
    found = [np.frombuffer(ids, encode.dtype).tolist() for ids in encode(texts)]
    assert found == [e.ids for e in encode.library.encode_batch(texts, add_special_tokens=False)]
    assert len(found[-1]) == 3


def test_new_words_are_split_together_and_encoded_once(monkeypatch):
    encode = token_files.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    merged, merge, splits, split = [], encode.merge, [], token_files._SPLIT
    encode.merge = lambda piece: merged.append(piece) or merge(piece)
    monkeypatch.setattr(token_files, "_SPLIT", lambda text: splits.append(text) or split(text))
    # Made-up words; the same ones come back in other texts, alone and before a full stop.
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    for end in (" ", ". ", " "):
        texts = ["x " + end.join(words), "x " + end.join(reversed(words))]
        found = [np.frombuffer(ids, encode.dtype).tolist() for ids in encode(texts)]
        assert found == [e.ids for e in encode.library.encode_batch(texts, add_special_tokens=False)]
    assert len(merged) == len(set(merged)) == len(words) + 2  # with x and the full stop
    assert len(splits) == 2


def test_sequences_are_of_equal_length_and_masked(spark, workdir):
    rows = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    file = token_files.TokenFile(token_files.write_tokens(rows, path, workdir).first().path)
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == token_files.SEQUENCE and sum(mask.to_pylist()) == 4
    file.close()


def test_pieces_and_their_text_are_the_library_s(docs):
    import sentencepiece
    path = sentence_pieces.default_model()
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceBpe(path)
    random.seed(5)
    parts = [" ", "  ", "\n", "a", "the", "é", "漢", "▁", "<0x0A>", "<s>", "aaaa", "😀", "\x00", "ing", "."]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)] + ["ab" * 3000]
    for text, ids in zip(texts, own.encode(texts)):
        ids = np.frombuffer(ids, "<i4")
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())
    got = {r.doc_id: r for r in sentence_pieces.piece_digests(docs, path).collect()}
    assert got[1].n_tokens == 0
    assert got[9].ids_sha256 == hashlib.sha256(",".join(map(str, library.encode(ROWS[10][1]))).encode()).hexdigest()


def _linked(texts, width, percent):
    """Smallest row number that links lead to, by comparing all pairs."""
    sets = []
    for t in texts:
        words = re.findall("[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    random.seed(width)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "one", "one", "two words", " \n"]
    for _ in range(12):
        base = random.choices(words, k=random.randint(8, 150))
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randint(0, 6)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows, width, percent).collect()
    assert sorted(map(tuple, got)) == _linked(texts, width, percent)
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_only_similar_sets_have_a_part_in_common():
    random.seed(6)
    texts = []
    for size in [10, 11, 19, 38, 57, 100, 171, 400, 3000] * 20:
        # As different as similar sets may be: 90 in a hundred of all their tokens are in both.
        tokens = random.sample(range(1 << near_duplicates.TOKEN_BITS), size)
        lost = random.randint(0, size // 10)
        texts += [tokens[lost:], tokens[:size - size // 10 + lost]]
    sets = [np.sort(np.array(t, np.uint64)) for t in texts]
    marks, owner = near_duplicates.part_marks(np.concatenate(sets), np.array([len(x) for x in sets]), 90)
    holders = collections.defaultdict(set)
    for mark, k in zip(marks.tolist(), owner.tolist()):
        holders[mark].add(k)
    met = {(a, b) for found in holders.values() for a in found for b in found if a < b}
    assert met == {(k, k + 1) for k in range(0, len(sets), 2)}


def test_unrelated_texts_with_common_shingles_do_not_meet(spark):
    random.seed(7)
    texts = [" ".join(random.choices("abcdefghijkl", k=300)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[0] + " m"])), "doc_id long, text string")
    sets = near_duplicates.shingle_sets(rows, 3, 90)
    assert near_duplicates.meeting_sets(sets, 90).select("set").distinct().count() == 2


def test_a_shard_is_read_without_the_others(spark, monkeypatch):
    monkeypatch.setattr(sharded_table, "SHARD_KEYS", 100)
    rows = spark.range(1000).select("id", (F.col("id") * 2).cast("double").alias("twice"))
    table = sharded_table.ShardedTable.of(rows, "numbers")
    place, found = table.find(np.arange(1100))
    assert len(set(place[:1000].tolist())) == 1000 and (place[:1000] > 0).all() and not place[1000:].any()
    assert found[0].tolist() == [*range(0, 2000, 2), *[0] * 100]
    sharded_table._load.cache_clear()
    for other in range(table.shards - 1):
        for file in pathlib.Path(table.path, f"shard={other}").glob("*.parquet"):
            file.write_bytes(b"not a table, made up for the test")
    assert table.find(np.array([table.shards - 1]))[1].tolist() == [[2.0 * (table.shards - 1)]]
    none = sharded_table.ShardedTable.of(rows.limit(0), "none")
    assert none.find(np.arange(3))[0].tolist() == [0, 0, 0]


def test_sets_go_only_to_groups_with_two_of_their_rare_tokens(spark):
    def met(token, *sets):
        return [(s, 100, token << near_duplicates.BAND_BITS | band, min(sets)) for s in sets for band in (20, 21)]

    meeting = spark.createDataFrame([*met(5, 1, 2), *met(6, 1, 3), *met(7, 1, 3)], "set long, n long, token long, leader long")
    place = spark.createDataFrame([(k, 100, k, 0) for k in (1, 2, 3)], "set long, n long, home long, part long")
    sent = near_duplicates.sent_sets(meeting, place, 80).select("set", "home").collect()
    assert sorted(map(tuple, sent)) == [(1, 3), (3, 1)]


@pytest.mark.parametrize("percent", [50, 80, 87])
def test_similar_sets_share_two_of_their_rarest_tokens(percent):
    random.seed(percent)
    for _ in range(3000):
        union = sorted(random.sample(range(10_000), random.randint(2, 60)))
        lost = random.sample(union, random.randint(1, max(1, len(union) * (100 - percent) // 100)))
        cut = random.randint(0, len(lost))
        a, b = ([t for t in union if t not in gone] for gone in (lost[:cut], lost[cut:]))
        common = len(set(a) & set(b))
        if 100 * common >= percent * len(union):
            count = near_duplicates._rarest(np.array([len(a), len(b)]), percent)
            assert len(set(a[:count[0]]) & set(b[:count[1]])) >= min(2, common)


def test_edited_benchmark_passages_are_found(spark, empty):
    random.seed(3)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(random.choices(words, k=random.randint(15, 50)))) for k in range(60)]
    rows = []
    for k, text in items:
        copy = text.split()
        for _ in range(len(copy) // 10):
            copy[random.randrange(len(copy))] = "other"
        rows += [(k, " ".join(random.choices(words, k=99) + copy + random.choices(words, k=99))),
                 (1000 + k, " ".join(random.choices(words, k=200)))]
    benchmark = spark.createDataFrame([*items, (None, "x"), (99, None)], "item_id long, text string")
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    found = {(r.doc_id, x.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() for x in r.leaks}
    assert found <= {(k, k) for k, _ in items} and len(found) >= 0.9 * len(items)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_benchmark_passages_are_found_wherever_their_edits_are(spark):
    random.seed(4)
    words = [f"w{k}" for k in range(40)]
    items = [(k, random.choices(words, k=k)) for k in (1, 4, 5, 9, 10, 23, 50) for _ in range(3)]
    items = [(k, item) for k, (_, item) in enumerate(items)]
    texts = []
    for _, item in items:
        e = len(item) // 5
        spread = [w if n % 2 == 0 or n > 2 * e else "other" for n, w in enumerate(item)]
        one_more = ["other"] * (e + 1) + item[e + 1:]
        for copy in (item, item[e:], item[:len(item) - e], ["other"] * e + item[e:], spread, one_more):
            texts.append(random.choices(words, k=30) + copy + random.choices(words, k=30))
            texts.append(copy)

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for k, word in enumerate(item, 1):
            new = [k]
            for n, other in enumerate(text):
                new.append(min(row[n] + (word != other), row[n + 1] + 1, new[n] + 1))
            row = new
        return min(row)

    expected = {(d, k, distance(item, text)) for d, text in enumerate(texts) for k, item in items
                if distance(item, text) <= len(item) // 5}
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in items], "item_id long, text string")
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, x.item_id, x.distance) for r in found for x in r.leaks} == expected


def test_case_and_punctuation_of_any_script_are_no_edits(spark):
    # Made-up passages.
    items = ["El niño comió después una piña", "Die große Straße führt übers schöne Gebirge", "Ο λογος της ημερας",
             "L'été dernier à l'école"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [t for i in items for t in (i.upper(), "«\u00a0" + i.replace(" ", "”\u00a0—“").replace("'", "’") + "…»")]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.text, x.item_id, x.distance) for r in found for x in r.leaks} \
        == {(k, t, k // 2, 0) for k, t in enumerate(texts)}


def test_every_word_pair_counts_for_toxicity(spark):
    # Made-up texts of 640,000 pairs. Words are as frequent in both classes; only pairs tell them apart.
    n = 800
    rows = [(1, " ".join(f"w{a} w{b}" for b in range(n) if (a + b) % 2 == odd) + f" w{a}", 1 - odd)
            for a in range(n) for odd in (0, 1)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    pairs = spark.createDataFrame([(a + b, f"w{a} w{b}") for a in range(0, n, 7) for b in range(0, n, 7)],
                                  "doc_id long, text string")
    wrong = toxicity.score_toxicity(pairs, model).where("(whole > 0) != (doc_id % 2 = 0)")
    assert wrong.count() == 0


@pytest.mark.parametrize("job, label, least", [
    (language_id.language_id_job, "lang", 0.9), (quality.quality_job, "quality", 0.95),
    (toxicity.toxicity_job, "toxic", 0.85)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    table = "documents" if label == "lang" else "labels"
    truth = spark.read.parquet(f"{sf001}/{table}.parquet").select("doc_id", label)
    got = job(spark, sf001).where("held_out").join(truth, "doc_id").toPandas()
    predicted = got["lang_pred" if label == "lang" else "predicted"]
    assert (predicted == got[label]).mean() >= least


def test_classifiers_take_odd_rows(docs, empty):
    tongues = language_id.learn_dictionaries(empty.selectExpr("doc_id", "text", "score as lang"))
    assert tongues == {} and {r.lang_pred for r in language_id.identify_languages(docs, tongues).collect()} == {"und"}
    odds = quality.learn_quality(empty.selectExpr("doc_id", "text", "1 as label"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, odds).collect())
    model = toxicity.learn_toxicity(empty.selectExpr("doc_id", "text", "1 as label"))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
