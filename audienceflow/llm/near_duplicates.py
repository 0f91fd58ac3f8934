"""Near-duplicate documents: an exact Jaccard join of word shingles through a token-group matrix.

1. Each text becomes its set of shingles. Equal sets are one set from here on.
2. Sets meet if they may be similar. At a high similarity the tokens are dealt by their value into
   one part more than similar sets have differences, so that one part at least is the same in both.
   A part holds several tokens, so unrelated sets hardly ever meet, however many there are.
   At a lower similarity the parts would be too small for that. There, two sets meet if they share
   tokens among the first ``(1 - s)`` part of each, in an order that puts rare tokens first.
3. Sets that meet are put into groups of bounded size. A group keeps the union of its tokens. A set
   is sent to the groups that it meets, not to their members, and opens a group only if enough of
   its tokens are in the union.
   To find that out cheaply, a share of the tokens is compared first; whole sets only go to groups
   in which they may still be similar to another.
4. Groups return which sets hang together, not all pairs; components then grow over the groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from .tables import read_corpus, stored
from .text_arrays import hash_spans, mix, runs, shingles, text_blocks

TOKEN_BITS = 46
TOKEN_MASK = np.uint64((1 << TOKEN_BITS) - 1)
#: Cells of the table of token counts, and of each piece of it that tasks pass on.
CELLS, CELLS_PER_PIECE = 1 << 20, 1 << 12
#: Tokens of the sets in one group, and of the sets from outside that one task compares with it.
GROUP_TOKENS = 1_000_000
#: Least similarity, in a hundred, at which sets meet by equal parts.
PARTS_FROM = 88
#: Parts of fewer tokens are compared together with most of the next part.
PART_TOKENS = 5
#: Tokens whose parts are worked out at a time, and parts that one task compares.
CHUNK_TOKENS, TASK_PARTS = 1 << 18, 2_000_000
#: Rare tokens that one task compares, and bits for the band of sizes after the token.
TASK_TOKENS, BAND_BITS = 500_000, 16


def _tokens(block, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = runs(block)
    found, owner = shingles(hash_spans(block.data, starts, ends), owner, width)
    return found >> np.uint64(64 - TOKEN_BITS), owner


def _rarity(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell of the count table, the bit length of the number of tokens in it."""
    def count(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens, _ = _tokens(block, width)
                cells += np.bincount((tokens & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        pieces = cells.reshape(-1, CELLS_PER_PIECE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(pieces)), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
            names=["piece", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return pd.DataFrame({"piece": [rows["piece"].iloc[0]], "counts": [total.tobytes()]})

    # In two steps, so that no task adds up the tables of all others.
    parts = docs.select("text").mapInArrow(count, "piece int, counts binary")
    some = parts.groupBy("piece", F.pmod(F.spark_partition_id(), F.lit(64))).applyInPandas(add, parts.schema)
    pieces = some.groupBy("piece").applyInPandas(add, parts.schema).toPandas().sort_values("piece")
    if pieces.empty:
        return np.zeros(CELLS, np.uint8)
    return np.frexp(np.concatenate([np.frombuffer(c, np.int64) for c in pieces["counts"]]).astype(float))[1] \
        .clip(0, 31).astype(np.uint8)


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` shingles, ``set``, its hash, and ``tokens``, the rarest first.

    ``set`` is null without words. Where sets meet by equal parts, ``tokens`` are in the order of
    their values.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(
        np.zeros(CELLS, np.uint8) if percent >= PARTS_FROM else _rarity(docs, width))

    def build(batches):
        rarity = shipped.value.astype(np.uint64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens, owner = _tokens(block, width)
                # Text, rarity and token in one number, so that one sort orders all sets.
                key = (owner.astype(np.uint64) << np.uint64(51)
                       | rarity[(tokens & np.uint64(CELLS - 1)).astype(np.int64)] << np.uint64(TOKEN_BITS) | tokens)
                key.sort()
                key = key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key
                ends = np.searchsorted(key >> np.uint64(51), np.arange(block.n_texts, dtype=np.uint64), side="right")
                n = np.diff(np.r_[0, ends])
                tokens = key & TOKEN_MASK
                sums = np.r_[np.uint64(0), np.cumsum(mix(tokens + np.uint64(1)))]
                name = mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)
                raw = tokens.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                offsets = (np.r_[0, ends] * 6).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.n_texts), pa.array(n), pa.array(name, mask=n == 0),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.n_texts,
                                                      [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).cast(pa.binary())],
                    names=["doc_id", "n", "set", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n long, set long, tokens binary")


def _numbers(raw: bytes, size: int = 6) -> np.ndarray:
    """Tokens stored in ``size`` bytes each, as numbers."""
    wide = np.zeros((len(raw) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(raw, np.uint8).reshape(-1, size)
    return wide.view(np.uint64).ravel()


def _dealt(task: np.ndarray, packed: np.ndarray) -> pa.RecordBatch:
    """``task`` and ``marks``: the rows of bytes that go to each task, in one value."""
    order = np.argsort(task, kind="stable")
    found, begin = np.unique(task[order], return_index=True)
    packed = packed[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)),
         pa.array([packed[a:b].tobytes() for a, b in zip(begin, [*begin[1:], len(task)])], pa.binary())],
        names=["task", "marks"])


def _bands(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Similar sets are in the same band of sizes or in neighbouring ones."""
    return np.floor(np.log(sizes) / np.log(100 / percent) - 1e-6)


def part_marks(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the parts of each set, and the number of the set; similar sets have one in common.

    ``tokens`` are those of all sets in turn, ascending in each. Each set is parted for its own band of
    sizes and for the one below.

    With fewer differences than parts in a circle, some part without a difference is followed by one
    with at most one. A part of few tokens is therefore marked three times, each time together with
    the next part but for another third of it.
    """
    sums = np.r_[np.uint64(0), np.cumsum(mix(tokens + np.uint64(1)))]
    high, owner = tokens >> np.uint64(TOKEN_BITS - 32), np.repeat(np.arange(len(sizes)), sizes)
    own_band = _bands(sizes, percent)
    marks, owners = [], []
    for band in (own_band, own_band - 1):
        # The smaller of two similar sets has at most ``largest`` tokens here.
        largest = np.floor((100 / percent) ** (band + 1 + 2e-6)).astype(np.int64)
        parts = largest * (100 - percent) // percent + 1
        begin = np.cumsum(parts) - parts
        cells = 3 * begin[owner] + (high * (3 * parts[owner]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(cells, minlength=3 * parts.sum())
        ends = np.cumsum(counts)
        thirds = (sums[ends] - sums[ends - counts]).reshape(-1, 3)
        whole, few = thirds.sum(axis=1), counts.reshape(-1, 3).sum(axis=1) < PART_TOKENS
        of = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(of)) - begin[of]
        after = np.where(number + 1 == parts[of], begin[of], np.arange(len(of)) + 1)
        place = ((band[of].astype(np.int64) + 2 << 32) + number).astype(np.uint64)
        mark = mix(whole + mix(place + np.uint64(1)))
        # Sets in a single part are similar to none but themselves.
        several = parts[of] > 1
        marks.append(mark[several & ~few])
        owners.append(of[several & ~few])
        weak = np.flatnonzero(several & few)
        for k in range(3):
            marks.append(mix(mark[weak] + mix(whole[after[weak]] - thirds[after[weak], k] + np.uint64(k + 1))))
            owners.append(of[weak])
    return np.concatenate(marks), np.concatenate(owners)


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """For each mark that several sets have, these sets with the least of them."""
    raw = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(-1, 13)
    marks = _numbers(raw[:, :5].tobytes(), 5)
    order = np.argsort(marks)
    equal = marks[order[1:]] == marks[order[:-1]]
    order = order[np.r_[False, equal] | np.r_[equal, False]]
    marks, sets = marks[order], raw[order, 5:].copy().view(np.int64).ravel()
    order = np.lexsort((sets, marks))
    marks, sets = marks[order], sets[order]
    first = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]]) if len(marks) else np.zeros(0, np.int64)
    length = np.diff(np.r_[first, len(marks)])
    met = np.repeat(sets[first] != sets[first + length - 1], length)
    return pd.DataFrame({"token": np.repeat(sets[first], length)[met], "set": sets[met]}).drop_duplicates()


def _meeting_by_parts(sets: DataFrame, percent: int) -> DataFrame:
    known = sets.where("n > 0")
    tokens = known.agg(F.sum("n")).first()[0] or 0
    tasks = 1 + int(tokens * 3 * (100 - percent) / percent / TASK_PARTS)

    def mark(batches):
        for batch in batches:
            names = batch.column(0).to_numpy()
            sizes = batch.column(1).to_numpy()
            ends, first = np.cumsum(sizes), 0
            while first < len(names):
                done = ends[first] - sizes[first]
                last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_TOKENS, side="right")))
                raw = b"".join(batch.column(2).slice(first, last - first).to_pylist())
                marks, owner = part_marks(_numbers(raw), sizes[first:last], percent)
                packed = np.empty((len(marks), 13), np.uint8)
                packed[:, :5] = marks.view(np.uint8).reshape(-1, 8)[:, :5]
                packed[:, 5:] = names[first:last][owner].view(np.uint8).reshape(-1, 8)
                yield _dealt((marks >> np.uint64(40)) % np.uint64(tasks), packed)
                first = last

    marked = known.select("set", "n", "tokens").mapInArrow(mark, "task long, marks binary")
    met = stored(marked.groupBy("task").applyInPandas(_meet, "token long, set long"), "met-sets").distinct()
    return met.join(known.select("set", "n").distinct(), "set").select(
        "set", "n", "token", F.col("token").alias("leader"))


def _some_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``set``, ``n`` and ``some``: those of its tokens that fall into a share of the token space.

    The share is two and a half times that in which similar sets may differ.
    """
    share = np.uint64(min(1.0, 2.5 * (100 - percent) / 100) * (1 << 20))

    def choose(batches):
        for batch in batches:
            some = []
            for raw in batch.column(2):
                tokens = _numbers(raw.as_py())
                some.append(tokens[mix(tokens) >> np.uint64(44) < share].view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(some, pa.binary())], names=["set", "n", "some"])

    return sets.mapInArrow(choose, "set long, n long, some binary")


def _promising(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a group, and those sent to it, that can be similar to another one there.

    A set similar to another lacks at most ``100 - percent`` in a hundred of its tokens there.
    """
    sets = [_numbers(some) for some in rows["some"]]
    union, count = np.unique(np.concatenate(sets), return_counts=True)
    alone = np.array([np.count_nonzero(count[np.searchsorted(union, s)] == 1) for s in sets])
    left = rows.loc[100 * alone <= (100 - percent) * rows["n"].to_numpy(), ["set", "home", "part", "load", "member"]]
    return left if left["member"].any() and len(left) > 1 else left[:0]


class _Group:
    """The sets of a group: the union of their tokens, and for each token the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.sets = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.begin, self.count = np.unique(every[order], return_index=True, return_counts=True)

    def similar(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Members that are similar to a set; none if too few of its tokens are in the union."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < percent * len(tokens):
            return np.zeros(0, np.int64)
        count = self.count[at]
        places = np.arange(count.sum()) + np.repeat(self.begin[at] - np.cumsum(count) + count, count)
        shared = np.bincount(self.sets[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(tokens) - shared))


def _link(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges that connect all sets of one group, and those sent to it, that hang together in it."""
    inside = rows["member"].to_numpy(bool)
    names, sets = rows["set"].to_numpy(), [_numbers(t) for t in rows["tokens"]]
    members, others = np.flatnonzero(inside), np.flatnonzero(~inside)
    group, label = _Group([sets[i] for i in members]), np.arange(len(members))
    for k, i in enumerate(members):
        near = np.unique(label[group.similar(sets[i], percent)])
        if len(near) > 1:
            label[np.isin(label, near)] = near[0]
        if not label.any():
            break
    edges = [(names[i], names[members[c]]) for i, c in zip(members, label) if names[members[c]] != names[i]]
    for i in others:
        edges += [(names[i], names[members[c]]) for c in np.unique(label[group.similar(sets[i], percent)])]
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def _rarest(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest tokens a set has to compare to share two of them with each similar set.

    The least overlap of two similar sets is their size times ``percent``, rounded up. Sets so small
    that one more token is too much are similar to none but themselves.
    """
    return np.where(sizes * 100 >= percent * (sizes + 1), np.minimum(sizes, sizes + (-sizes * percent) // 100 + 2), 0)


def _share(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each token that several sets of similar size have, these sets with the least of them."""
    raw = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(-1, 18)
    tokens = _numbers(raw[:, :6].tobytes())
    order = np.argsort(tokens)
    equal = tokens[order[1:]] == tokens[order[:-1]]
    order = order[np.r_[False, equal] | np.r_[equal, False]]
    sets, sizes = raw[order, 6:14].copy().view(np.int64).ravel(), raw[order, 14:].copy().view(np.uint32).ravel()
    # With its own band and the next one in the key, similar sets still meet, and sets of other sizes don't.
    key = (tokens[order] << np.uint64(BAND_BITS)).view(np.int64) + _bands(sizes, percent).astype(np.int64) + 1
    key, sets, sizes = np.r_[key, key + 1], np.r_[sets, sets], np.r_[sizes, sizes]
    order = np.lexsort((sets, key))
    key, sets, sizes = key[order], sets[order], sizes[order]
    once = np.r_[True, (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])][:len(key)]
    key, sets, sizes = key[once], sets[once], sizes[once]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    length = np.diff(np.r_[first, len(key)])
    met = np.repeat(length > 1, length)
    return pd.DataFrame({"set": sets[met], "n": sizes[met].astype(np.int64), "token": key[met],
                         "leader": np.repeat(sets[first], length)[met]})


def _meeting_by_rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    known = sets.where("n > 0")
    tokens = known.agg(F.sum("n")).first()[0] or 0
    tasks = 1 + int(tokens * (100 - percent) / 100 / TASK_TOKENS)

    def mark(batches):
        for batch in batches:
            # Equal sets need to be sent once only.
            names, rows = np.unique(batch.column(0).to_numpy(), return_index=True)
            sizes = batch.column(1).to_numpy()[rows]
            count = _rarest(sizes, percent)
            if count.any():
                whole = batch.column(2)
                raw = b"".join(whole[r].as_py()[:6 * c] for r, c in zip(rows.tolist(), count.tolist()))
                packed = np.empty((count.sum(), 18), np.uint8)
                packed[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
                packed[:, 6:14] = np.repeat(names, count).view(np.uint8).reshape(-1, 8)
                packed[:, 14:] = np.repeat(sizes.astype(np.uint32), count).view(np.uint8).reshape(-1, 4)
                yield _dealt(mix(_numbers(raw)) % np.uint64(tasks), packed)

    marked = known.select("set", "n", "tokens").mapInArrow(mark, "task long, marks binary")
    return marked.groupBy("task").applyInPandas(
        lambda rows: _share(rows, percent), "set long, n long, token long, leader long")


def meeting_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``set``, ``n``, ``token`` and ``leader``: sets that may be similar have a token in common.

    ``leader`` is the least set with the token. Rare tokens have the band of sizes in their last bits.
    """
    if percent >= PARTS_FROM:
        return _meeting_by_parts(sets, percent)
    return _meeting_by_rare_tokens(sets, percent)


def sent_sets(meeting: DataFrame, place: DataFrame, percent: int) -> DataFrame:
    """``set``, ``n``, ``home`` and ``part``: each set with the groups, except its own, that it has to go to."""
    groups = (meeting.select("token", "set").join(place, "set").groupBy("token", "home", "part")
              .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    # Similar sets are of similar size.
    alike = (F.col("n") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("n") * percent)
    met = meeting.select("token", "set", "n").join(groups, "token").where(alike)
    if percent >= PARTS_FROM:
        sent = met.select("set", "n", "home", "part").distinct()
    else:
        # Similar sets share two of their rarest tokens, unless they may have only one in common at all.
        token = F.shiftright("token", BAND_BITS)
        sent = (met.groupBy("set", "n", "home", "part").agg(F.min(token).alias("one"), F.max(token).alias("other"))
                .where((F.col("one") < F.col("other")) | (F.col("n") * percent <= 100)).drop("one", "other"))
    return sent.join(place.select("set", "home", "part"), ["set", "home", "part"], "left_anti")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets that connect exactly the sets connected by similar pairs."""
    meeting = stored(meeting_sets(sets, percent), "meeting-sets")
    # Sets that meet the same leader are likely alike; large groups are cut by a hash.
    home = meeting.groupBy("set").agg(F.min("leader").alias("home"), F.max("n").alias("n"))
    cuts = home.groupBy("home").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("cuts"))
    place = stored(home.join(cuts, "home").select(
        "set", "n", "home", F.pmod(F.xxhash64("set"), "cuts").alias("part")), "set-groups")
    sent = stored(sent_sets(meeting, place, percent), "sent-sets")
    loads = sent.groupBy("home", "part").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("loads"))
    members = (place.join(loads, ["home", "part"], "left")
               .withColumn("load", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("loads", F.lit(1)) - 1))))
    visitors = sent.join(loads, ["home", "part"]).withColumn("load", F.pmod(F.xxhash64("set"), "loads"))
    columns = ["set", "home", "part", "load"]
    seats = members.select(*columns, F.lit(True).alias("member")).union(
        visitors.select(*columns, F.lit(False).alias("member")))
    # A set alone in its group, to which none is sent, has nothing to be compared with.
    busy = seats.groupBy("home", "part", "load").count().where("count > 1").drop("count")
    seats = stored(seats.join(busy, ["home", "part", "load"]), "seats")

    # Equal texts have equal sets; the one with the smallest id stands for them.
    chosen = sets.groupBy("set").agg(F.min("doc_id").alias("_doc"))

    def gathered(seats: DataFrame, shape):
        wanted = broadcast_if_small(seats.select("set").distinct().join(chosen, "set"))
        once = sets.select("doc_id", "set", "n", "tokens").join(wanted, "set").where(
            F.col("doc_id").eqNullSafe(F.col("_doc")))
        return shape(once.select("set", "n", "tokens")).join(broadcast_if_small(seats), "set").groupBy(
            "home", "part", "load")

    seats = stored(gathered(seats, lambda whole: _some_tokens(whole, percent)).applyInPandas(
        lambda rows: _promising(rows, percent), seats.schema), "promising-seats")
    return gathered(seats, lambda whole: whole.drop("n")).applyInPandas(
        lambda rows: _link(rows, percent), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, by alternating star steps.

    Nodes without an edge are left out.
    """
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")).distinct() if large else \
            pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = both.join(least, "a")
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else \
            joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", "m"))
        return moved.where("a != b").distinct()

    pairs, before = stored(edges.where("a != b").distinct(), "edges"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        pairs, before = stored(star(star(pairs, True), False), "edges"), state


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id`` and ``text``.

    A shingle is ``width`` consecutive words, separated by ASCII white space, with A-Z in lower
    case; a text of fewer words is one shingle. Texts are linked if they share at least ``percent``
    in a hundred of the shingles they have together. ``component_id`` is the smallest id that links
    lead to. Null texts and texts without words have no shingles and are linked with nothing. Rows
    with the same id are documents of their own; null ids are passed over in ``component_id``
    unless there is no other.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingle-sets")
    roots = components(similar_sets(sets, percent))
    known = sets.select("doc_id", "n", "set").join(roots, F.col("set") == F.col("node"), "left") \
        .select("doc_id", "n", F.coalesce("root", "set").alias("root"))
    least = known.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_corpus(spark, tables_dir, "documents"), width=3, percent=90)
