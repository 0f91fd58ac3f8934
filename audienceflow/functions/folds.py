"""Ordered per-key state machines over sorted partitions.

Some of the bot's rules read their own earlier output (a rejected message
does not move the cooldown, a cache hit does not refresh the cache), so no
window frame expresses them. ``keyed_fold`` hash-partitions rows by key,
sorts each partition by key and event order (Spark's external sort, which
spills), and streams the sorted rows through a small state machine in Arrow
batches. A key's rows are never gathered into one in-memory group: memory
per task is one batch plus one key's state.

``sliced_fold`` does the same for keys of any length: it spreads the rows of a
key that fills the log, such as a flooding account, over many tasks.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir, shared_path
from .joins import broadcast_if_small

# Rows of one key that a task goes through at a time.
SLICE_ROWS = 50_000
#: Arrow types of the results of a rule.
_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(), T.BooleanType: pa.bool_(),
          T.DoubleType: pa.float64()}


def ship_by_value(*modules: str) -> None:
    """Send the code of these modules to Python workers with each task.

    Workers then need only PySpark, not this package on their path.
    """
    from pyspark import cloudpickle

    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _co_locate(df: DataFrame, keys: list[str], order: Sequence[str]) -> DataFrame:
    """Hash-partition by a digest of the keys, then sort by keys and order.

    Partitioning on the digest rather than on the key columns themselves
    keeps this shuffle even when the input is already partitioned by the
    keys (say, by a join on them): that input partitioning may have been cut
    into pieces by adaptive skew handling, which would split a key across
    tasks. A user repartition is never split, so each key stays whole.
    """
    return (df.repartition(F.xxhash64(*keys))
            .sortWithinPartitions(*keys, *order))


class Rule:
    """A state machine for the rows of one key, in order.

    Its state is plain data (numbers, texts, lists and dictionaries), so that it can be stored as
    JSON and taken up again by another task.
    """

    def start(self) -> dict:
        """The state before a key's first row."""
        raise NotImplementedError

    def step(self, state: dict, values: tuple) -> tuple:
        """Take in one row, change ``state``, and return the row's results."""
        raise NotImplementedError

    def settle(self, state: dict, t_us: int) -> dict:
        """The state at a later time, without what has expired by then."""
        return state

    def carry(self, state: dict, tried: dict, end: dict) -> dict:
        """The likely end of rows entered in ``state``, if they lead from ``tried`` to ``end``."""
        return end


def ship_rule(rule: Rule) -> None:
    """Send the code of a rule, and of the rules it is made of, with each task."""
    ship_by_value(__name__, *(c.__module__ for c in type(rule).__mro__ if c is not object))
    for part in vars(rule).values():
        if isinstance(part, Rule):
            ship_rule(part)


def pack_state(state: dict) -> str:
    return json.dumps(state, sort_keys=True)


def _fold(df: DataFrame, keys: list[str], order: Sequence[str], inputs: list[str], rule: Rule,
          start: str | None, outputs: Sequence[tuple[str, T.DataType]] | None, ends: bool) -> DataFrame:
    fields = {f.name: f for f in df.schema.fields}
    given = [*keys, *inputs] if outputs is not None else [*keys, *([start] if start else [])]
    added = [*(outputs or []), *([("end", T.StringType())] if ends else [])]
    schema = T.StructType([fields[c] for c in given] + [T.StructField(n, t, True) for n, t in added])
    columns = list(dict.fromkeys([*keys, *inputs, *([start] if start else [])]))
    at_start = columns.index(start) if start else None
    names, nk, ni = schema.names, len(keys), len(keys) + len(inputs)
    ordered = _co_locate(df.select(*dict.fromkeys([*columns, *order])), keys, order)
    ship_rule(rule)

    types = [_ARROW[type(t)] for _, t in outputs or []]

    def marked(rows: pa.RecordBatch, results: list[tuple], finals: list[str | None]) -> pa.RecordBatch:
        """Rows as they came, with their results; only these are built anew."""
        arrays = [rows.column(i) for i in range(ni)]
        arrays += [pa.array(values, t) for values, t in zip(zip(*results), types)]
        return pa.RecordBatch.from_arrays(arrays + ([pa.array(finals, pa.string())] if ends else []), names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        waiting = None  # the last row, which may still get its key's end
        for batch in batches:
            if not batch.num_rows:
                continue
            results, finals = [], []
            for row in zip(*[batch.column(i).to_pylist() for i in range(len(columns))]):
                key = row[:nk]
                if key != current:
                    if ends and current is not None:
                        if finals:
                            finals[-1] = pack_state(state)
                        else:
                            waiting[2][0] = pack_state(state)
                    current, entered = key, row[at_start] if start else None
                    state = rule.start() if entered is None else json.loads(entered)
                results.append(rule.step(state, row[nk:ni]))
                finals.append(None)
            if waiting:
                yield marked(*waiting)
            if ends:
                waiting = batch.slice(batch.num_rows - 1), results[-1:], finals[-1:]
                batch, results, finals = batch.slice(0, batch.num_rows - 1), results[:-1], finals[:-1]
            if results:
                yield marked(batch, results, finals)
        if waiting:
            waiting[2][0] = pack_state(state)
            yield marked(*waiting)

    def run_to_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, entered, found = None, None, None, []
        kinds = None
        for batch in batches:
            kinds = kinds or [batch.schema.field(c).type for c in names[:-1]] + [pa.string()]
            for row in zip(*[batch.column(i).to_pylist() for i in range(len(columns))]):
                key = row[:nk]
                if key != current:
                    if current is not None:
                        found.append((*current, *([entered] if start else []), pack_state(state)))
                    current, entered = key, row[at_start] if start else None
                    state = rule.start() if entered is None else json.loads(entered)
                rule.step(state, row[nk:ni])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), kinds)], names=names)
                found = []
        if current is not None:
            last = (*current, *([entered] if start else []), pack_state(state))
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, kinds)], names=names)

    return ordered.mapInArrow(run_to_end if outputs is None else run, schema)


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], inputs: Sequence[str], rule: Rule,
               outputs: Sequence[tuple[str, T.DataType]], start: str | None = None,
               ends: bool = False) -> DataFrame:
    """Run ``rule`` over each key's rows in ``order``.

    The result has the key columns, the ``inputs`` columns and the ``outputs`` columns returned by
    ``rule.step`` for every row. ``inputs`` must not hold timestamps; pass microseconds instead.
    The column ``start``, if named, holds the packed state in which each key's rows begin. With ``ends``
    there is a column ``end`` with the packed state after each key's last row, null in other rows.
    """
    return _fold(df, list(keys), order, list(inputs), rule, start, outputs, ends)


def end_states(df: DataFrame, keys: Sequence[str], order: Sequence[str], inputs: Sequence[str], rule: Rule,
               start: str | None = None) -> DataFrame:
    """The packed state in which each key's rows end: the keys, ``start`` and ``end``."""
    return _fold(df, list(keys), order, list(inputs), rule, start, None, True)


# --------------------------------------------------------------------------
# Keys too long for one task
# --------------------------------------------------------------------------

class _Chain(Rule):
    """Follows one key from slice to slice, with the moves of each slice that are known so far."""

    def __init__(self, rule: Rule):
        self.rule = rule

    def start(self) -> dict:
        return {"state": None}

    def step(self, chain: dict, values: tuple) -> tuple:
        _, first_us, moves, begin = values
        if chain["state"] is None:
            chain["state"] = self.rule.start() if begin is None else json.loads(begin)
        state, moves = self.rule.settle(chain["state"], first_us), json.loads(moves)
        entered = pack_state(state)
        if entered in moves:
            chain["state"] = json.loads(moves[entered])
        else:
            chain["state"] = self.rule.carry(state, *map(json.loads, next(iter(moves.items()))))
        return entered, entered in moves


def _cut(rows: DataFrame, keys: list[str], slice_rows: int) -> DataFrame:
    """Add ``slice``: each key's rows in runs of whole minutes with about ``slice_rows`` rows."""
    minute = F.floor(F.col("t_us") / F.lit(60_000_000)).alias("_minute")
    earlier = Window.partitionBy(*keys).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy(*keys, minute).count().select(
        *keys, "_minute", F.floor(F.coalesce(F.sum("count").over(earlier), F.lit(0)) / slice_rows).alias("slice"))
    return rows.withColumn("_minute", minute).join(minutes, [*keys, "_minute"]).drop("_minute")


def sliced_fold(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], rule: Rule,
                outputs: Sequence[tuple[str, T.DataType]], slice_rows: int = SLICE_ROWS,
                sized_by: DataFrame | None = None, begins: DataFrame | None = None) -> DataFrame:
    """``keyed_fold`` in (t_us, event_id) order, with keys of any length spread over many tasks.

    A key of more than ``slice_rows`` rows is cut in time, and all its slices run at once from a
    supposed state. Following the key from slice to slice then shows where the supposed state was
    wrong. Those slices run again from the state they were really entered in, until all agree. A slice
    remembers every start it was tried from, so this usually takes two or three runs: most
    rules forget how a slice began long before it ends.

    ``sized_by`` may name a table with the same keys that is cheaper to count than ``df``. ``begins``
    has the packed state ``begin`` of keys that go on from an earlier run; the result then has a column
    ``end``, null but in some rows of each key, of which the last has the state after all its rows.
    """
    keys, inputs, order = list(keys), list(inputs), ["t_us", "event_id"]
    ends, begin = begins is not None, "begin" if begins is not None else None

    def begun(rows: DataFrame) -> DataFrame:
        return rows.join(begins, keys, "left") if ends else rows

    counted = (df if sized_by is None else sized_by).groupBy(*keys).count()
    long_keys = counted.where(F.col("count") > slice_rows).select(*keys)
    if long_keys.isEmpty():
        return keyed_fold(begun(df), keys, order, inputs, rule, outputs, begin, ends)
    long_keys = broadcast_if_small(long_keys)
    checkpoint_dir(df.sparkSession)
    # Long and short keys go separate ways from here; what leads to their rows is done once for both.
    df, path = df.select(*dict.fromkeys([*keys, *order, *inputs])), shared_path(df.sparkSession, "fold-rows")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    rows = _cut(df.join(long_keys, keys, "left_semi"), keys, slice_rows).checkpoint()
    by_slice = [*keys, "slice"]
    slices = begun(rows.groupBy(*by_slice).agg(F.min("t_us").alias("first_us")))
    if not ends:
        slices = slices.withColumn("begin", F.lit(None).cast("string"))
    asked = slices.select(*by_slice, F.lit(pack_state(rule.start())).alias("start"))
    tried = None
    while True:
        run = end_states(rows.join(asked, by_slice), by_slice, order, inputs, rule, "start")
        tried = (run if tried is None else tried.unionByName(run)).checkpoint()
        moves = tried.groupBy(*by_slice).agg(
            F.to_json(F.map_from_entries(F.collect_list(F.struct("start", "end")))).alias("moves"))
        entered = keyed_fold(slices.join(moves, by_slice), keys, ["slice"], ["slice", "first_us", "moves", "begin"],
                             _Chain(rule), [("start", T.StringType()), ("tried", T.BooleanType())]).checkpoint()
        asked = entered.where(~F.col("tried")).select(*by_slice, "start")
        if asked.isEmpty():
            break
    right = rows.join(entered.select(*by_slice, "start"), by_slice)
    long = keyed_fold(right, by_slice, order, inputs, rule, outputs, "start", ends).drop("slice")
    short = keyed_fold(begun(df.join(long_keys, keys, "left_anti")), keys, order, inputs, rule, outputs, begin, ends)
    return short.unionByName(long)
