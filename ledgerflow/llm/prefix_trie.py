"""The trie of conversation beginnings: which conversations share which first turns.

Caches of language models keep the state of a shared beginning once. The trie says how many
conversations begin alike, where they part, and how many characters a cache saves.

Every conversation becomes one binary key, 20 bytes a turn, so that keys sort like the turn
sequences themselves. Equal keys become one row before anything is sorted. Over the sorted
keys, the numbers of turns shared by neighbours answer everything: conversations beginning
with a given prefix are neighbours, and their run ends where that number falls below the
prefix's depth. A sparse table of range minima finds both ends of each run by binary search,
in stretches of bounded length; the few runs that leave a stretch are added up by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_text
from ledgerflow.session import cut_lineage

# Bytes of a turn in a key: the MD5 of role and text, then the text's length.
TURN_BYTES = 20
_TURN = np.dtype([("digest", "V16"), ("length", ">u4")])
# Sequences and bytes of keys that are searched at a time.
STRETCH_ROWS = 100_000
STRETCH_BYTES = 64 << 20
EMPTY_SHA256 = hashlib.sha256().hexdigest()

_NODES = (
    "node_key binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "all_chars bigint, once_chars bigint, chars_before bigint, ends_sha256 string, parent_conv_id bigint, parent_key binary"
)


def conversation_tries(
    turns: DataFrame, conversations: DataFrame | None = None, stretch_rows: int = STRETCH_ROWS
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, missing numbers first; rows that share a number go by role, then by a
    digest of their text. A NULL role or text is empty; rows without ``conv_id`` are left out.
    ``conversations`` names conversations in ``conv_id`` that count even without turns.
    ``stretch_rows`` bounds how many sequences a task holds at once; the result is the same.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the number of
    turns; ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``;
    ``n_children``; ``n_leaves``, the beginnings below that nothing continues; ``saved_chars``,
    the characters below that a cache need not read again; ``ends_sha256``, the SHA-256 of the
    comma-joined ids of conversations that end here. Without conversations there are no rows.
    """
    keys = cut_lineage(_conversation_keys(turns, conversations))
    same = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    ends = _joined_id_hashes(keys.select(_digest("key").alias("sequence"), "conv_id"))
    sequences = same.join(ends, _digest("key") == ends["sequence"]).drop("sequence")
    ordered = cut_lineage(sequences.repartitionByRange("key").withColumn("block", F.spark_partition_id()))
    # Each block also gets the last key of the block before it; there is one such row a partition.
    last = ordered.groupBy("block").agg(F.max("key").alias("key"))
    before = last.select(F.lead("block").over(Window.orderBy("block")).alias("block"), "key").where("block IS NOT NULL")
    blocks = ordered.unionByName(before, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "key")
    columns = blocks.select("block", "key", "n", "conv_id", "ends_sha256")
    nodes = cut_lineage(columns.mapInArrow(partial(_search_blocks, stretch_rows), _NODES))
    return _with_parents(nodes)


def _digest(key: str) -> Column:
    return F.unhex(F.md5(key))


def _conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = whole_text("role"), whole_text()
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    length = F.lpad(F.hex(F.char_length(text)), 8, "0")
    entry = F.struct(F.col("turn"), role.alias("role"), F.concat(digest, length).alias("key"))
    rows = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    entries = F.sort_array(F.collect_list("entry"))
    keys = F.unhex(F.array_join(F.transform(entries, lambda e: e["key"]), ""))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(keys.alias("key"))


def _joined_id_hashes(members: DataFrame) -> DataFrame:
    """The SHA-256 of every sequence's ascending ids. Ids are joined wherever they lie first, so a
    sequence with very many conversations reaches the task that hashes it in a few long rows."""
    packed = members.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    packed = packed.mapInArrow(_join_ids, "sequence binary, first_id bigint, ids string")
    packed = packed.repartition("sequence").sortWithinPartitions("sequence", "first_id")
    return packed.mapInArrow(_hash_ids, "sequence binary, ends_sha256 string")


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for sequence, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[0]):
            ids = [conv_id for _, conv_id in rows]
            out.append((sequence, ids[0], ",".join(map(str, ids))))
        yield _batch(out, ["sequence", "first_id", "ids"], [pa.binary(), pa.int64(), pa.string()])


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        done = []
        for sequence, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if sequence == current:
                state.update(b",")
            else:
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = sequence, hashlib.sha256()
            state.update(ids.encode())
        yield _batch(done, ["sequence", "ends_sha256"], [pa.binary(), pa.string()])
    if state is not None:
        yield _batch([(current, state.hexdigest())], ["sequence", "ends_sha256"], [pa.binary(), pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _search_blocks(stretch_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the sorted sequences of each block in stretches; rows without a count only tell
    which key came before a block."""
    block, before, rows, size = None, None, [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != block or len(rows) >= stretch_rows or size >= STRETCH_BYTES:
                if rows:
                    yield _search(rows, before)
                before = rows[-1][1] if rows and row[0] == block else None
                block, rows, size = row[0], [], 0
            if row[2] is None:
                before = row[1]
            else:
                rows.append(row)
                size += len(row[1])
    if rows:
        yield _search(rows, before)


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of whole turns that two keys share at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a.startswith(b[: middle * TURN_BYTES]):
            low = middle
        else:
            high = middle - 1
    return low


class RangeMinima:
    """A sparse table: the minimum of every stretch whose length is a power of two, and how often
    it occurs there."""

    def __init__(self, values: np.ndarray):
        self.minima, self.counts = [values], [np.ones(len(values), np.int64)]
        step = 1
        while 2 * step <= len(values):
            left, right = self.minima[-1][:-step], self.minima[-1][step:]
            n_left, n_right = self.counts[-1][:-step], self.counts[-1][step:]
            self.minima.append(np.minimum(left, right))
            self.counts.append(n_left * (left <= right) + n_right * (right <= left))
            step *= 2

    def last_right(self, start: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start, the last position that only values of at least ``floor`` lead to, and how
        many of them equal it."""
        at, equal = start.copy(), np.zeros(len(start), np.int64)
        for level in range(len(self.minima) - 1, -1, -1):
            table, step = self.minima[level], 1 << level
            first = np.minimum(at + 1, len(table) - 1)
            go = (at + 1 < len(table)) & (table[first] >= floor)
            equal += np.where(go & (table[first] == floor), self.counts[level][first], 0)
            at += np.where(go, step, 0)
        return at, equal

    def last_left(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each start, the first position from which only values of at least ``floor`` lead here.
        The value at position 0 belongs to the step before it and is not read."""
        at = start.copy()
        for level in range(len(self.minima) - 1, -1, -1):
            step = 1 << level
            first = at - step + 1
            go = (first >= 1) & (self.minima[level][np.maximum(first, 0)] >= floor)
            at -= np.where(go, step, 0)
        return at

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The minimum from ``left`` to ``right``, both included."""
        level = np.frexp((right - left + 1).astype(float))[1] - 1
        out = np.empty(len(left), self.minima[0].dtype)
        for k in np.unique(level):
            rows = level == k
            table = self.minima[k]
            out[rows] = np.minimum(table[left[rows]], table[right[rows] - (1 << int(k)) + 1])
        return out


def _search(rows: list[tuple], before: bytes | None) -> pa.RecordBatch:
    """The nodes of one stretch of distinct sorted sequences.

    A node belongs to the first sequence that has it. Figures of a run that reaches an end of the
    stretch are parts, marked by ``node_key``.
    """
    _, keys, n, ids, ends = zip(*rows)
    n, ids = np.array(n, np.int64), np.array(ids, np.int64)
    depths = np.array([len(k) // TURN_BYTES for k in keys], np.int64)
    shared = np.array([-1 if b is None else shared_turns(a, b) for a, b in zip(keys, (before, *keys))], np.int64)
    earlier = np.array([-2 if before is None else len(before) // TURN_BYTES, *depths[:-1]])
    # Characters up to each turn, one more entry than turns for every sequence.
    lengths = np.frombuffer(b"".join(keys), _TURN)["length"].astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(lengths)])
    first = np.concatenate([[0], np.cumsum(depths)[:-1]])
    chars = upto[first + depths] - upto[first]
    new_chars = upto[first + depths] - upto[first + np.maximum(shared, 0)]

    # Prefixes to search: those that a sequence is the first to have, and the longest it shares.
    lowest = np.maximum(shared, 0)
    lowest[0] = 0
    many = depths - lowest + 1
    at = np.repeat(np.arange(len(keys)), many)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + lowest[at]
    table = RangeMinima(shared)
    right, children = table.last_right(at, depth)
    left = table.last_left(at, depth)
    head, carried = depth > shared[at], (at == 0) & (depth <= shared[0])
    leaves_stretch = (right == len(keys) - 1) | ((left == 0) & (shared[0] >= depth))
    smallest = RangeMinima(ids).minimum(left, right)

    def over(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[right + 1] - total[left]

    continues = (shared == earlier).astype(np.int64)
    chars_before = upto[first[at] + np.maximum(depth - 1, 0)] - upto[first[at]]
    here = depths[at] == depth
    figures = {
        "depth": depth,
        "conv_id": smallest,
        "n_convs": over(n),
        "n_children": children + np.where(head, ~here, shared[at] == depth),
        "n_leaves": over(1 - continues) + np.where(head, continues[at], 0),
        "all_chars": over(n * chars),
        "once_chars": over(new_chars) + np.where(head, chars[at] - chars_before - new_chars[at], 0),
        "chars_before": chars_before,
    }
    out = np.flatnonzero(head | carried)
    above = np.maximum(out - 1, 0)
    open_above = leaves_stretch[above] & (depth[out] > 0)
    columns = {k: pa.array(v[out], pa.int64()) for k, v in figures.items()}

    def prefixes(wanted: np.ndarray, turns: np.ndarray) -> pa.Array:
        found = [keys[i][: d * TURN_BYTES] if w else None for w, i, d in zip(wanted, at[out], turns)]
        return pa.array(found, pa.binary())

    columns["node_key"] = prefixes(leaves_stretch[out], depth[out])
    columns["parent_key"] = prefixes(open_above, depth[out] - 1)
    known = (depth[out] > 0) & ~open_above
    columns["parent_conv_id"] = pa.array(smallest[above], pa.int64(), mask=~known)
    columns["ends_sha256"] = pa.array([ends[i] if h else None for i, h in zip(at[out], (here & head)[out])], pa.string())
    names = [c.split()[0] for c in _NODES.split(", ")]
    return pa.RecordBatch.from_arrays([columns[c] for c in names], names)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that reach over several stretches and look up parents among them."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "all_chars", "once_chars")]
    whole = nodes.where("node_key IS NOT NULL").groupBy("node_key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *sums,
        *[F.max(c).alias(c) for c in ("chars_before", "ends_sha256", "parent_conv_id", "parent_key")],
    )
    parents = whole.select(F.col("node_key").alias("_key"), F.col("conv_id").alias("_conv_id"))
    every = nodes.where("node_key IS NULL").unionByName(whole)
    joined = every.join(parents, every["parent_key"] == parents["_key"], "left")
    saved = F.col("all_chars") - F.col("n_convs") * F.col("chars_before") - F.col("once_chars")
    return joined.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        saved.alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
