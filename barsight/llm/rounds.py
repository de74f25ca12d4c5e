"""Questions and answers between blocks of documents and partitions of hashed keys.

Some operators must know, for each of the many short strings in a document, what
all other documents hold of it.  A row for each string would move far more bytes
than the texts have.  Here documents lie in as many blocks as the session has
shuffle partitions.  A block sends each key partition one message: the distinct
keys that fall there, sorted and packed.  The partition, which has every block's
message, answers with one value for each key in the same order, so an answer
needs no keys.  Repeats within a block cost nothing to send, and no task holds
more than one block or one partition's keys, however often a key occurs.

The blocks' shuffle is written once and read again in every round.  A step gets
the answers of all earlier rounds.  Where the rounds together move several times
what the texts hold, ``in_stored_rounds`` keeps only one round's shuffles on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.sources.catalog import stage_table

MESSAGE = "__block int, __part int, round int, data array<binary>"
_ARROW = pa.schema([("__block", pa.int32()), ("__part", pa.int32()), ("round", pa.int32()), ("data", pa.list_(pa.binary()))])
_ZSTD = pa.Codec("zstd", 3)

Replies = list[list[list[bytes]]]


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers in as many bytes each as the largest needs, low bytes first."""
    values = np.ascontiguousarray(values, np.uint64)
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint64)


def pack_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack_flags(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def pack_text(text: np.ndarray) -> bytes:
    """Bytes of natural text, which take less than half the room when compressed."""
    return len(text).to_bytes(8, "little") + _ZSTD.compress(np.ascontiguousarray(text), asbytes=True)


def unpack_text(packed: bytes) -> bytes:
    return _ZSTD.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def fold(ids: np.ndarray) -> np.ndarray:
    """Signed integers as unsigned ones that are small where the ids are near zero."""
    return ((ids << 1) ^ (ids >> 63)).view(np.uint64)


def unfold(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(np.int64)


def cuts(keys: np.ndarray, parts: int, bits: int = 64) -> np.ndarray:
    """Where each partition's keys begin in the sorted keys of so many bits."""
    edges = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def messages(block: int, number: int, rows: list[list[bytes]]) -> pa.Table:
    """One message to each key partition, in the partitions' order."""
    n = len(rows)
    return pa.table([pa.array([block] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array([number] * n, pa.int32()), pa.array(rows, pa.list_(pa.binary()))], schema=_ARROW)


def in_rounds(
    docs: DataFrame,
    identity: list[str],
    step: Callable[[pa.Table, int, int, Replies], pa.Table],
    answers: list[Callable[[list[list[bytes]]], list[list[bytes]]]],
    schema: str,
) -> DataFrame:
    """Run ``step`` on every block of documents, once for each round and once for the result.

    ``step(table, block, parts, replies)`` returns ``messages(...)`` while a round
    of ``answers`` is to come, and rows of ``schema`` after the last.  Each function
    of ``answers`` gets one partition's messages and returns a reply to each.
    ``identity`` names the columns that deal the documents over the blocks.
    """
    parts, blocks = _dealt(docs, identity)
    replies = None
    for number in range(len(answers) + 1):
        last = number == len(answers)
        run = _first(step, parts) if replies is None else _later(step, parts, last)
        grouped = blocks.groupBy("__block")
        if replies is not None:
            grouped = grouped.cogroup(replies.groupBy("__block"))
        out = grouped.applyInArrow(run, schema if last else MESSAGE)
        if last:
            return out
        answered = out.repartitionById(parts, "__part").groupBy("__part").applyInArrow(_answer(answers[number], number), MESSAGE)
        replies = answered.repartitionById(parts, "__block")
    raise ValueError("answers is empty")


def in_stored_rounds(
    docs: DataFrame,
    identity: list[str],
    step: Callable[[pa.Table, int, int, int, Replies], pa.Table],
    answers: list[Callable[[list[list[bytes]]], list[list[bytes]]]],
    schema: str,
    unaided: int = 1,
) -> DataFrame:
    """``in_rounds``, but each round runs at once and leaves nothing on disk but its answers.

    The answers are tables in the checkpoint folder.  The documents are read and
    dealt over the blocks again in every round.  ``step`` gets the round's number
    before the replies.  The first ``unaided`` rounds ask what no earlier answer
    bears on, so they get no replies and none are sent to them.
    """
    parts, blocks = _dealt(docs, identity)
    told: list[DataFrame] = []

    def stepped(number: int, schema: str) -> DataFrame:
        if number < unaided:
            return blocks.groupBy("__block").applyInArrow(lambda table: step(table, table["__block"][0].as_py(), parts, number, []), schema)
        dealt = reduce(DataFrame.unionAll, told).repartitionById(parts, "__block").groupBy("__block")
        return blocks.groupBy("__block").cogroup(dealt).applyInArrow(lambda table, replies: step(table, table["__block"][0].as_py(), parts, number, _by_round(replies)), schema)

    for number, answer in enumerate(answers):
        with _shuffles_removed(docs.sparkSession):
            asked = stepped(number, MESSAGE).repartitionById(parts, "__part").groupBy("__part")
            told.append(stage_table(asked.applyInArrow(_answer(answer, number), MESSAGE), "answers"))
    return stepped(len(answers), schema)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here remove their shuffle files as soon as they end."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _dealt(docs: DataFrame, identity: list[str]) -> tuple[int, DataFrame]:
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts, docs.withColumn("__block", F.pmod(F.xxhash64(*identity), F.lit(parts)).cast("int")).repartitionById(parts, "__block")


def _by_round(told: pa.Table) -> Replies:
    rows = sorted(zip(told["round"].to_pylist(), told["__part"].to_pylist(), told["data"].to_pylist(), strict=True), key=lambda r: r[:2])
    replies: Replies = [[] for _ in range(rows[-1][0] + 1)]
    for number, _, data in rows:
        replies[number].append(data)
    return replies


def _first(step, parts: int):
    return lambda table: step(table, table["__block"][0].as_py(), parts, [])


def _later(step, parts: int, last: bool):
    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        block = table["__block"][0].as_py()
        rows = sorted(zip(told["round"].to_pylist(), told["__part"].to_pylist(), told["data"].to_pylist(), strict=True), key=lambda r: r[:2])
        replies: Replies = [[] for _ in range(rows[-1][0] + 1)]
        for number, _, data in rows:
            if number < len(replies) - 1:  # an earlier round's answers, all in one row
                size = (len(data) - 1) // int.from_bytes(data[-1], "little")
                replies[number] = [data[i : i + size] for i in range(0, len(data) - 1, size)]
            else:
                replies[number].append(data)
        out = step(table, block, parts, replies)
        if last:
            return out
        return pa.concat_tables([out, _carried(replies, block)])

    return run


def _carried(replies: Replies, block: int) -> pa.Table:
    """Earlier answers, a row for each round, that go along by way of the partition with this block's number."""
    n = len(replies)
    rows = [[*(part for reply in told for part in reply), len(told).to_bytes(4, "little")] for told in replies]
    return pa.table([pa.array([block] * n, pa.int32()), pa.array([block] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(rows, pa.list_(pa.binary()))], schema=_ARROW)


def _answer(answer, number: int):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["__block"].to_pylist(), table["__part"].to_pylist(), table["round"].to_pylist(), table["data"].to_pylist(), strict=True), key=lambda r: (r[2], r[0]))
        asked = [r for r in rows if r[2] == number]
        told = [r for r in rows if r[2] < number]
        if asked:
            told += [(*r[:3], data) for r, data in zip(asked, answer([r[3] for r in asked]), strict=True)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*told, strict=True), _ARROW.types, strict=True)], schema=_ARROW)

    return run
