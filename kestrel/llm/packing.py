"""Packing documents into training sequences of a fixed number of tokens.

How full the sequences get depends only on how many pieces there are of each
length, and there are at most ``capacity`` lengths.  So the packing is planned
on that histogram, and each piece then finds its place by its number among the
pieces of its length.  The plan first fixes pairs that provably belong to some
best packing (the reduction by dominance of Martello and Toth), and packs what
is left by best fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read, stored
from kestrel.llm.encoding import ID_TYPE, encoder, tokenizer_file

SEQUENCE_TOKENS = 2048

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "part int, nth long, ids binary")


class Bins(NamedTuple):
    """``count`` sequences that are filled alike: (length, copies) in order of place."""

    count: int
    content: tuple[tuple[int, int], ...]


def fix_dominant(counts: Counter[int], capacity: int) -> list[Bins]:
    """Take out sets of pieces that some best packing holds; ``counts`` keeps the rest.

    For each piece ``a``, longest first, let ``b`` be the longest other piece that
    fits beside it.  The pair is fixed if it fills the sequence, if no two pieces
    fit beside ``a``, or if at most two do and no such two exceed ``b``: any
    other companions of ``a`` could then change places with ``b``.
    """
    fixed = []
    lengths = sorted(n for n, c in counts.items() if c)
    for a in reversed(list(lengths)):
        room = capacity - a
        while counts[a]:
            fits = [n for n in lengths[:bisect_right(lengths, room)] if n != a or counts[a] > 1]
            if not fits:
                fixed.append(Bins(counts[a], ((a, 1),)))
                counts[a] = 0
            elif fits[-1] == room or _at_most_one_more(fits, counts, a, room) or _no_better_two(
                    fits, counts, a, room):
                b = fits[-1]
                n = counts[a] // 2 if a == b else min(counts[a], counts[b])
                fixed.append(Bins(n, ((a, 2),) if a == b else ((a, 1), (b, 1))))
                counts[a] -= n
                counts[b] -= n
            else:
                break
            lengths = [n for n in lengths if counts[n]]
    return fixed


def _smallest(fits: list[int], counts: Counter[int], a: int, n: int) -> int:
    """Sum of the ``n`` shortest pieces besides one ``a`` (past any room if there are fewer)."""
    total = 0
    for length in fits:
        take = min(n, counts[length] - (length == a))
        total, n = total + take * length, n - take
        if not n:
            return total
    return 1 << 60


def _at_most_one_more(fits: list[int], counts: Counter[int], a: int, room: int) -> bool:
    return _smallest(fits, counts, a, 2) > room


def _no_better_two(fits: list[int], counts: Counter[int], a: int, room: int) -> bool:
    if _smallest(fits, counts, a, 3) <= room:
        return False
    low, high, best = 0, len(fits) - 1, 0
    while low <= high:
        pair = fits[low] + fits[high]
        if pair > room or low == high and counts[fits[low]] - (fits[low] == a) < 2:
            high -= 1
        else:
            best, low = max(best, pair), low + 1
    return best <= fits[-1]


def best_fit(counts: Counter[int], capacity: int) -> list[Bins]:
    """Put each piece, longest first, where it leaves the least room."""
    open_bins: dict[int, list[Bins]] = defaultdict(list)
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        left = counts[length]
        while left:
            rooms = [r for r, b in open_bins.items() if b and r >= length]
            room = min(rooms, default=capacity)
            bins = open_bins[room].pop() if rooms else Bins(left, ())
            copies = min(room // length, left)
            n = min(bins.count, left // copies)
            if rooms and n < bins.count:
                open_bins[room].append(Bins(bins.count - n, bins.content))
            open_bins[room - copies * length].append(Bins(n, (*bins.content, (length, copies))))
            left -= n * copies
    return [b for bins in open_bins.values() for b in bins]


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for all pieces of a histogram of lengths.

    One row covers the pieces of ``length`` numbered from ``first``: groups of
    ``copies`` go to one sequence after another from ``sequence_id``, starting
    at ``offset``.
    """
    rest = Counter(counts)
    bins = fix_dominant(rest, capacity) + best_fit(rest, capacity)
    rows, used, sequence = [], Counter(), 0
    for b in bins:
        offset = 0
        for length, copies in b.content:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += b.count * copies
            offset += length * copies
        sequence += b.count
    columns = ["length", "first", "copies", "sequence_id", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "first"])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut what exceeds ``capacity``.

    A null or empty text gives one piece with the end id.  ``part`` and
    ``nth`` number the pieces of one length within the task that made them.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()
    size = capacity * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for b in batches:
            rows = []
            for doc_id, text in zip(*(b[c].to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = tokens.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    own = ids[at:at + size]
                    length = len(own) // ID_TYPE.itemsize
                    rows.append((doc_id, piece, piece * capacity, length, zlib.crc32(own), part,
                                 seen[length], own if with_ids else None))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE.types, strict=True)],
                    schema=_PIECE)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()),
                    ("nth", pa.int64()), ("ids", pa.binary())])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
         with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    and the ids themselves (little-endian unsigned 32-bit) with ``with_ids``.
    Every input row is packed, also rows that repeat or have a null id.  An
    empty table gives no sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, with_ids), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    by_part = stored(by_part.withColumn("before", before), "piece_counts")
    # At most ``capacity`` rows reach the driver.
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, capacity)
    first, copies, sequence, offset = (
        places[c].to_numpy() for c in ("first", "copies", "sequence_id", "offset"))
    rows_of = np.searchsorted(places["length"], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, number = (b[c].to_numpy() for c in ("length", "number"))
            row = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                low, high = rows_of[n], rows_of[n + 1]
                row[own] = low + np.searchsorted(first[low:high], number[own], side="right") - 1
            nth = number - first[row]
            columns = {c: b[c] for c in b.schema.names if c != "number"}
            columns["sequence_id"] = sequence[row] + nth // copies[row]
            columns["offset"] = offset[row] + nth % copies[row] * length
            yield pa.RecordBatch.from_pydict(columns)

    kept = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [c.split()[0] for c in kept.split(", ")]
    return (pieces.join(by_part.drop("n"), ["length", "part"])
            .select(*names, (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(place, f"{kept}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, base, "documents"), tokenizer or tokenizer_file())
