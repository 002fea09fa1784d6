"""Pack token sequences into as few training rows as possible, by linear grouping and best fit.

All that packing needs is how many pieces have each length, and lengths are at most the row's
capacity. So the plan is made from a histogram of bounded size, whatever the corpus, and
documents are then put in by their rank among pieces of equal length.

Large lengths are rounded up within GROUPS groups of equal cardinality, which leaves few
sizes; the best mix of row configurations for them is a small linear programme. Actual
lengths take their group's places, and small pieces fill what is left, best fit first. Where
they are too few for that, rows with much room left are taken apart and packed by actual length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, map_texts, table
from candlekeep.llm.tokens import tokenizer_file, word_encoder

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
GROUPS = 12
LARGE = 1 / 6  # of the capacity; at most five larger pieces share a row


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each row's ids, cut only where longer than `capacity`.

    A document's ids end with END_ID, so a null or empty text is one piece of one id.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        coded = word_encoder(tokenizer).encode(batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coded):
            ids = np.append(ids, END_ID).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                for column, value in zip(out.values(), (doc_id, piece, start, len(part), zlib.crc32(part))):
                    column.append(value)
        return out

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs.select("doc_id", "text"), "text", schema, rows)


def configurations(sizes: list[int], capacity: int) -> np.ndarray:
    """Every way to put pieces of the given sizes into one row: a column of counts for each."""
    found = []
    for n in range(1, int(capacity // min(sizes)) + 1):
        for chosen in combinations_with_replacement(range(len(sizes)), n):
            if sum(sizes[i] for i in chosen) <= capacity:
                found.append(np.bincount(chosen, minlength=len(sizes)))
    return np.array(found, float).T


def best_mix(options: np.ndarray, demand: np.ndarray) -> dict[int, int]:
    """How often to use each configuration to meet `demand` with the fewest rows, rounded down (simplex)."""
    single = [int(np.flatnonzero((options.sum(0) == options[g]) & (options[g] == options[g][options.sum(0) == options[g]].max()))[0])
              for g in range(len(demand))]
    basis = single
    for _ in range(500):
        matrix = options[:, basis]
        prices = np.linalg.solve(matrix.T, np.ones(len(basis)))
        gains = prices @ options
        enter = int(np.argmax(gains))
        if gains[enter] <= 1 + 1e-9:
            break
        amount, change = np.linalg.solve(matrix, np.column_stack([demand, options[:, enter]])).T
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        basis = [enter if i == int(np.argmin(ratio)) else b for i, b in enumerate(basis)]
    amount = np.linalg.solve(options[:, basis], demand)
    return {b: int(a + 1e-6) for b, a in zip(basis, amount) if a >= 1}


class Rows:
    """Runs of equally filled rows: how many, and the lengths in each. `open` finds runs by the room left."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}
        self.open = 0  # bit r: some run has room r

    def add(self, count: int, held: tuple[tuple[int, int], ...]) -> None:
        room = self.capacity - sum(length * times for length, times in held)
        self.by_room.setdefault(room, []).append((count, held))
        self.open |= 1 << room

    def tightest(self, length: int) -> tuple[int, tuple[tuple[int, int], ...]] | None:
        """Take out a run with the least room that still holds `length`."""
        fitting = self.open >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        run = self.by_room[room].pop()
        if not self.by_room[room]:
            self.open ^= 1 << room
        return run

    def best_fit(self, length: int, n: int) -> None:
        """Put n pieces of one length where they fit best; open rows when nothing has room."""
        while n:
            count, held = self.tightest(length) or (n, ())
            times = min(n, (self.capacity - sum(a * b for a, b in held)) // length)
            filled = min(count, n // times)
            self.add(filled, (*held, (length, times)))
            if held and filled < count:
                self.add(count - filled, held)
            n -= filled * times


def planned(histogram: dict[int, int], capacity: int) -> Rows:
    """Rows that follow the best mix for rounded lengths, filled up by best fit."""
    rows, left = Rows(capacity), Counter(histogram)
    large = sorted((x for x in left if capacity * LARGE < x < capacity), reverse=True)
    if large:
        per_group = -(-sum(left[x] for x in large) // GROUPS)
        groups: list[list[int]] = []  # lengths from large to small; a frequent length may fill a group alone
        held = 0
        for length in large:
            if not groups or held >= per_group:
                groups.append([])
                held = 0
            groups[-1].append(length)
            held += left[length]
        demand = np.array([sum(left[x] for x in g) for g in groups], float)
        options = configurations([g[0] for g in groups], capacity)
        for option, count in best_mix(options, demand).items():
            places = {g: int(k) for g, k in enumerate(options[:, option]) if k}
            while count and all(sum(left[x] for x in groups[g]) >= k for g, k in places.items()):
                held_lengths: Counter[int] = Counter()
                for g, k in places.items():
                    for length in groups[g]:
                        take = min(k, left[length])
                        held_lengths[length] += take
                        k -= take
                held_lengths = +held_lengths
                same = min(count, *(left[x] // t for x, t in held_lengths.items()))
                left.subtract({x: t * same for x, t in held_lengths.items()})
                rows.add(same, tuple(held_lengths.items()))
                count -= same
    for length in sorted(+left, reverse=True):
        rows.best_fit(length, left[length])
    return rows


def repacked(plan: Rows, most_room: int) -> Rows:
    """`plan` with the pieces of all rows that have more than `most_room` left placed again by best fit."""
    rows, left = Rows(plan.capacity), Counter()
    for room, runs in plan.by_room.items():
        for count, held in runs:
            if room <= most_room:
                rows.add(count, held)
            else:
                for length, times in held:
                    left[length] += count * times
    for length in sorted(left, reverse=True):
        rows.best_fit(length, left[length])
    return rows


def pack(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Runs of rows (count, ((length, times), ...)) that hold `histogram` (length to number of pieces).

    Of the plan and its repacked forms, down to one that keeps no planned row, the one with the fewest rows.
    """
    plan = planned(histogram, capacity)
    forms = [plan, *(repacked(plan, most_room) for most_room in (capacity // 32, capacity // 64, 0, -1))]
    return min(([run for runs in x.by_room.values() for run in runs] for x in forms), key=lambda runs: sum(count for count, _ in runs))


def places(runs: list[tuple[int, tuple[tuple[int, int], ...]]]) -> np.ndarray:
    """Rows (length, first rank, times, first sequence, offset), sorted: where pieces of a length go by rank."""
    out, ranks, sequence = [], Counter(), 0
    for count, held in runs:
        offset = 0
        for length, times in held:
            out.append((length, ranks[length], times, sequence, offset))
            ranks[length] += count * times
            offset += length * times
        sequence += count
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame) -> DataFrame:
    """Add `rank`, from 0 among pieces of equal length.

    Pieces are numbered within parts of a length and the parts' sizes added up, so a length
    that very many pieces have isn't sorted in one task.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return dealt.withColumn("within", within).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every row of `docs` (doc_id, text) with its sequence_id and offset there.

    Repeated rows are packed as often as they come. No rows give no sequences.
    """
    pieces = landed(token_pieces(docs, tokenizer, capacity), "token_pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    plan = places(pack(histogram, capacity))

    def rows(batches):
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - at[:, 1]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(at[:, 3] + nth // at[:, 2]), pa.array(at[:, 4] + nth % at[:, 2] * length)],
                names=[*names, "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(rows, schema)


def packing(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack every document of the folder."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(TOKENIZER, tokenizer_folder))
