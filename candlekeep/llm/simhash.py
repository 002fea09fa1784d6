"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked at a few differing bits.

Fingerprints within `radius` bits agree in full on some of BLOCKS blocks, so they meet under
a key made of those blocks. Within a key the fingerprints are compared bit-sliced: a word of
64 bits holds one bit position of 64 fingerprints, and carry-save counters add up the
differences of all 64 at once. A block of 64 is dropped as soon as all of it is too far away.

A key with many fingerprints is cut into tiles, and each pair of tiles is a task's work of
bounded size. Out of each comparison comes a spanning forest, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, map_texts, table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
SPARE_BLOCKS = 2
TILE = 4096
LANES = np.uint64(1) << np.arange(64, dtype=np.uint64)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lowered; zero for a text without words.

    A bit is one if more than half of the shingles' hashes have it. A text with fewer words
    than a shingle is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(min(shingle_words, len(found)))))
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.sum(LANES[counts * 2 > len(hashes)], dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for each row; bits holds the fingerprint as a signed long."""

    def rows(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "bits": np.array(found, np.uint64).view(np.int64)}

    return map_texts(docs.select("doc_id", "text"), "text", "doc_id long, bits long", rows)


def block_keys(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one agrees between any two fingerprints at `radius` bits or fewer."""
    blocks = radius + SPARE_BLOCKS
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, SPARE_BLOCKS)]


def tiles(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(slot, key, pair, bits): fingerprints that may be near each other, under keys of bounded size.

    A key of more than TILE fingerprints is dealt into tiles by a second hash; each fingerprint
    then goes to every pair of tiles that has its own. Keys with one fingerprint are left out.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_keys(radius)]
    keyed = distinct.select(
        "bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("slot", "key")
    )
    sizes = keyed.groupBy("slot", "key").count().where("count > 1")
    cut = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("bits", F.lit("tile")), F.col("cut"))
    return (
        keyed.join(sizes, ["slot", "key"]).withColumn("cut", cut).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cut") - 1)))
        .select("slot", "key", (F.least("own", "other") * F.col("cut") + F.greatest("own", "other")).alias("pair"), "bits")
    )


def near_pairs(bits: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs at `radius` bits or fewer within runs of equal `group`, found bit-sliced.

    Each run is packed into blocks of up to 64 fingerprints, one bit plane per bit position.
    Every fingerprint is compared with the blocks of its run that hold later positions. The
    counters are vertical: plane k of `count` has bit k of 64 distances, `over` marks those past
    the radius.
    """
    n = len(bits)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    start = np.repeat(first, np.diff(np.r_[first, n]))
    end = np.repeat(np.r_[first[1:], n], np.diff(np.r_[first, n]))
    lane = (np.arange(n) - start) % 64
    block_first = np.flatnonzero(lane == 0)
    block_of = np.cumsum(lane == 0) - 1
    planes = np.stack([
        np.bitwise_or.reduceat(((bits >> np.uint64(b)) & np.uint64(1)) << lane.astype(np.uint64), block_first)
        for b in range(BITS)
    ])
    last_block = block_of[end - 1]
    left, right = [], []
    for step in range(int((last_block - block_of).max()) + 1):
        one = np.flatnonzero(block_of + step <= last_block)
        block = block_of[one] + step
        size = np.minimum(end[one] - block_first[block], 64).astype(np.uint64)
        over = np.where(size == 64, np.uint64(0), ALL << (size % np.uint64(64)))  # lanes beyond the run's end
        if step == 0:
            over |= (LANES[lane[one]] - np.uint64(1)) | LANES[lane[one]]  # itself and earlier ones
        count = [np.zeros(len(one), np.uint64) for _ in range(radius.bit_length())]
        for b in range(BITS):
            carry = planes[b][block] ^ (np.uint64(0) - ((bits[one] >> np.uint64(b)) & np.uint64(1)))
            for k in range(len(count)):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry | _above(count, radius)
            if b % 8 == 7:
                open_ = over != ALL
                if not open_.all():  # these blocks are too far away as a whole
                    one, block, over, count = one[open_], block[open_], over[open_], [c[open_] for c in count]
        if len(one):
            row, at = np.nonzero((~over[:, None] & LANES) != 0)
            left.append(one[row])
            right.append(block_first[block[row]] + at)
    return np.concatenate([*left, np.zeros(0, int)]).astype(int), np.concatenate([*right, np.zeros(0, int)]).astype(int)


def _above(count: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is greater than `radius`."""
    above, equal = np.zeros_like(count[0]), np.full_like(count[0], ALL)
    for k in reversed(range(len(count))):
        if radius >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of n positions is linked to, over any number of links."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) with a < b: links between distinct fingerprints that connect all those within `radius` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        rest: list[pa.Table] = []

        def linked(whole: pa.Table) -> pa.RecordBatch:
            bits = whole["bits"].to_numpy().view(np.uint64)
            keys = [whole[c].to_numpy() for c in ("slot", "key", "pair")]
            group = np.cumsum(np.r_[False, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
            root = forest(len(bits), *near_pairs(bits, group, radius))
            child = np.flatnonzero(root != np.arange(len(bits)))
            ends = np.sort(np.stack([bits[child].view(np.int64), bits[root[child]].view(np.int64)]), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], schema=schema)

        for batch in batches:  # sorted by key: all but the last key of a batch is complete
            whole = pa.Table.from_batches([*(b for t in rest for b in t.to_batches()), batch])
            last = [whole[c][-1].as_py() for c in ("slot", "key", "pair")] if len(whole) else []
            same = np.all([whole[c].to_numpy() == v for c, v in zip(("slot", "key", "pair"), last)], axis=0)
            done = int(len(whole) - np.count_nonzero(same))
            if done:
                yield linked(whole.slice(0, done))
            rest = [whole.slice(done)]
        if rest and len(rest[0]):
            yield linked(rest[0])

    order = ["slot", "key", "pair"]
    return tiles(distinct, radius).repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of `edges` (a, b): root is the smallest node of its component.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm
    of the longest chain. Each round is written to the shared folder.
    """

    def star(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        return pairs.join(smallest, "node")

    edges, before = landed(edges.where("a <> b"), "components"), None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = large.where("node <> other").distinct()
        small = star(down).select(F.explode(F.array("node", "other")).alias("b"), F.col("least").alias("a"))
        edges = landed(small.where("a <> b").select("a", "b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the row's own included. Texts without
    words have fingerprint zero and are linked like any others. Rows without doc_id keep their
    place but lend no id; a component of such rows alone has none.
    """
    prints = landed(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    joined = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = joined.join(smallest, "root").select("bits", "component_id")
    return prints.join(member, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of the folder."""
    return near_duplicates(table(spark, folder, "documents"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their group, with all their columns.

    Rows that repeat a doc_id count as one document: one of them stays. Rows without doc_id
    can't be told apart and stay.
    """
    others = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id")
    kept = docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = landed(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
