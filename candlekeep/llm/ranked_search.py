"""Exact ranked search of texts for the terms of many items, with the Best Position Algorithm.

Each term has an impact list: the documents that hold it, best first. An item's lists are read side
by side, and each document that turns up is looked up in all of them. Places are marked as seen
both ways, so a list is often known further than it was read. Its best position is the last place
before the first unseen one. No unseen document can score more than the sum of the impacts at the
best positions. The search stops once that sum is below the k-th best score.

Documents are dealt into blocks with lists of their own, and items are searched in every block. A
short first search of all blocks finds k good documents for each item. Their lowest score is the
least that the full search has to beat, so most blocks stop early.

A term is a run of letters, digits and other characters beyond ASCII, with A-Z lower-cased. Terms go
by a 64-bit hash. A fixed-size table of the items' terms tells which terms of a document to keep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, map_texts, sliced, table
from candlekeep.llm.language_model import from_bytes, to_bytes
from candlekeep.llm.tokens import WordIndex

K = 10
SLOTS = 1 << 20  # of the table of wanted terms
BLOCK_POSTINGS = 2_000_000
PART_TERMS = 500_000  # of items that are searched together
FIRST_DEPTH = 64  # of each list, then twice as much each time
FIRST_SEARCH = 256  # depth of the search that finds scores to beat
REMEMBERED_TERMS = 1_000_000
# Bytes of a text as the split into terms needs them: A-Z lowered, other ASCII characters that end a term as spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
POSTINGS = "documents long, terms long, docs binary, lengths binary, term binary, doc binary, tf binary"
FOUND = "item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for null."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): each distinct term of each row of `items` (item_id, text)."""

    def rows(batch: pa.RecordBatch) -> dict:
        found = [np.unique(term_hashes(terms(x))) for x in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return {"item_id": batch.column("item_id").take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                "term": np.concatenate([np.zeros(0, np.int64), *found])}

    return map_texts(items.select("item_id", "text"), "text", "item_id long, term long", rows).distinct()


def read_postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of documents with how often each has which of the wanted terms; `wanted` says so by slot."""

    def pack(parts: list[tuple], n_terms: int) -> pa.RecordBatch:
        ids, lengths, term, doc, tf = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((doc, term))
        columns = [np.array([x], np.int64) for x in (np.count_nonzero(lengths), n_terms)]
        packed = [to_bytes(x) for x in (ids, lengths, term[order], doc[order], tf[order])]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *[pa.array([x], pa.binary()) for x in packed]],
                                          names=[c.split()[0] for c in POSTINGS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hashes, parts, held, n_docs, n_terms = WordIndex(), np.zeros(0, np.int64), [], 0, 0, 0
        for batch in sliced(batches, "text"):
            batch = batch.filter(batch.column("doc_id").is_valid())
            if len(index) > REMEMBERED_TERMS:
                index, hashes = WordIndex(), hashes[:0]
            found = [terms(x) for x in batch.column("text").to_pylist()]
            numbers = [np.fromiter(map(index.__getitem__, x), np.int64, len(x)) for x in found]
            hashes = np.concatenate([hashes, term_hashes(index.fresh)])
            index.fresh = []
            keep = wanted[hashes % SLOTS]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            every = np.concatenate([np.zeros(0, np.int64), *numbers])
            kept = keep[every]
            cells, tf = np.unique(np.repeat(np.arange(len(found)), lengths)[kept] << 32 | every[kept], return_counts=True)
            parts.append((batch.column("doc_id").to_numpy(), lengths, hashes[cells & 0xFFFFFFFF], (cells >> 32) + n_docs, tf))
            held, n_docs, n_terms = held + len(cells), n_docs + len(found), n_terms + int(lengths.sum())
            if held > BLOCK_POSTINGS:
                yield pack(parts, n_terms)
                parts, held, n_docs, n_terms = [], 0, 0, 0
        if parts:
            yield pack(parts, n_terms)

    return landed(docs.select("doc_id", "text").mapInArrow(run, POSTINGS), "postings")


def documents_with(postings: DataFrame) -> DataFrame:
    """(term, df): in how many documents each kept term occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("term").to_pylist():
                term, df = np.unique(from_bytes(packed), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(df)], names=["term", "df"])

    return postings.select("term").mapInArrow(rows, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


class ImpactLists:
    """The impact lists of one block: places in each list run from the best document down."""

    def __init__(self, block: dict, documents: int, length: int) -> None:
        self.ids, lengths, term, self.doc, tf = (from_bytes(block[c]) for c in ("docs", "lengths", "term", "doc", "tf"))
        longness = 10 + 90 * lengths * documents // max(1, length)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * longness[self.doc])
        self.terms, self.starts = np.unique(term, return_index=True)
        self.ends = np.append(self.starts[1:], len(term))
        self.order = np.lexsort((-impact, term))  # postings by place
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(term))
        self.impact = impact

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int, bar: int, most: int | None) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best documents for weighted terms that score at least `bar`, and how many places were read.

        With `most`, reading stops at that depth, and better documents may be left unread.
        """
        held = np.isin(wanted, self.terms)
        lists, weights = np.searchsorted(self.terms, wanted[held]), weights[held]
        starts, ends = self.starts[lists], self.ends[lists]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = [np.zeros(end - start, bool) for start, end in zip(starts, ends)]
        best, depth, read = np.zeros(len(lists), np.int64), FIRST_DEPTH, 0
        while len(lists):
            # Sequential reads: all places of each list from its best position down to `depth`.
            fresh = [self.doc[self.order[start + b : min(start + depth, end)]] for start, end, b in zip(starts, ends, best)]
            read += sum(map(len, fresh))
            new = np.setdiff1d(np.concatenate(fresh), docs)
            # Direct accesses: each new document in every list.
            total = np.zeros(len(new), np.int64)
            for i, (start, end) in enumerate(zip(starts, ends)):
                place = start + np.searchsorted(self.doc[start:end], new)
                there = self.doc[np.minimum(place, end - 1)] == new
                place = place[there & (place < end)]
                total[there] += weights[i] * self.impact[place]
                seen[i][self.place[place] - start] = True
                unseen = np.flatnonzero(~seen[i][best[i] :])[:1]
                best[i] = best[i] + unseen[0] if len(unseen) else end - start
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            if len(scores) >= k:
                bar = max(bar, int(np.partition(scores, -k)[-k]))
            left = best < ends - starts
            # An unseen document comes after the best position in every list, or isn't in it.
            limit = int((weights * self.impact[self.order[np.minimum(starts + best, ends - 1)]])[left].sum())
            if limit < bar or not left.any() or (most and depth >= most):
                break
            depth *= 2
        good = (scores >= bar) & (scores > 0)
        ids, scores = self.ids[docs[good]], scores[good]
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first], read


def search(postings: DataFrame, asked: dict[int, tuple], totals, k: int, bars: dict[int, int], most: int | None = None) -> DataFrame:
    """(item_id, doc_id, score, rank): the k best documents for each item of `asked`, given as terms and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = dict(bars)
        for batch in batches:
            for row in range(batch.num_rows):
                lists, found = ImpactLists(batch.slice(row, 1).to_pylist()[0], totals.documents, totals.terms), []
                for item, (wanted, weights) in asked.items():
                    ids, scores, _ = lists.best(wanted, weights, k, bar.get(item, 0), most)
                    found.append((np.full(len(ids), item), ids, scores))
                    if len(scores) == k:
                        bar[item] = max(bar.get(item, 0), int(scores[-1]))  # for the task's next blocks
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["item_id", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return postings.mapInArrow(run, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best rows of `docs` (doc_id, text) for each row of `items` (item_id, text).

    Rows with a score above 0 only; equal scores go by doc_id. Null texts have no terms. Rows without
    an id take no part. Items that share an id are one item with the terms of all; documents that
    share an id are ranked one by one.
    """
    spark = docs.sparkSession
    wanted_terms = landed(item_terms(items.where(F.col("item_id").isNotNull())), "item_terms")
    wanted = np.zeros(SLOTS, bool)
    wanted[wanted_terms.select(F.pmod("term", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    postings = read_postings(docs, wanted)
    totals = postings.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms")).first()

    weighted = landed(wanted_terms.join(documents_with(postings), "term"), "weighted_terms")
    parts = math.ceil(weighted.count() / PART_TERMS)
    found = spark.createDataFrame([], f"{FOUND}, rank int")
    for part in range(parts):  # each holds about PART_TERMS terms, however many items there are
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "term", "df").toArrow().sort_by("item_id")
        ids, starts = np.unique(rows["item_id"].to_numpy(), return_index=True)
        weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * df + 1))) for df in rows["df"].to_pylist()])
        cut = lambda x: np.split(x, starts[1:])
        asked = dict(zip(ids.tolist(), zip(cut(rows["term"].to_numpy()), cut(weights))))
        first = search(postings, asked, totals, k, {}, FIRST_SEARCH)
        bars = {r.item_id: r.score for r in first.where(F.col("rank") == k).select("item_id", "score").collect()}
        found = found.unionByName(search(postings, asked, totals, k, bars))
    return found.select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the folder for each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
