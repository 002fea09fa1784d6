"""Neighbour search, ranked search and tokenizer alignment on small made-up rows, against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from candlekeep.llm import alignment, cross_polytope, ranked_search
from candlekeep.llm.bpe import byte_letters
from candlekeep.llm.tokens import tokenizer_file
from tests.llm.test_corpus import ODD, documents, prose

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def cosines(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (x * query).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (query * query).sum())


def test_hadamard_keeps_lengths_and_angles():
    x = np.random.default_rng(1).normal(size=(5, 16))
    turned = cross_polytope.axis_nearness(x, 0)[:, :16]
    assert np.allclose(turned @ turned.T / 16**cross_polytope.ROTATIONS, x @ x.T)


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 24)).astype(np.float32)
    x[300:900] = x[300]  # one vector that is stored very often
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(x)]
    odd = [(None, x[0].tolist(), 0, "x"), (5000, None, 0, "x"), (5001, [], 0, "x"), (5002, [0.0] * 24, 0, "x"),
           (5003, [math.nan] * 24, 0, "x"), (5004, [None] * 24, 0, "x"), (5005, [math.inf] * 24, 0, "x"), (5010, [1.0, 2.0], 0, "x"), (5011, [2.0, 1.0], 0, "x")]
    found = cross_polytope.nearest(spark.createDataFrame(rows + odd, VECTORS), cross_polytope.F.col("vec_id") % 10 == 0).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((r.vec_id, r.score))
    assert [i for i, _ in got.pop(5010)] == [5011]  # the only other vector of its length
    assert sorted(got) == list(range(0, 1500, 10))
    hits = 0
    for query, near in got.items():
        score = cosines(x.astype(float), x[query].astype(float))
        score[query] = -2
        best = np.lexsort((np.arange(len(x)), -score.round(12)))[:5].tolist()
        assert len(near) == 5 and all(abs(score[i] - s) < 1e-12 for i, s in near)
        hits += len({i for i, _ in near} & set(best))
        if 300 <= query < 900:
            assert [i for i, _ in near] == best  # equal vectors go by id
    assert hits >= 0.9 * 5 * len(got)


def test_neighbours_are_complete_in_small_and_empty_tables(spark):
    rows = [(i, [float(i), 1.0, -1.0], 0, "x") for i in range(4)]
    found = cross_polytope.nearest(spark.createDataFrame(rows + rows[:1], VECTORS), cross_polytope.F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1), (2, 2), (3, 3)]
    assert not cross_polytope.nearest(spark.createDataFrame([], VECTORS), cross_polytope.F.col("vec_id") == 0).collect()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(TERM.findall((x or "").translate(LOWER)))) for i, x in docs if i is not None]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // max(1, length)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(TERM.findall((text or "").translate(LOWER))) if t in c), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s]
    return sorted(out)


def test_ranking_matches_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 2000)
    monkeypatch.setattr(ranked_search, "PART_TERMS", 20)
    docs = ODD + [(100 + i, prose(i % 150, 20 + i % 90)) for i in range(400)]
    items = [(1, prose(5, 30)), (2, None), (3, "nowhere"), (4, "日本語 NAÏVE naÏve, one"), (5, prose(9, 12)), (6, "")]
    got = ranked_search.rank_documents(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == plain_ranking(docs, items, 7)


def test_ranking_of_empty_tables(spark):
    none, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert not ranked_search.rank_documents(none, items).collect()
    assert not ranked_search.rank_documents(documents(spark, ODD), items.limit(0)).collect()


def test_best_positions_stop_the_reading():
    # One list in which impact falls steadily, and a rare term that only the best documents have.
    n = 5000
    term, doc = np.repeat([1, 2], [n, 20]), np.concatenate([np.arange(n), np.arange(20)])
    pack = ranked_search.to_bytes
    block = {"docs": pack(np.arange(n)), "lengths": pack(np.arange(n) + 10), "term": pack(term), "doc": pack(doc), "tf": pack(np.ones(n + 20, np.int64))}
    lists = ranked_search.ImpactLists(block, n, n * n // 2)
    ids, scores, read = lists.best(np.array([1, 2, 3]), np.array([10, 5000, 1]), 10, 0, None)
    assert ids.tolist() == list(range(10)) and read < n / 10
    assert len(lists.best(np.array([1, 2]), np.array([10, 5000]), 10, int(scores[0]) + 1, None)[0]) == 0


def plain_alignment(docs: list[tuple], folder: str) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_str(tokenizer_file(alignment.BYTE_TOKENIZER)), SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_TOKENIZER}")
    a_side.encode_special_tokens = True
    letters = byte_letters()
    a_bytes = {i: bytes(letters.get(c, 0) for c in name) for name, i in a_side.get_vocab().items()}
    b_bytes = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    rows, documents_with = [], Counter()
    for doc_id, text in docs:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b, spelled = b_side.encode(text) if text else [], (" " + (text or "")).encode()
        if b"".join(map(a_bytes.get, a)) != spelled or b"".join(map(b_bytes, b)) != spelled:
            rows.append((doc_id or 0, 0, 0, 0, [], ""))
            continue
        a_ends, b_ends = (np.cumsum([len(x) for x in side]).tolist() for side in (map(a_bytes.get, a), map(b_bytes, b)))
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append([[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))])
            start = end
        links = [(i, j) for x, y in groups for i in x for j in y]
        documents_with.update(set(links))
        rows.append((doc_id or 0, len(a), len(b), len(groups), links, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    most = Counter()
    for (i, _), n in documents_with.items():
        most[i] = max(most[i], n)
    return sorted((*r[:4], len(r[4]), sum(documents_with[p] == most[p[0]] for p in r[4]), sum(documents_with[p] for p in r[4]), r[5]) for r in rows)


def test_alignment_matches_plain_offsets(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 30)
    short = [(i, x) for i, x in ODD if len(x or "") < 5000]
    docs = short + [(20, "trailing "), (21, "  two  spaces \n next"), (22, "▁ is changed"), (23, "<s> </s> <0x41> <unk>"), (24, "　wide\xa0 space 👩‍🚀")]
    docs += [(30 + i, prose(i, 40)) for i in range(30)]
    model = Path(folder, alignment.PIECE_TOKENIZER).read_bytes()
    got = alignment.align(documents(spark, docs), tokenizer_file(alignment.BYTE_TOKENIZER), model, block_bytes=500).collect()
    assert sorted((r.doc_id or 0, *r[1:]) for r in got) == plain_alignment(docs, folder)
    assert not alignment.align(documents(spark, docs).limit(0), tokenizer_file(alignment.BYTE_TOKENIZER), model).collect()


@pytest.mark.parametrize("a, b, groups", [([2, 3, 1], [5, 1], [0, 0, 1]), ([1, 1, 1], [3], [0, 0, 0]), ([4], [4], [0]), ([2, 2], [1, 1, 1, 1], [0, 1])])
def test_groups_end_where_both_tokenizers_end(a, b, groups):
    a_group, b_group, left, right = alignment.aligned(np.array(a), np.array(b))
    assert a_group.tolist() == groups
    assert sorted(zip(left.tolist(), right.tolist())) == [(i, j) for i, x in enumerate(a_group) for j, y in enumerate(b_group) if x == y]
