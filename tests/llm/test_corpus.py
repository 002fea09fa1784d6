"""Text operators on small made-up documents with odd rows, against plain Python."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from candlekeep.llm import (
    bpe, features, language_model, packing, quality_pu, quality_rules, simhash, tokens, topk, toxicity, training_order, warc,
)

WORDS = "the of and to in market price open close high low volume trade order book candle week month year gap".split()
DOCUMENTS = "doc_id long, text string, lang string, label string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed", "."]) for _ in range(n))


def documents(spark, rows):
    """Documents with extra columns whose names operators use too."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCUMENTS)


def chained(seed: int, n: int) -> str:
    """Words of which each depends on the one before."""
    pick, at, out = random.Random(seed), 0, []
    for _ in range(n):
        at = (3 * at + pick.choice([1, 2])) % len(WORDS)
        out.append(WORDS[at])
    return " ".join(out)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "x" * 50_000), (6, prose(1, 9000)), (None, prose(2, 60)),
       (7, prose(2, 60)), (7, prose(2, 60)), (8, "naïve <|endoftext|> 日本語\n\n  don't")]


def test_language_model_matches_plain_counts(spark):
    rows = ODD + [(100 + i, chained(i, 80)) for i in range(60)]
    docs = documents(spark, rows).withColumn("held_out", F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False)))
    split = lambda x: (x or "").encode().lower().split() + [b""]
    counts = Counter(w for i, x in rows if i is None or i % 10 for w in split(x))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or 0, len(split(x)), sum(w in counts for w in split(x)), n,
                   round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(x)), 6)) for i, x in rows)
    got = language_model.score_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_language_model_knows_every_context_that_repeats(spark, monkeypatch):
    # The last texts, made up for this test, repeat words that are far below a thousandth of all tokens.
    rows = ODD + [(100 + i, chained(i, 80)) for i in range(60)] + [(200 + i, f"rare{i // 3} pair{i // 3} then{i // 3} end") for i in range(60)]
    docs = documents(spark, rows).withColumn("held_out", F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False)))
    split = lambda x: (x or "").encode().lower().split() + [b""]
    runs = Counter(tuple(t[i - n : i + 1]) for d, x in rows if d is None or d % 10 for t in [split(x)]
                   for i in range(len(t)) for n in range(3) if i >= n)
    total = Counter()
    for run, k in runs.items():
        total[run[:-1]] += k

    def chance(run):
        context = run[:-1]
        if not context:
            return (runs[run] + 0.1) / (total[()] + 0.1 * (sum(len(r) == 1 for r in runs) + 1))
        if total[context] < 2:
            return chance(run[1:])
        share = language_model.passed_on(total[context], len(context))
        return (1 - share) * runs[run] / total[context] + share * chance(run[1:])

    want = sorted((i or 0, round(sum(math.log10(chance(tuple(t[max(0, k - 2) : k + 1]))) for k in range(len(t))), 6))
                  for i, x in rows for t in [split(x)])
    for block_bytes in (10 << 20, 3000):  # runs added up in one part, or in several
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
        got = language_model.score_texts(docs).collect()
        for (a, x), (b, y) in zip(sorted((r.doc_id or 0, r.score) for r in got), want, strict=True):
            assert a == b and x == pytest.approx(y, abs=1e-5)


def test_language_model_is_a_distribution(spark):
    """The chances of every known word, an unknown one and the end add up to one after "the", a state."""
    docs = documents(spark, [(i, "the " + chained(i, 50)) for i in range(40)]).withColumn("held_out", F.lit(False))
    known = sorted({"the", *(w for i in range(40) for w in chained(i, 50).split())})
    asked = [(0, "the"), *((i + 1, f"the {w}") for i, w in enumerate([*known, "unheard-of"]))]
    alone = [(1000 + i, w) for i, w in enumerate([*known, "unheard-of"])]  # w and the end, from the root
    both = docs.union(documents(spark, asked + alone).withColumn("held_out", F.lit(True)))
    rows = language_model.score_texts(both).where("held_out").select("doc_id", "score").collect()
    score = {r.doc_id: 10**r.score for r in rows}
    empty = documents(spark, [(0, "")]).withColumn("held_out", F.lit(True))
    root_end = 10 ** language_model.score_texts(docs.union(empty)).where("held_out").first().score
    # "the w" = P(the) P(w | the) P(end | w), and "w" = P(w) P(end | w). With "the the", P(the | the) cancels P(end | the).
    the = score[1000 + known.index("the")]  # P(the) P(end | the)
    assert 0 < root_end < 1 and the == pytest.approx(score[0])
    assert sum(score[1000 + i] for i in range(len(known) + 1)) + root_end <= 1 + 1e-9


def test_language_model_without_training_rows(spark):
    rows = documents(spark, [(1, "a b"), (2, None)]).withColumn("held_out", F.lit(True))
    assert {(r.doc_id, r.n_tokens, r.score) for r in language_model.score_texts(rows).collect()} == {(1, 3, 0.0), (2, 1, 0.0)}
    assert language_model.score_texts(rows.where("false")).count() == 0


def test_byte_pairs_match_the_tokenizer_and_round_trip():
    from tokenizers import Tokenizer

    content = tokens.tokenizer_file(bpe.TOKENIZER)
    known, codec, pick = Tokenizer.from_str(content), bpe.BytePairCoder(content), random.Random(5)
    texts = [t or "" for _, t in ODD] + ["".join(pick.choice("abeht nirs'\n") for _ in range(pick.randint(1, 300))) for _ in range(200)]
    texts += ["".join(chr(pick.choice([pick.randint(1, 0x2FF), pick.randint(0x1F300, 0x1F6FF)])) for _ in range(40)) for _ in range(100)]
    for text in texts:
        ids, written = codec.encode(text)
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids
        assert written == ",".join(map(str, ids.tolist())) and codec.decode(ids) == text


def test_simhash_links_like_brute_force(spark):
    pick = random.Random(3)
    rows = list(ODD)
    for i in range(40):
        base = prose(i, 300).split()
        for k in range(5):
            copy = list(base)
            for _ in range(k):
                copy[pick.randrange(300)] = f"new{pick.randrange(99)}"
            rows.append((100 + 10 * i + k, " ".join(copy)))
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = np.array([simhash.fingerprint(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= simhash.RADIUS
    root = simhash.forest(len(rows), *np.nonzero(near))
    want = {}
    for at, (i, _) in enumerate(rows):
        if i is not None:
            want[root[at]] = min(i, want.get(root[at], i))
    expected = sorted((i or 0, f"{int(prints[at]):016x}", want[root[at]]) for at, (i, _) in enumerate(rows))
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in got) == expected
    assert len({c for *_, c in expected}) < len(rows) - 40


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    group = np.sort(rng.integers(0, 6, 700))
    bits = rng.integers(0, 2**63, 6).astype(np.uint64)[group]
    for _ in range(4):
        bits ^= np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)
    left, right = simhash.near_pairs(bits, group, radius)
    near = (np.bitwise_count(bits[:, None] ^ bits) <= radius) & (group[:, None] == group)
    assert set(zip(left.tolist(), right.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))


def test_one_document_of_each_group_stays(spark):
    same = prose(9, 100)
    rows = documents(spark, [(3, same), (1, same), (1, same), (2, prose(10, 100)), (None, prose(11, 50))])
    assert sorted((r.doc_id or 0) for r in simhash.one_per_group(rows).collect()) == [0, 1, 2]
    assert simhash.one_per_group(rows.where("false")).count() == 0


def test_packing_places_every_piece_once(spark):
    rows = ODD + [(100 + i, prose(i, 20 * i)) for i in range(80)]
    got = packing.pack_documents(documents(spark, rows), tokens.tokenizer_file(packing.TOKENIZER)).toPandas()
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(tokens.tokenizer_file(packing.TOKENIZER))
    want = []
    for i, text in rows:
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(i or 0, at // 4096, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096])) for at in range(0, len(ids), 4096)]
    assert sorted(zip(got.doc_id.fillna(0), got.piece, got.start, got.length, got.ids_crc32)) == sorted(want)
    placed = got.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 4096
    assert got.sequence_id.nunique() <= math.ceil(got.length.sum() / 4096) + 1
    assert packing.pack_documents(documents(spark, []), tokens.tokenizer_file(packing.TOKENIZER)).count() == 0


@pytest.mark.parametrize(("low", "high", "most"), [(683, 4095, 1.03), (900, 2499, 1.02), (1200, 1499, 1.02)])
def test_packing_without_small_pieces_leaves_little_room(low, high, most):
    lengths = Counter(np.linspace(low, high, 20_000).astype(int).tolist())
    runs = packing.pack(lengths, 4096)
    held = Counter()
    for count, row in runs:
        assert sum(length * times for length, times in row) <= 4096
        for length, times in row:
            held[length] += count * times
    assert held == lengths
    assert sum(count for count, _ in runs) <= most * sum(k * v for k, v in lengths.items()) / 4096


def test_archives_resolve_revisits(spark):
    big, bigger = "b" * 1000, "é" * 700
    pages = [(1, big), (5, big), (3, big), (2, "small"), (4, "small"), (6, None), (7, bigger), (8, bigger), (None, big), (9, "a\r\n\r\nb")]
    frame = spark.createDataFrame([(i, "http://made.up/a b\n", h) for i, h in pages], "page_id long, url string, html string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{random.getrandbits(60)}"
    found = warc.resolve_revisits(warc.read_archives(warc.write_archives(frame, folder))).collect()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    assert len(found) == len(pages) and got == {
        1: (1000, "revisit", 5), 3: (1000, "revisit", 5), 5: (1000, "response", None), None: (1000, "response", None),
        2: (5, "response", None), 4: (5, "response", None), 6: (0, "response", None), 7: (1400, "revisit", 8),
        8: (1400, "response", None), 9: (6, "response", None),
    }


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(900, None), (901, [math.nan] * 8), (902, [None] * 8), (None, [1.0] * 8), (903, [1.0, 2.0]), (904, [3.0, 4.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = topk.top_k(frame, F.col("vec_id") % 20 == 0, k=5)
    ids = np.array([i for i, _ in vectors])
    x = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(int(ids[q]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_sequences_name_their_documents(spark):
    """Cut in plain Python, each sequence lists the documents whose ids it holds."""
    from tokenizers import Tokenizer

    content = tokens.tokenizer_file(training_order.TOKENIZER)
    known = Tokenizer.from_str(content)
    docs = documents(spark, ODD).coalesce(1)
    flat = [(d, t) for d, x in ODD for t in [*known.encode(x or "", add_special_tokens=False).ids, training_order.END_ID]]
    want = [(k, sorted({d for d, _ in flat[a : a + 64]} - {None}), [t for _, t in flat[a : a + 64]]) for k, a in enumerate(range(0, len(flat), 64))]
    want[-1][2].extend([training_order.END_ID] * (64 - len(want[-1][2])))
    unpack = zstandard.ZstdDecompressor().decompress
    got = training_order.token_sequences(docs, content, 64).orderBy("nth").collect()
    assert [(r.nth, r.doc_ids, np.frombuffer(unpack(r.ids), "<u2").tolist()) for r in got] == want


def test_training_order_shards_hold_every_token(spark):
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(n), n).tolist()) == list(range(n))
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/shards-{random.getrandbits(60)}"
    content = tokens.tokenizer_file(training_order.TOKENIZER)
    docs = documents(spark, ODD + [(100 + i, prose(i, 200)) for i in range(50)])
    index = training_order.materialise(docs, content, folder, length=64, per_shard=50).toPandas().sort_values("slot")
    assert index.slot.tolist() == list(range(len(index)))
    data = {s: open(f"{folder}/shard-{s:08d}.bin", "rb").read() for s in index.shard.unique()}
    rows = [data[r.shard][r.byte_offset : r.byte_offset + 128] for r in index.itertuples()]
    assert [zlib.crc32(x) for x in rows] == index.ids_crc32.tolist() and sum(map(len, data.values())) == 128 * len(index)
    ids = Counter(np.frombuffer(b"".join(rows), "<u2").tolist())
    coded = tokens.WordEncoder(content).encode([r.text for r in docs.collect()])
    want = Counter(np.concatenate(coded).tolist())
    assert all(ids[i] == n for i, n in want.items() if i != training_order.END_ID)


def labelled(spark, bad, n=240):
    docs = documents(spark, [(i, bad(i) if i % 4 == 0 else prose(i, 80)) for i in range(n)] + [(1000, None), (None, "")])
    return docs, spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(n)] + [(5, None, None), (None, 1, 1)],
                                       "doc_id long, quality int, toxic int")


def test_quality_models_tell_held_out_rows_apart(spark):
    docs, labels = labelled(spark, lambda i: " | ".join(w + "%%%" for w in prose(i, 80).split()))
    seen = labels.where("doc_id % 3 > 0")
    score = {r.doc_id: r.predicted for r in quality_pu.score_quality(
        docs.withColumn("held_out", F.lit(True)), quality_pu.train_pu_model(docs, seen)).collect()}
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, quality_rules.quality_model(docs, seen)).collect()}
    held = [i for i in range(240) if i % 3 == 0]
    for verdict in (score, kept):
        assert sum(bool(verdict[i]) == (i % 4 != 0) for i in held) >= 0.9 * len(held)
    assert quality_rules.passes_rules(docs, seen).columns == docs.columns


def test_items_of_all_texts_are_counted(spark):
    docs = documents(spark, [(i, prose(i, 9)) for i in range(30)] + [(30, None), (31, ""), (None, "b")])
    web, good = features.count_items(docs, spark.createDataFrame([(i,) for i in range(0, 31, 3)], "doc_id long"))
    for counts, chosen in ((web, lambda i: True), (good, lambda i: i is not None and i % 3 == 0)):
        texts, squares = np.zeros((2, features.GROUPS, features.BUCKETS))
        rows = [r.text for r in docs.collect() if chosen(r.doc_id)]
        for text in rows:
            for group, items in enumerate(features.text_features(text)[0]):
                for item, n in Counter(items.tolist()).items():
                    texts[group, item] += 1
                    squares[group, item] += (n / len(items)) ** 2
        assert counts.n == len(rows) and (counts.texts == texts.ravel()).all() and np.allclose(counts.squares, squares.ravel())


def test_words_too_rare_for_the_sample_count_against_a_text(spark):
    """The rare word is made up. It is on one page in 125, all of them bad and without a label."""
    bad = lambda i: " | ".join(w + "%%%" for w in prose(i, 40).split()) + (" qzx" * 5 if i % 125 == 0 else "")
    docs = documents(spark, [(i, bad(i) if i % 5 == 0 else prose(i, 40)) for i in range(2500)])
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(2500) if i % 125], "doc_id long, quality int")
    model = quality_pu.train_pu_model(docs, labels, max_rows=300)
    word = features.text_features("qzx")[0][0][0]
    assert model.weights[0][word] < 0
    assert model.probability(prose(1, 40) + " qzx" * 5) < model.probability(prose(1, 40) + " qzy" * 5)


def test_quality_model_without_any_rows(spark):
    none = documents(spark, [])
    model = quality_pu.train_pu_model(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= model.probability("some words") <= 1 and 0 <= model.probability(None) <= 1


def test_text_statistics():
    text = "a b c d e a b c d e\nx\n\nx\n #1 |"
    assert quality_rules.text_statistics(text) == (14, 15, 2, 1, 10)
    assert quality_rules.text_statistics(None) == (0, 0, 0, 0, 0)


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    """The insults are made-up words."""
    insult = lambda i: f"{prose(i, 40)} grumbnik{'s' * (i % 3)} {prose(i + 1, 30)} vorpelish {prose(i + 2, 10)}"
    docs, labels = labelled(spark, insult)
    model = toxicity.train_severity_model(docs, labels.where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    assert all(found[i].toxic == (i % 4 == 0) for i in range(240)) and not found[1000].toxic
    assert all((r.grade > 0) == r.toxic and 0 <= r.severity <= 2 for r in found.values())
    unlabelled = toxicity.without_toxic(docs, labels.where("false"))
    assert unlabelled.count() == docs.count() and unlabelled.columns == docs.columns


def test_tokenizer_folder_is_a_parameter():
    assert tokens.tokenizer_file(bpe.TOKENIZER, os.environ["TOKENIZER_DIR"]) == tokens.tokenizer_file(bpe.TOKENIZER)
