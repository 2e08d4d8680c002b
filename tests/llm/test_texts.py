"""Operators on documents against brute-force versions; small texts are made up for the tests."""

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kvlake.llm import language, mixing, near, packing, quality, repeats, token_files
from kvlake.llm.storage import saved
from kvlake.llm.tokens import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text):
    return (text or "").encode().split()


def random_documents(spark, seed, letters="ab", n=60):
    r = random.Random(seed)
    texts = [None if r.random() < 0.1 else " ".join(r.choice(letters) for _ in range(r.randint(0, 40))) for _ in range(n)]
    rows = [(i % 25 or None, t, "en", "s", 7) for i, t in enumerate(texts)]  # ids repeat, one is null
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def without_repeats(rows, n):
    texts = [words(r.text) for r in rows]
    seen = Counter(tuple(t[i : i + n]) for t in texts for i in range(len(t) - n + 1))
    out = []
    for r, t in zip(rows, texts, strict=True):
        gone = {j for i in range(len(t) - n + 1) if seen[tuple(t[i : i + n])] > 1 for j in range(i, i + n)}
        out.append((r.doc_id, len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_passages(spark, table, crowd):
    for docs, window, run in ((table("documents"), 35, 8), (random_documents(spark, 3), 6, 3)):
        cut = repeats.without_repeats(docs, window, run, crowd).select("doc.doc_id", "n_words", "n_removed", "kept_text")
        assert sorted(map(tuple, cut.collect()), key=str) == without_repeats(docs.collect(), window)


def near_classes(rows):
    sets = []
    for r in rows:
        t = words(r.text)
        sets.append({tuple(t[i : i + 5]) for i in range(len(t) - 4)} or ({tuple(t)} if t else set()))
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    root, links = list(range(len(sets))), [0] * len(sets)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j, n in Counter(j for x in s for j in holders[x] if j > i).items():
            if 10 * n >= 8 * (len(s) + len(sets[j]) - n):
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    smallest = {}
    for i, r in enumerate(rows):
        smallest[find(i)] = min([x for x in (smallest.get(find(i)), r.doc_id) if x is not None], default=None)
    return sorted([(r.doc_id, smallest[find(i)], links[i]) for i, r in enumerate(rows)], key=str)


@pytest.mark.parametrize("block", [1500, 3])
def test_near_duplicates(table, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", block)
    docs = table("documents")
    some_ids = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, F.col("doc_id")))
    for rows in (docs, some_ids):
        assert sorted(map(tuple, near.near_duplicates(rows).collect()), key=str) == near_classes(rows.collect())


def test_shared_shingles():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 200, r.integers(1, 150)).astype(np.uint64)) for _ in range(80)]
    common = near.shared_shingles(sets)
    assert all(common[i, j] == len(set(a) & set(b)) for i, a in enumerate(sets) for j, b in enumerate(sets))


def test_quality_measures_and_verdicts(table):
    docs = table("documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    labels = {r.doc_id: r.quality for r in table("labels").collect()}
    kept = Counter()
    for r in quality.judged(docs).collect():
        t, lines = texts[r.doc_id], [x for x in texts[r.doc_id].encode().split(b"\n") if x.split()]
        w = t.encode().split()
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        want = (len(w), sum(len(x.decode()) for x in w), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        if not r.base_failed:
            kept[labels.get(r.doc_id), r.kept] += 1
    assert kept[1, False] <= 0.01 * kept[1, True]
    assert kept[0, True] <= 0.1 * kept[0, False]


def test_mix_comes_near_its_targets(spark, table):
    docs = table("documents")
    mix = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    size = mix.groupby("source", dropna=False)["size"].sum()
    names = sorted([s for s in size.index if isinstance(s, str)], key=str.encode) + [s for s in size.index if not isinstance(s, str)]
    weight, most = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(names))], [3.0 * size.iloc[list(size.index).index(s)] for s in names]
    capped = set()
    while True:  # share, stop those above their limit, share again
        rest = sum(size) - sum(most[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weight) if i not in capped)
        target = [most[i] if i in capped else rest * w / open_weight for i, w in enumerate(weight)]
        above = {i for i in range(len(names)) if target[i] > most[i]}
        if not above - capped:
            break
        capped |= above
    for s, t in zip(names, target, strict=True):
        own = mix[mix.source == s] if isinstance(s, str) else mix[mix.source.isna()]
        assert abs(own.target.iloc[0] - t) < 1e-6 * t
        assert abs(own.taken.sum() - t) < 0.01 * t
    assert (mix.taken <= 3 * mix["size"]).all()
    assert mixing.mixed(docs).where("text IS NOT NULL").count() == (mix.taken // mix["size"].clip(lower=1)).sum()


def test_languages_of_held_out_documents(table):
    docs = table("documents", "sf0.01")
    model = language.fit(docs.where("doc_id % 4 != 2"))
    found = language.identified(docs.where("doc_id % 4 = 2"), model)
    assert found.where("doc.lang = lang_pred").count() >= 0.98 * found.count()
    odd = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "12 34 !!")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identified(odd, model).collect()} == {("und", 0.0)}


def test_languages_with_little_text_and_very_short_texts(spark):
    english = ["the house stands near the river and the road", "we walked along the river to the old house", "the road is long and the house is old"]
    rows = [("en", t) for t in english * 5] + [("de", "das alte Haus steht nahe am Fluss")] * 4 + [("eo", "la malnova domo staras apud la rivero")]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["la domo staras apud la malnova rivero", "das Haus am Fluss", "the old road", "ok", "Hi", "жжжжжж"]
    names, scores = model.predict(pa.array(texts))
    assert names == ["eo", "de", "en", "en", "en", "en"]
    assert (scores[:3] > 0.3).all() and scores[3:].tolist() == [0.75, 0.75, 0.0]


def test_documents_without_words_are_not_repeated_too_often(spark):
    rows = [(i, "a", "") for i in range(200)] + [(1000, "a", "one two"), *[(i, "b", "word " * 50) for i in range(2000, 2040)]]
    mix = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert mix.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 3


def test_more_languages_than_bits_in_a_mask(spark):
    r = random.Random(4)
    rows = []
    for i in range(70):  # made-up languages of 30 words each
        own = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(30)]
        rows += [(f"l{i:02}", " ".join(r.choices(own, k=60))) for _ in range(4)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language.identified(docs, language.fit(docs)).select("doc.lang", "lang_pred", "score").collect()
    assert len(found) == 280 and all(x.lang == x.lang_pred and x.score > 0.5 for x in found)


@cache
def tokenizer():
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(TOKENIZER)
    loaded.encode_special_tokens = True
    return loaded


def direct_ids(texts, end):
    return [np.array(tokenizer().encode(t or "", add_special_tokens=False).ids + end, dtype="<u4").tobytes() for t in texts]


def test_word_tokenizer_equals_direct_encoding():
    r, encoder = random.Random(5), WordTokenizer(TOKENIZER, slots=128)
    letters = ["a", "b", " ", " ", " ", "\n", "\t", "é", "1", "!", ".", ",", "'s", "\x85", "\xa0", "　", "\x1c", "漢", "<|endoftext|>", "\r"]
    for _ in range(1500):
        texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 12))) for _ in range(3)]
        assert list(encoder.encode(texts)) == direct_ids(texts, [])


def test_word_tokenizer_equals_direct_encoding_next_to_symbols_and_accents():
    r, encoder = random.Random(9), WordTokenizer(TOKENIZER, slots=128)
    parts = ["the", "ing", "É", "ê", "ß", "×", "÷", "ɏ", "ɐ", "ª", "é", "#", "$$", "%", "&&&", "*", ",", "'s", "\0", " ", " ", "\n", "7"]
    for _ in range(1500):
        texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3)]
        assert encoder.encode(texts) == direct_ids(texts, [])


def test_token_files_round_trip(spark, table):
    docs = table("documents").repartition(4)
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "tokens")
    token_files.write_token_files(docs, path, TOKENIZER, end_id=2)
    rows = docs.orderBy("doc_id").collect()
    want, start = [], 0
    for r, ids in zip(rows, direct_ids([r.text for r in rows], [2]), strict=True):
        want.append((r.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.token_index(spark, path).collect())) == want


def test_packing_keeps_every_token_once(table):
    docs = table("documents").repartition(3)
    rows = docs.collect()
    texts = dict(zip([r.doc_id for r in rows], direct_ids([r.text for r in rows], [1]), strict=True))
    pieces = packing.packed(docs, TOKENIZER, end_id=1, shard_tokens=100_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, own in by_doc.items():
        assert b"".join(bytes(p.ids) for p in sorted(own, key=lambda p: p.start)) == texts[doc_id]
    assert by_doc.keys() == texts.keys()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist()
        assert total <= 2048 and total & (total - 1) == 0


def test_packing_reads_token_ids_only_to_place_them(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(packing, "saved", lambda df, name, **options: kept.setdefault(name, saved(df, name, **options)))
    docs = spark.createDataFrame([(1, "one two two one one"), (2, "two " * 700), (3, None)], "doc_id long, text string")
    packing.packed(docs, TOKENIZER, end_id=1, window=512)
    encoded = kept["packing-tokens"]
    tails = [r for r in encoded.where("length < 512").collect()]
    found = defaultdict(int)
    for r in encoded.where("row IS NOT NULL").collect():
        for token in set(np.frombuffer(r.ids, "<u4").tolist()):
            found[token] += 1
    assert {i: n for i, n in enumerate(packing.segment_frequencies(encoded).tolist()) if n} == found
    for r in tails:
        token, count = np.unique(np.frombuffer(r.ids, "<u4"), return_counts=True)
        assert np.frombuffer(r.terms, "<i4").tolist() == token[token != 1].tolist()
        assert np.frombuffer(r.counts, "<i4").tolist() == count[token != 1].tolist()
    assert len(tails) == 3


def test_packing_puts_documents_with_rare_words_in_common_together():
    terms = np.array([[100 + i % 5, 1, 2, 3, 4] for i in range(20)])  # rarest first
    index = packing.ShardIndex(np.full(20, 5), terms.ravel(), np.tile([4.0, 1, 1, 1, 1], 20))
    whole = [{terms[i][0] for i, _, _ in p} for p in packing.fill_windows(np.full(20, 8), index, 32)]
    assert all(len(topics) == 1 for topics in whole)


def test_packing_finds_related_documents_in_other_partitions(spark):
    r = random.Random(6)
    vocabulary = sorted(t[1:] for t in tokenizer().get_vocab() if t[0] == "\u0120" and t[1:].isascii() and t[1:].isalpha())
    r.shuffle(vocabulary)
    topics = [vocabulary[20 * i : 20 * i + 20] for i in range(40)]
    docs = [(i + 40 * copy, " ".join(r.choices(topics[i], k=200))) for copy in range(2) for i in range(40)]
    pieces = packing.packed(spark.createDataFrame(docs, "doc_id long, text string"), TOKENIZER, end_id=1, window=512).collect()
    sequences = defaultdict(set)
    for p in pieces:
        sequences[p.doc_id].add(p.sequence_id)
    assert sum(bool(sequences[i] & sequences[i + 40]) for i in range(40)) >= 36


def test_packing_finds_related_documents_that_have_many_rarer_words(spark):
    r = random.Random(8)
    vocabulary = sorted(t[1:] for t in tokenizer().get_vocab() if t[0] == "\u0120" and t[1:].isascii() and t[1:].isalpha())
    r.shuffle(vocabulary)
    topics, members = [vocabulary[20 * i : 20 * i + 20] for i in range(20)], [(i, c) for c in (1, 2, 3) for i in range(20)]
    rare = defaultdict(list)
    for k, word in enumerate(vocabulary[400:1480]):  # each in two documents, mostly of different topics
        rare[members[k % 60]].append(word)
        rare[members[(k + 1 + k // 60 * 3) % 60]].append(word)
    docs = [(100 * i, " " + " ".join(topics[i] * 8)) for i in range(20)]
    docs += [(100 * i + c, " " + " ".join(topics[i] * 4 + rare[i, c])) for i, c in members]  # a topic's four fill one sequence
    r.shuffle(docs)
    pieces = packing.packed(spark.createDataFrame(docs, "doc_id long, text string"), TOKENIZER, end_id=1, window=512, shard_tokens=6000).collect()
    sequences = defaultdict(set)
    for p in pieces:
        sequences[p.doc_id].add(p.sequence_id)
    assert sum(bool(sequences[100 * i] & sequences[100 * i + c]) for i, c in members) >= 54


def test_empty_tables(spark):
    empty = random_documents(spark, 1).limit(0)
    model = language.fit(empty)
    results = [quality.judged(empty), mixing.mixed_sizes(empty), repeats.without_repeats(empty), near.near_duplicates(empty)]
    results += [language.identified(empty, model), packing.packed(empty, TOKENIZER, 1), mixing.mixed(empty)]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_and_clashing_columns(spark):
    docs = random_documents(spark, 2).withColumn("hash", F.lit(1)).withColumn("target", F.lit(2)).withColumn("node", F.lit(3))
    assert quality.judged(docs).count() == mixing.mixed_sizes(docs).count() == near.near_duplicates(docs).count() == 60
    assert mixing.mixed(docs).columns == docs.columns
