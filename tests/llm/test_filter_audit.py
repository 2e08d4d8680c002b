"""The filter audit against a plain count; the texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from kvlake.llm import filter_audit
from support import assert_same_rows


def plain(docs, labels):
    """Apply the five filters in every order, document by document."""
    texts, out = [(r.doc_id, r.source or "", r.text or "") for r in docs], Counter()
    least, good, toxic = {}, set(), set()
    for doc_id, _, text in texts:
        least[text] = min(doc_id, least.get(text, doc_id))
    for r in labels:
        good |= {r.doc_id} if r.quality == 1 else set()
        toxic |= {r.doc_id} if r.toxic == 1 else set()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    shapley = Counter()
    for doc_id, part, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < doc_id,
        }
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                fail, removed = fails[letter], fails[letter] and not gone
                values = (not gone and not fail, removed, fail and gone, fail and sum(fails.values()) == 1, removed and doc_id in good, removed and doc_id in toxic)
                for name, value in zip(names, values, strict=True):
                    out[part, "".join(order), step, name] += value
                shapley[part, letter] += removed
                gone |= fail
    keys = sorted({k[:3] for k in out})
    return [(*k, *[out[*k, n] for n in names], shapley[k[0], k[1][k[2] - 1]]) for k in keys]


def test_counts_equal_a_plain_count(spark):
    r = random.Random(8)
    vocabulary = ["a", "b", "é", "longerthaneight", "longerthaneighT", "abcdefgh", "abcdefghi", "X", "#", "日本", "q|", *[f"w{i}" for i in range(90)]]
    texts = [None, "", " \n", "a", "XX a ", "#"]
    texts += [r.choice(" \n\t").join(r.choices(vocabulary[: r.choice((12, 101))], k=r.randint(1, 120))) for _ in range(60)]
    rows = [(i * 7 % 1000, r.choice(texts), r.choice(["s", "t", None, ""]), i) for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(5)
    labels = spark.createDataFrame([(i, r.choice((0, 1, None)), r.choice((0, 1))) for i in range(0, 1100, 3)] * 2, "doc_id long, quality int, toxic int")
    got = [tuple(x) for x in filter_audit.audited(docs, labels).collect()]
    assert_same_rows(sorted(got), plain(docs.collect(), labels.collect()))


def test_empty_tables_and_missing_values(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(docs.limit(0), labels).count() == 0
    found = filter_audit.audited(docs, labels.limit(0)).where("filter_order = 'EABCD' AND step = 1").first()
    assert (found.kept, found.removed, found.good_lost) == (1, 2, 0)


def test_one_long_text(spark):
    text = " ".join(f"w{i % 300_000}" for i in range(600_000)) + " " + "y" * 100_000  # 4 MB
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    found = filter_audit.measured(docs).first()
    assert (found.n_words, found.n_distinct, found.n_code_points) == (600_001, 300_001, len(text))
