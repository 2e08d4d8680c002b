"""Phrases against a count of all runs of words; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kvlake.llm import phrases
from support import assert_same_rows


def by_counting(rows, most, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                longest[p[:2]], longest[p[1:]] = max(longest[p[:2]], a), max(longest[p[1:]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longest[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most,depth", [(2000, None), (5, 5), (40, 10)])
def test_phrases_equal_a_full_count(spark, most, depth):
    r = random.Random(most)
    words = ["A", "a", "B", "ab", "é", "É", "日本", "x\x85y", "-", *[f"w{i}" for i in range(25)]]
    fixed = [" ".join(r.choices(words, k=3)) for _ in range(12)]
    texts = []
    for _ in range(700):
        parts = [r.choice(fixed) if r.random() < 0.4 else r.choice(words) for _ in range(r.randint(0, 30))]
        texts.append("".join(p + r.choice([" "] * 9 + ["\t", "  ", ". ", "\n", ",", " ; "]) for p in parts))
    rows = [(t, r.choice(["en", "en", "fr", None, "und"])) for t in [None, "", *texts, *texts[:50]]]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(4)
    found = phrases.phrases(docs, most, least=4, depth=depth)
    assert_same_rows(sorted(map(tuple, found.collect())), by_counting(rows, most, 4))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.phrases(docs).count() == 0
    assert phrases.phrases(spark.createDataFrame([(None, None), ("a b", "en")], docs.schema)).count() == 0


def test_exact_arithmetic(spark):
    rows = spark.createDataFrame([(999_999_999_999, 999_999_999_998, 999_999_999_997)], "a long, l long, r long")
    a, left, right = rows.first()
    assert rows.select(phrases._score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)
