"""CSV files with made-up damage, and pairs of texts that one typing error tells apart."""

import os
import random
import tempfile

from kvlake.operators.typos import one_edit_apart
from kvlake.plans.staff import PAYLOAD, load_checked_csv


def test_damaged_records_are_set_aside_with_their_text(spark):
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    os.makedirs(f"{base}/files/batch_id=7")
    fields = ["line_no", "emp_id", *PAYLOAD.split(", ")]
    good = ['"1","E1","a ""b"", c"' + "," * 8, '"2","E2","two\nlines\\",' + "," * 7, '"5"," E5 "' + "," * 9]
    bad = ['"3","E3"', '"4","E4","n","d","t"', '"6","E6"' + "," * 9 + ',"x"']
    with open(f"{base}/files/batch_id=7/part.csv", "w", newline="") as f:
        f.write("\n".join([",".join(fields), good[0], bad[0], good[1], bad[1], bad[2], good[2]]) + "\n")
    found = load_checked_csv(spark, f"{base}/files", f"{base}/loaded").collect()
    assert {r.batch_id for r in found} == {7}
    assert sorted(r.damaged_text for r in found if r.damaged_text) == sorted(bad)
    read = {r.line_no: (r.emp_id, r.name) for r in found if r.damaged_text is None}
    assert read == {1: ("E1", 'a "b", c'), 2: ("E2", "two\nlines\\"), 5: (" E5 ", None)}
    assert all(r.emp_id is None and r.line_no is None for r in found if r.damaged_text)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_one_typing_error_apart(spark):
    r = random.Random(3)
    rows = [(r.choice([1, 2, None]), "".join(r.choices("aAé ", k=r.randint(0, 5)))) for _ in range(300)] + [(1, None), (2, None)]
    found = one_edit_apart(spark.createDataFrame(rows, "g int, t string"), ["g"], "t").collect()
    texts = {g: sorted({t for h, t in rows if h == g and t is not None}) for g in (1, 2)}
    want = sorted((g, a, b) for g, own in texts.items() for a in own for b in own if a < b and one_edit(a, b))
    assert sorted((x.g, x.t, x.other_t) for x in found) == want


def test_pairs_in_groups_of_any_size(spark):
    """Groups that are searched in one task and groups that are spread give the same pairs, each once."""
    r = random.Random(4)
    rows = [(g, "".join(r.choices("ab0", k=r.randint(0, 4)))) for g, n in ((1, 5), (2, 60), (3, 200)) for _ in range(n)]
    texts = {g: sorted({t for h, t in rows if h == g}) for g in (1, 2, 3)}
    want = sorted((g, a, b) for g, own in texts.items() for a in own for b in own if a < b and one_edit(a, b))
    frame = spark.createDataFrame(rows, "g int, t string")
    for together in (0, 40, 1000):
        assert sorted(map(tuple, one_edit_apart(frame, ["g"], "t", together).collect())) == want


def test_small_groups_are_shuffled_before_their_texts_are_taken_apart(spark):
    frame = spark.createDataFrame([(g, f"code{i:06}") for g in range(20) for i in range(50)], "g int, t string")
    plan = one_edit_apart(frame, ["g"], "t")._jdf.queryExecution().executedPlan().toString()
    first = plan[: plan.index("Generate explode")]
    assert "REPARTITION_BY_COL" not in first and "REPARTITION_BY_COL" in plan
