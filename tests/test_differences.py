"""Mending a copy: every planted difference is found, and little else is compared."""

import random

from pyspark.sql import functions as F

from kvlake.operators import differences
from kvlake.plans.copies import mend_copy, stored
from kvlake.session import new_work_dir

SCHEMA = "a long, b string, x string, y string, tags array<string>, s struct<p:int,q:int>"


def random_row(r, key):
    word = lambda: r.choice([None, "", "u", "v"])
    return (key, "k", word(), word(), r.choice([None, [], [None], ["u", None], [None, "u"]]), r.choice([None, (None, 1), (1, None), (None, None)]))


def test_copy_equals_the_table_afterwards(spark):
    r = random.Random(3)
    ours = {k: random_row(r, k) for k in range(6000)}
    theirs = dict(ours)
    changed = r.sample(range(6000), 12)
    for k in changed[:4]:
        del theirs[k]
    for k in changed[4:8]:
        del ours[k]
    for k in changed[8:]:  # values that trade places with a NULL
        ours[k], theirs[k] = (k, "k", None, "u", ["u", None], (None, 1)), (k, "k", "u", None, [None, "u"], (1, None))
    paths = [new_work_dir(spark, n) for n in ("table", "copy", "mended")]
    table, copy = (stored(spark.createDataFrame(list(t.values()), SCHEMA), p) for t, p in zip((ours, theirs), paths))
    changes, left = mend_copy(spark, *paths, ["a", "b"])
    found = {row.a: row.change for row in changes.collect()}
    assert found == {k: ["insert", "delete", "update"][i // 4] for i, k in enumerate(changed)}
    assert left.isEmpty()
    mended = spark.read.parquet(paths[2])
    assert mended.exceptAll(table).isEmpty() and table.exceptAll(mended).isEmpty()
    one = copy.where(F.col("a") != changed[4])
    assert differences.differing_parts(copy, one, ["a", "b"], 50).count() == 1
    assert differences.repairs(table.limit(0), copy.limit(0), ["a", "b"]).isEmpty()
