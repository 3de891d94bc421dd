import random

import pytest
from pyspark.sql import functions as F

from tillsight.operators.sequences import cooldown_scan

MINUTE = 60_000_000


def _plain(rows, cooldown):
    """Fired rows by going through each key in order."""
    fired, last = set(), {}
    for key, us, row in sorted(rows):
        if key not in last or us >= last[key] + cooldown:
            fired.add(row)
            last[key] = us
    return fired


@pytest.mark.parametrize("piece", [30 * MINUTE, 95 * MINUTE, 1440 * MINUTE])
def test_keys_that_never_pause(spark, piece):
    rng = random.Random(piece)
    claims = [("steady", i * MINUTE) for i in range(5_000)]
    claims += [("dense", rng.randrange(3_000) * MINUTE + rng.randrange(3)) for _ in range(4_000)]
    us = 0
    for _ in range(2_000):  # mostly short of a pause, at times just as long as one
        us += rng.choice([1, 7, 13, 29, 30]) * MINUTE
        claims.append(("ragged", us))
    claims += [("rare", i * 2_000 * MINUTE) for i in range(5)] + [("same", 5)] * 4
    rows = [(key, at, i) for i, (key, at) in enumerate(claims)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "name string, us long, id long")
    got = cooldown_scan(table, "name", "us", "id", 30 * MINUTE, "name string, us long, id long, fired boolean", piece)
    got = got.toPandas()
    assert len(got) == len(rows)
    assert set(got.id[got.fired]) == _plain(rows, 30 * MINUTE)


def test_no_claims(spark):
    table = spark.createDataFrame([], "name string, us long, id long")
    assert cooldown_scan(table, "name", "us", "id", MINUTE, "name string, us long, id long, fired boolean").count() == 0
