"""Address history against a look at every pair of moments."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from muniflow.plans.history import CARRIED, address_history

DAY = dt.datetime(2026, 1, 1)
SCHEMA = "oi string, source_file string, line_no long, delivered_at timestamp_ntz, received_at timestamp_ntz"


def _days(n):
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("seed", range(2))
def test_history_equals_every_pair_of_moments(spark, seed):
    # Deliveries made up for the test: late, repeated, and several with equal times.
    rng = Random(seed)
    rows = [(rng.choice(["a", "b", "c", "d", "e", None]), f"f{rng.randrange(3)}", i, v := rng.randrange(7), v + rng.randrange(6)) for i in range(90)]
    frame = spark.createDataFrame([(o, f, n, _days(v), _days(k)) for o, f, n, v, k in rows + rows[:9]], SCHEMA).select(
        "*", *(F.lit("x").alias(c) for c in CARRIED))
    got = address_history(frame).collect()
    assert len({(r.source_file, r.line_no, r.known_from) for r in got}) == len(got)
    for oi in "abcde":
        own = [r for r in got if r.oi == oi]
        for k in range(14):
            for v in range(14):
                known = [(d, r, f, n) for o, f, n, d, r in rows if o == oi and r <= k]
                best = max([x for x in known if x[0] <= v], default=None)
                hits = [r for r in own if r.known_from <= _days(k) and (r.known_to is None or _days(k) < r.known_to)
                        and r.valid_from <= _days(v) and (r.valid_to is None or _days(v) < r.valid_to)]
                assert [(r.source_file, r.line_no) for r in hits] == ([best[2:]] if best else [])
                if best:
                    following = min([x[0] for x in known if x[0] > best[0]], default=None)
                    assert hits[0].valid_to == (None if following is None else _days(following))
