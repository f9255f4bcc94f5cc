"""The card anomaly score equals a literal leave-one-out evaluation over each card's other operations."""

import math
import os

import pytest

from ledgerhawk.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_leave_one_out(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    w = jobs.warehouse(spark, data_dir)
    rows = [r.asDict() for r in w.enriched.select("trans_id", "trans_date", "amt", "card_num", "terminal_city").collect()]
    by_card = {}
    for r in rows:
        key = r["card_num"].strip() if r["card_num"] is not None else None
        by_card.setdefault(key, []).append(r)
    expected = {}
    for group in by_card.values():
        for r in group:
            others = [o for o in group if o is not r and r["card_num"] is not None]
            x = math.log1p(float(r["amt"]))
            if not others:
                z, cs, hs = 0.0, 1.0, 1.0
            else:
                xs = [math.log1p(float(o["amt"])) for o in others]
                mean = sum(xs) / len(xs)
                var = max(sum(v * v for v in xs) / len(xs) - mean * mean, 0.0)
                z = (x - mean) / math.sqrt(var + 1e-4)
                cs = sum(o["terminal_city"] == r["terminal_city"] for o in others) / len(others)
                hs = sum(o["trans_date"].hour == r["trans_date"].hour for o in others) / len(others)
            expected[r["trans_id"]] = (z, cs, hs, 1 - math.exp(-(abs(z) / 3 + (1 - cs) + (1 - hs) / 2)))
    got = {r.trans_id: r for r in jobs.card_spend_anomaly(spark, data_dir).collect()}
    assert len(got) == len(rows) == len(expected)
    for tid, (z, cs, hs, score) in expected.items():
        g = got[tid]
        assert g.amount_z == pytest.approx(z, rel=1e-6, abs=1e-6)
        assert (g.city_share, g.hour_share) == (pytest.approx(cs), pytest.approx(hs))
        assert 0.0 <= g.anomaly_score <= 1.0
        assert g.anomaly_score == pytest.approx(score, rel=1e-6, abs=1e-9)
