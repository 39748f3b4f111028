"""Synthetic records: one per due pair with a usable click that day, marked
with FK_ and that click, random v4 uuids, and bodies that parse back to
their record exactly."""

import json
import re

import pytest

from offerlake.plans import synthetic
from tests.compare import duck

V4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_records_and_bodies(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    picked = {(s, p): c for s, p, c, _ in duck(base).execute(synthetic.DUE_PAIR_CLICKS_SQL).fetchall()}
    jobs = synthetic.fake_job(spark, base).collect()
    assert {(r.offer_id, r.affiliate_id) for r in jobs} == set(picked)
    assert len(jobs) == len(picked)
    for r in jobs:
        assert r.transaction_id == "FK_" + picked[(r.offer_id, r.affiliate_id)]
        assert V4.match(r.uuid)
        body = json.loads(r.data)
        assert list(body) == ["uuid", "transaction_id", "offer_id", "affiliate_id"]
        assert body == {"uuid": r.uuid, "transaction_id": r.transaction_id,
                        "offer_id": r.offer_id, "affiliate_id": r.affiliate_id}
        assert r.raw == r.data
    assert len({r.uuid for r in jobs}) == len(jobs)

    bodies = synthetic.synthetic_postbacks(spark, base).collect()
    assert len(bodies) == len(picked)
    assert all(json.loads(b.data)["transaction_id"].startswith("FK_") and b.raw == b.data
               for b in bodies)
