"""Table store: versions publish atomically, reads see only published parts,
and a fresh store object sees what another one published."""

import tempfile

from offerlake import schemas
from offerlake.sources.store import TableStore, append, replace


def test_publish_and_read(spark, small):
    root = tempfile.mkdtemp(prefix="store-test-")
    store = TableStore(spark, root)
    assert store.current_version() is None
    store.seed(small, ["offers", "memberships"])
    assert store.current_version() == 0
    assert store.seed(small, ["offers"]) == 0

    memberships = store.read("memberships")
    extra = store.write_part("memberships", memberships.limit(3))
    unpublished = store.write_part("memberships", memberships.limit(5))
    assert store.read("memberships").count() == memberships.count()

    store.publish(1, append(store.locations(0), "memberships", extra))
    assert store.read("memberships").count() == memberships.count() + 3
    assert unpublished not in store.locations()["memberships"]

    other = TableStore(spark, root)
    assert other.current_version() == 1
    assert other.read("memberships", 0).count() == memberships.count()
    store.publish(2, replace(other.locations(1), "memberships", extra))
    assert other.read("memberships").count() == 3
    assert other.read("offers", 2, schema=schemas.OFFERS).count() == store.read("offers", 0).count()
