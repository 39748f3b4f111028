"""The JDBC helpers' generated text: declared column types and the
set-based update applied from a staging table."""

from offerlake import schemas
from offerlake.sources.jdbc import ddl_of, update_statements


def test_declared_types():
    assert ddl_of(schemas.MEMBERSHIPS) == \
        "offer_id BIGINT, smart_offer_id BIGINT, weight DOUBLE, category STRING"


def test_update_statements():
    got = update_statements("memberships", "memberships_stage", ["offer_id"], ["weight", "category"])
    assert got == ["BEGIN",
                   "UPDATE memberships AS t SET weight = s.weight, category = s.category "
                   "FROM memberships_stage AS s WHERE t.offer_id = s.offer_id",
                   "COMMIT"]
