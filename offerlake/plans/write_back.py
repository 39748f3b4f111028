"""One cycle's changes as set-based deltas, for stores that update in place.

:func:`cycle_changes` computes what a cycle inserts and updates, keyed the
way a relational store applies it: new memberships and links to insert, and
new prices, payouts and ranks to set by ``id`` or ``offer_id``. Order
matters and is the same everywhere: inserts first, so new system links of a
priced smart offer take its payout and new memberships take their rank.
:func:`apply_changes` applies the deltas to DataFrames, and
:func:`write_to_database` appends the inserts over JDBC, stages the updates
and returns the statements that apply them, one transaction per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.changes import update_by_key
from offerlake.plans.assignment import as_membership_rows, find_new_memberships, system_publisher_links
from offerlake.plans.pricing import price_smart_offers
from offerlake.plans.ranking import rank_offers
from offerlake.settings import PAYOUT_MARKUP, SYSTEM_PUBLISHER_ID
from offerlake.sources.jdbc import append_rows, stage_rows, update_statements


def cycle_changes(offers: DataFrame, memberships: DataFrame, publisher_links: DataFrame,
                  click_counts: DataFrame, conversions: DataFrame,
                  publisher_id: int = SYSTEM_PUBLISHER_ID,
                  markup: float = PAYOUT_MARKUP) -> dict[str, DataFrame]:
    """Inserts and keyed updates of one cycle (synthetic postbacks aside)."""
    new_members = as_membership_rows(find_new_memberships(offers, memberships))
    assigned = memberships.select(*new_members.columns).unionByName(new_members)
    priced = price_smart_offers(offers, assigned, markup).where(F.col("members") > 0)
    ranking = rank_offers(assigned, click_counts, conversions)
    return {
        "new_memberships": new_members,
        "new_links": system_publisher_links(assigned, publisher_links, publisher_id),
        "offer_prices": priced.select(F.col("smart_offer_id").alias("id"), "revenue",
                                      F.col("payout").alias("default_payout")),
        "link_payouts": priced.select(F.col("smart_offer_id").alias("offer_id"), "payout"),
        "membership_ranks": ranking.select("offer_id", "weight", "category"),
    }


def apply_changes(changes: dict[str, DataFrame], offers: DataFrame, memberships: DataFrame,
                  publisher_links: DataFrame) -> dict[str, DataFrame]:
    """The three tables after the deltas, applied inserts first."""
    members = memberships.unionByName(changes["new_memberships"].select(*memberships.columns))
    links = publisher_links.unionByName(changes["new_links"].select(*publisher_links.columns))
    return {
        "offers": update_by_key(offers, changes["offer_prices"], ["id"],
                                ["revenue", "default_payout"]),
        "publisher_links": update_by_key(links, changes["link_payouts"], ["offer_id"], ["payout"]),
        "memberships": update_by_key(members, changes["membership_ranks"], ["offer_id"],
                                     ["weight", "category"]),
    }


def write_to_database(changes: dict[str, DataFrame], url: str, tables: dict[str, str],
                      properties: dict[str, str] | None = None,
                      staging_suffix: str = "_stage") -> list[list[str]]:
    """Append the inserts, stage the updates, and return the update
    transactions to run in the database in the returned order.

    ``tables`` maps ``offers``, ``memberships`` and ``publisher_links`` to the
    database's table names.
    """
    append_rows(changes["new_memberships"], url, tables["memberships"], properties)
    append_rows(changes["new_links"], url, tables["publisher_links"], properties)
    plan = [("offer_prices", "offers", ["id"], ["revenue", "default_payout"]),
            ("link_payouts", "publisher_links", ["offer_id"], ["payout"]),
            ("membership_ranks", "memberships", ["offer_id"], ["weight", "category"])]
    transactions = []
    for delta, table, keys, columns in plan:
        stage = tables[table] + staging_suffix
        stage_rows(changes[delta], url, stage, properties)
        transactions.append(update_statements(tables[table], stage, keys, columns))
    return transactions
