"""Streaming jobs that maintain the bonus state and each user's net bonus."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.columns import rows_checksum
from tierline.functions.money import total
from tierline.operators.campaigns import find_campaign
from tierline.operators.candidates import (
    CYCLE_KEY,
    is_in_cycle,
    get_sponsor_cycles,
    get_sponsored_accounts,
)
from tierline.operators.joins import absent_from, filter_by_keys, skew_join
from tierline.operators.ledger import get_bonuses_and_reversals, flag_reversed_bonuses
from tierline.operators.ordered import top_n_per_group
from tierline.plans.load import LoadRun
from tierline.plans.state import BY_SPONSOR, Scope
from tierline.rules import BONUS_RULES, BonusRules
from tierline.session import SETTINGS, configured
from tierline.sources.scratch import materialize
from tierline.sources.store import StagedSnapshot
from tierline.sources.tables import Sources
from tierline.streaming.feeds import publish_batches
from tierline.streaming.orders import to_source_tables, track_order_changes

ORDER_LOG = "order_log"
SPONSOR_ORDERS = "sponsor_orders"
# Snapshot metadata key for the checksum of the mapping from accounts to sponsor cycles.
ORDER_SPONSORS = "reach"
MOVEMENTS = "bonus_movements"
NET_BONUSES = "net_bonuses"

# State is kept for every order, so use an off-heap state store unless the session configures its own provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def start_order_payment_stream(
    orders: DataFrame,
    payments: DataFrame,
    sources: Sources,
    state_location: str,
    campaign: int | str,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = _utc_now,
    rules: BonusRules = BONUS_RULES,
) -> StreamingQuery:
    """Run the load in each micro-batch for sponsors with new, changed or newly paid candidate orders.

    A payment may arrive before its order, and a redelivered order replaces its previous version; see
    `track_order_changes`. Candidate orders are indexed by sponsor, so a micro-batch reads only the orders
    of the affected sponsors and never rescans earlier batches. The other tables come from `sources` as
    of stream startup. If the mapping from accounts to sponsor cycles has changed since the previous
    startup, the first micro-batch reindexes all orders.
    """
    selected_campaign = find_campaign(sources.promotions, campaign)
    account_cycles = materialize(
        get_sponsored_accounts(sources, get_sponsor_cycles(sources.promoters)).select(
            *CYCLE_KEY, "customer_id"
        )
    )
    (mapping_checksum,) = account_cycles.agg(
        rows_checksum(account_cycles.columns)
    ).first()

    def process_batch(staged: StagedSnapshot, batch_df: DataFrame) -> None:
        changed_orders = staged.append(ORDER_LOG, batch_df)
        if (
            mapping_changed := staged.notes.get(ORDER_SPONSORS, mapping_checksum)
            != mapping_checksum
        ):
            changed_orders = materialize(_get_latest_orders(staged.table(ORDER_LOG)))
        staged.notes[ORDER_SPONSORS] = mapping_checksum

        order_cycles = skew_join(
            changed_orders.select("order_id", F.inline("placements")),
            account_cycles,
            "customer_id",
        )
        keys_df = (
            order_cycles.filter(is_in_cycle(rules))
            .select("sponsor_id", "order_id")
            .distinct()
        )
        sponsor_orders = skew_join(
            keys_df, changed_orders.drop("placements"), "order_id"
        )
        upserted_df = staged.upsert(
            SPONSOR_ORDERS, sponsor_orders, keys_df.columns, BY_SPONSOR
        )
        scope = Scope(
            sponsors=staged.table(SPONSOR_ORDERS) if mapping_changed else upserted_df
        )
        latest_orders = materialize(
            _get_latest_orders(scope.table(staged, SPONSOR_ORDERS))
        )
        scoped_sources = scope.sources(sources).replacing(
            **to_source_tables(latest_orders)
        )
        LoadRun(
            staged, scoped_sources, selected_campaign, clock(), scope.sponsors, rules
        ).write()

    provider = (
        sources.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or SETTINGS[_STATE_STORE_PROVIDER_KEY]
    )
    with configured(sources.spark, {_STATE_STORE_PROVIDER_KEY: provider}):
        return publish_batches(
            track_order_changes(orders, payments),
            state_location,
            process_batch,
            trigger_interval,
        )


def _get_latest_orders(order_revisions: DataFrame) -> DataFrame:
    return top_n_per_group(order_revisions, ["order_id"], [F.desc("revision")], 1)


def start_ledger_stream(
    entries: DataFrame,
    sources: Sources,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `NET_BONUSES` with the count and sum of each user's unreversed and reversed bonuses.

    Both bonuses and reversals are stored, since either may arrive long before the other. Each micro-batch
    recomputes the totals for users with new entries and users whose bonuses are referenced by new reversals.
    """

    def process_batch(staged: StagedSnapshot, batch_df: DataFrame) -> None:
        batch_movements = (
            get_bonuses_and_reversals(sources.replacing(commission_ledger=batch_df))
            .drop("description")
            .distinct()
        )
        new_movements = staged.append(
            MOVEMENTS, absent_from(batch_movements, staged.get(MOVEMENTS), "entry_id")
        )
        movements = staged.table(MOVEMENTS)
        reversed_ids = new_movements.filter("is_reversal").select(
            F.col("reverses_id").alias("entry_id")
        )
        reversed_entries = filter_by_keys(movements, reversed_ids, "entry_id")
        affected_movements = filter_by_keys(
            movements, new_movements.unionByName(reversed_entries), "user_id"
        )
        is_reversed = F.col("is_reversed")
        totals = (
            flag_reversed_bonuses(affected_movements, reversals=movements)
            .groupBy("user_id")
            .agg(
                F.count_if(~is_reversed).alias("standing_entries"),
                total("amount", ~is_reversed).alias("standing_amount"),
                F.count_if(is_reversed).alias("reversed_entries"),
                total("amount", is_reversed).alias("reversed_amount"),
            )
        )
        staged.upsert(NET_BONUSES, totals, key=["user_id"])

    return publish_batches(entries, location, process_batch, trigger_interval)
