"""Tests for the month-end close on a single ledger."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.extracts import CAMPAIGN, Extract, at
from tests.support import Crash, crash, rows
from tierline.errors import ConstraintViolationError, StaleRunError
from tierline.operators.ledger import RESERVED_ID_START
from tierline.plans import closing
from tierline.plans.books import LEDGER
from tierline.plans.closing import LINKED_AWARDS, close_books
from tierline.plans.pay_day import PAYMENTS, PayoutResult, settle_due_entries
from tierline.sources.store import Snapshot

CLOSE, PAY_DAY = at(60), at(64)


@pytest.fixture(scope="module")
def month(sources_of):
    """Build sources with one promoter per close scenario, along with the expected balances."""
    extract = Extract()
    (
        earning_sponsor,
        forfeiting_sponsor,
        fees_only_sponsor,
        fees_and_payments_sponsor,
        inactive_sponsor,
        not_due_sponsor,
    ) = (extract.sponsor() for _ in range(6))
    extract[inactive_sponsor]["agent_status"] = 2
    for day in (1, 2):
        extract.recruit_order(earning_sponsor, at(day))
        extract.recruit_order(inactive_sponsor, at(day))
        cancelled_order = extract.recruit_order(
            forfeiting_sponsor, at(day), status="Cancelled", status_ts=at(40)
        )
        renewed_order = extract.recruit_order(fees_and_payments_sponsor, at(day))
        extract.payment(renewed_order, 30)
        for order in (
            cancelled_order,
            renewed_order,
            extract.recruit_order(fees_only_sponsor, at(day)),
        ):
            extract.charge("Enrollment Elite", at(day), 300, order_id=order)
            extract.charge("Membership™ Elite", at(day + 30), 150, order_id=order)
    manual_entries = [
        extract.entry(sponsor, 105, at(3), 55, paid=True)
        for sponsor in (
            forfeiting_sponsor,
            fees_only_sponsor,
            fees_and_payments_sponsor,
        )
    ]
    extract.entry(earning_sponsor, 10, at(20), "12.5")
    extract.entry(forfeiting_sponsor, 10, at(20), 20, paid=False)
    extract.entry(not_due_sponsor, 10, at(59), 7, payment_ts=at(90))
    extract.entry(404, 10, at(20), 1)
    expected_balances = [
        (earning_sponsor, Decimal("12.5"), 0, 30, 0, Decimal("42.5"), 0, "PAID"),
        (forfeiting_sponsor, 20, -55, 0, 0, 0, -35, "CARRIED"),
        (fees_only_sponsor, 0, 0, 0, 55, 55, 0, "PAID"),
        (fees_and_payments_sponsor, 0, 0, 55, 0, 55, 0, "PAID"),
        (inactive_sponsor, 0, 0, 30, 0, 0, 30, "INACTIVE"),
        (not_due_sponsor, 7, 0, 0, 0, 0, 7, None),
        (404, 1, 0, 0, 0, 0, 1, "UNKNOWN_PROMOTER"),
    ]
    return SimpleNamespace(
        sources=sources_of(extract),
        balances=dict.fromkeys(expected_balances, 1),
        linked=manual_entries[1],
    )


def test_close_rolls_balances_forward_and_is_idempotent(month, spark, tmp_path):
    state_dir = tmp_path / "state"
    ledger_dir = tmp_path / "ledger"
    result = close_books(month.sources, state_dir, ledger_dir, CAMPAIGN, CLOSE, PAY_DAY)
    assert rows(result.balances) == month.balances
    assert [dtype for _, dtype in result.balances.dtypes] == [
        "bigint",
        *["decimal(29,4)"] * 6,
        "string",
    ]
    paid_df = result.balances.filter("outcome = 'PAID'")
    assert rows(result.payments, "promoter_id", "amount") == rows(
        paid_df, "promoter_id", "paid_out"
    )

    ledger_snapshot = Snapshot(spark, ledger_dir)
    new_entries_df = ledger_snapshot.table(LEDGER).filter(
        F.col("entry_id") > RESERVED_ID_START
    )
    assert rows(new_entries_df, "entry_id", "payment_ts") == {
        (RESERVED_ID_START + offset, PAY_DAY): 1 for offset in range(1, 6)
    }
    assert ledger_snapshot.table(LINKED_AWARDS).count() == 5
    assert (
        rows(
            close_books(
                month.sources, state_dir, ledger_dir, CAMPAIGN, CLOSE, PAY_DAY
            ).balances
        )
        == month.balances
    )
    assert (
        Snapshot(spark, state_dir).version,
        Snapshot(spark, ledger_dir).version,
    ) == (4, 1)


def test_failed_close_publishes_no_ledger_or_payments_and_can_resume(
    month, spark, tmp_path
):
    state_dir = tmp_path / "state"
    ledger_dir = tmp_path / "ledger"

    def assert_close_fails(
        error_type,
        message_pattern=None,
        sources=month.sources,
        pay_day=PAY_DAY,
        **patches,
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            error_type, match=message_pattern
        ):
            for name, replacement in patches.items():
                patch.setattr(closing, name, replacement)
            close_books(sources, state_dir, ledger_dir, CAMPAIGN, CLOSE, pay_day)
        assert Snapshot(spark, ledger_dir).version == 0 and PAYMENTS not in Snapshot(
            spark, state_dir
        )

    def settle_and_drop_entries(*args):
        result = settle_due_entries(*args)
        return PayoutResult(
            result.booked,
            result.balances,
            result.payments,
            result.settled.filter("amount != 30"),
        )

    assert_close_fails(Crash, post_reversals=crash)
    assert_close_fails(Crash, post_stored_awards=crash)
    assert_close_fails(StaleRunError, "pay day", pay_day=at(65))
    incomplete_sources = month.sources.replacing(
        commission_ledger=month.sources.ledger.filter(F.col("entry_id") != month.linked)
    )
    assert_close_fails(Crash, settle=crash)
    assert_close_fails(
        ConstraintViolationError,
        f"lacks entry {month.linked}",
        sources=incomplete_sources,
    )
    assert_close_fails(
        ConstraintViolationError,
        "does not roll forward",
        settle=settle_and_drop_entries,
    )
    assert (
        rows(
            close_books(
                month.sources, state_dir, ledger_dir, CAMPAIGN, CLOSE, PAY_DAY
            ).balances
        )
        == month.balances
    )
