"""Tests that stored cash price periods are independent of how charge lines are batched into loads."""

import random

from chargelens.plans.history import cash_periods, merge_cash_periods
from tests.support.build import day, charge_line


def test_late_arriving_snapshot_without_service_splits_period(table, warehouse):
    def merge_and_read_periods(*lines):
        merge_cash_periods(table("charge_lines", lines), warehouse)
        return sorted(
            cash_periods(warehouse)
            .read()
            .select("valid_from", "valid_to", "n_snapshots")
            .collect()
        )

    january = charge_line(1, "a", "2025-01-01", cash="10")
    march = charge_line(2, "a", "2025-03-01", cash="$10.00")
    assert merge_and_read_periods(january, march) == [(day("2025-01-01"), None, 2)]
    assert merge_and_read_periods(charge_line(3, "a", "2025-02-01", code=None)) == [
        (day("2025-01-01"), day("2025-02-01"), 1),
        (day("2025-03-01"), None, 1),
    ]
