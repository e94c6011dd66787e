"""Tests for subscription counters and ledger maintenance."""

from datetime import datetime
from random import Random

import pytest

from orderloom.cluster.locations import Location
from orderloom.export.jobs import export_run_us
from orderloom.ledger import jobs
from orderloom.ledger.instalments import apply_instalments
from orderloom.ledger.state import COUNTERS, StoredLedger, get_subscription_states
from orderloom.plans.pending import pending_lines
from orderloom.profiles import US
from orderloom.sources.archive import Archive
from orderloom.sources.store import read_store
from tests.compare import collect_sorted_tuples
from tests.shop import make_base_shop


def compute_final_counters(spark, initial_states, instalments, **options):
    """Return each order's final counters from its initial state and (months, bonus) instalments."""
    rows = [
        (order_id, step, *terms)
        for order_id, order_terms in instalments.items()
        for step, terms in enumerate(order_terms)
    ]
    Random(0).shuffle(rows)
    counters_df = apply_instalments(
        spark.createDataFrame(rows, "order_id bigint, step int, months int, bonus int"),
        spark.createDataFrame(
            [(order_id, *state) for order_id, state in initial_states.items()],
            "order_id bigint, order_qty int, processed_qty int, remaining_qty int",
        ),
        ["step"],
        **options,
    )
    return {
        row[0]: row[1:]
        for row in collect_sorted_tuples(counters_df, "order_id", *COUNTERS)
    }


def apply_instalments_sequentially(state, instalments):
    for months, bonus in instalments:
        if state is None:
            state = (months + bonus, 1, months + bonus - 1)
        elif state[1] + 1 == months:
            state = (state[0], months + bonus, 0)
        else:
            state = (state[0], state[1] + 1, state[2] - 1)
    return state


def test_counters_match_hand_computed_values(spark):
    cases = [
        (None, [(5, 1)], (6, 1, 5)),
        (None, [(1, 1)], (2, 1, 1)),
        (None, [(0, 0)], (0, 1, -1)),
        (None, [(2, 1), (2, 1)], (3, 3, 0)),
        (None, [(None, None)], (None, None, None)),
        (None, [(None, None), (5, 1)], (6, 1, 5)),
        ((6, 1, 5), [(None, None)], (6, 1, 5)),
        ((6, 1, 5), [(5, 1)], (6, 2, 4)),
        ((6, 4, 2), [(5, 1)], (6, 6, 0)),
        ((6, 4, 2), [(5, 1), (5, 1)], (6, 7, -1)),
        ((2, 0, 2), [(1, 1)], (2, 2, 0)),
    ]
    initial_states = {
        order_id: state for order_id, (state, _, _) in enumerate(cases) if state
    }
    instalments = {order_id: terms for order_id, (_, terms, _) in enumerate(cases)}
    assert list(
        compute_final_counters(spark, initial_states, instalments).values()
    ) == [expected for _, _, expected in cases]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("longest_term", "page_size"), [(12, 100), (12, 6), (2500, 1000)]
)
def test_counters_match_sequential_reference(spark, longest_term, page_size):
    rng = Random(longest_term)
    initial_states = {
        order_id: tuple(rng.randint(-3, 8) for _ in COUNTERS)
        for order_id in range(0, 200, 2)
    }
    instalments = {
        order_id: [
            (rng.randint(0, 12), rng.randint(0, 2)) for _ in range(rng.randint(1, 30))
        ]
        for order_id in range(200)
    }
    instalments[200] = [(3, 2)] * 5 + [(longest_term, 7)] * 4000
    expected = {
        order_id: apply_instalments_sequentially(initial_states.get(order_id), terms)
        for order_id, terms in instalments.items()
    }
    assert (
        compute_final_counters(spark, initial_states, instalments, page_size=page_size)
        == expected
    )


def open_stored_ledger(store, archive_path):
    return StoredLedger(Archive(Location(store.spark, str(archive_path)), US), store)


def test_reopened_subscription_ships_next_instalment(spark, tmp_path):
    shop = make_base_shop()
    shop.order(1)
    shop.line(1, 1, 502, 602)
    shop.line(2, 1, 501)
    shop.record(1, "subscription", counters=(6, 1, 5), date=datetime(2024, 10, 31))
    source = shop.write(tmp_path)
    archive_path = str(tmp_path / "archive")
    expected_due = (1, 2, datetime(2024, 11, 30).date(), 2)

    assert collect_sorted_tuples(
        jobs.subscription_reopen_due(spark, source, archive_path)
    ) == [(*expected_due, 1)]
    assert collect_sorted_tuples(
        jobs.subscription_reopen_due(spark, source, archive_path)
    ) == [(*expected_due, 0)]
    assert collect_sorted_tuples(
        export_run_us(spark, source, archive_path), "merchant_rows"
    ) == [(2,)]
    ledger_df = open_stored_ledger(read_store(spark, source), archive_path).current()
    assert collect_sorted_tuples(get_subscription_states(ledger_df), *COUNTERS) == [
        (6, 2, 4)
    ]


def test_long_schedule_includes_every_remaining_instalment(spark, tmp_path):
    shop = make_base_shop()
    shop.order(1)
    shop.record(1, "subscription", counters=(25_003, 3, 25_000))
    instalment_numbers = collect_sorted_tuples(
        jobs.subscription_schedule(spark, shop.write(tmp_path)), "instalment_no"
    )
    assert instalment_numbers == [(number,) for number in range(4, 25_004)]


def test_compaction_preserves_pending_lines_and_previous_version(
    spark, sources, tmp_path
):
    store = read_store(spark, sources["odd"])
    original_df = jobs.ledger_commit(spark, sources["odd"], str(tmp_path))
    jobs.ledger_compact(spark, sources["odd"], str(tmp_path))
    ledger = open_stored_ledger(store, tmp_path)
    compacted_df = ledger.current()

    assert compacted_df.count() < original_df.count()
    assert collect_sorted_tuples(ledger.before("compacted")) == collect_sorted_tuples(
        original_df
    )
    pending = [
        collect_sorted_tuples(pending_lines(store.replace(ledger=df)))
        for df in (original_df, compacted_df)
    ]
    assert pending[0] == pending[1]
    states = [
        collect_sorted_tuples(get_subscription_states(df), "order_id", *COUNTERS)
        for df in (original_df, compacted_df)
    ]
    assert states[0] == states[1]
