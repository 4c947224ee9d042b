"""Tests for the rental jobs against reference SQL and a sequential reference implementation."""

import logging
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plans.rental import (
    actions,
    allocation,
    allowance,
    batch,
    postings,
    queries,
    recommend,
    replay,
    sql,
)
from tallyhouse.plans.rental.member_functions import register_member_functions
from tallyhouse.plans.rental.tables import ACCEPTED, DVDS, REFUSED
from tallyhouse.sources.tables import read_table
from tests.rental_by_hand import (
    RUN_TIME,
    SCHEMAS,
    ReferenceRentalService,
    assert_same_state,
    make_initial_tables,
    make_random_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_queries,
    table,
    write_tables,
)

SQL_BY_QUERY = {
    queries.rental_next_in_stock: sql.NEXT_IN_STOCK,
    queries.rental_remaining_allowance: sql.REMAINING_ALLOWANCE,
    queries.rental_action_validation: sql.ACTION_VALIDATION,
    queries.rental_post_returns: sql.POSTED_RETURNS,
    queries.rental_post_losses: sql.LOSS_HISTORY,
    queries.rental_stock_counters: sql.STOCK_COUNTERS,
    queries.rental_queue_removal: sql.QUEUE_REMOVAL,
    queries.rental_rented_report: sql.RENTED_REPORT,
    queries.rental_plan_usage: sql.PLAN_USAGE,
    queries.rental_stock_audit: sql.STOCK_AUDIT,
    queries.rental_unmet_demand: sql.UNMET_DEMAND,
    queries.rental_peak_copies_out: sql.PEAK_COPIES_OUT,
    queries.rental_heavy_titles_approx: sql.HEAVY_TITLES,
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rental"), **make_random_tables(spark, seed=1)
    )


@pytest.fixture(scope="module", params=["odd_folder", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder, SQL_BY_QUERY)


def read_rental_tables(spark, folder):
    return {name: read_table(spark, folder, name) for name in SCHEMAS}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(folder, results, query):
    assert_matches_sql(results[query].result(), SQL_BY_QUERY[query], folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.rental_post_losses,
        queries.rental_queue_removal,
        queries.rental_peak_copies_out,
    ],
    ids=lambda query: query.__name__,
)
def test_sliced_query_matches_sql(spark, odd_folder, as_if_large, query):
    assert_matches_sql(query(spark, odd_folder), SQL_BY_QUERY[query], odd_folder)


def test_allocation_matches_reference(spark, folder):
    reference = ReferenceRentalService(read_rental_tables(spark, folder))
    reference.serve_everyone()
    assert reference.picks
    assert_rows(
        queries.rental_fulfil_queues(spark, folder),
        [pick[1:] for pick in reference.picks],
    )


def test_sliced_allocation_matches_reference(spark, odd_folder, as_if_large):
    reference = ReferenceRentalService(read_rental_tables(spark, odd_folder))
    reference.serve_everyone()
    assert_rows(
        queries.rental_fulfil_queues(spark, odd_folder),
        [pick[1:] for pick in reference.picks],
    )


def make_competing_queues(spark, num_members=30):
    """Build tables where each member has one free rental slot, one action and the same queue of single-copy titles."""
    ids = range(num_members)
    rows_by_table = {
        "rentals": [(member_id, member_id, 999, None, None, None) for member_id in ids],
        "dvds": [(dvd_id, "Bestseller", 1, 0, 0) for dvd_id in ids],
        "rental_queue": [
            (member_id, dvd_id, dvd_id) for member_id in ids for dvd_id in ids
        ],
        "members": [(member_id, 1) for member_id in ids],
        "memberships": [(1, 9, 2, None)],
        "rental_actions": [
            (member_id, member_id, 999, None, RUN_TIME) for member_id in ids
        ],
    }
    return {
        name: table(spark, SCHEMAS[name], rows) for name, rows in rows_by_table.items()
    }


def count_logged_passes(caplog):
    return sum(message.startswith("pass ") for message in caplog.messages)


@pytest.mark.parametrize(
    "members_per_block, most_passes", [(allocation.MEMBERS_PER_BLOCK, 1), (10, 3)]
)
def test_allocation_of_competing_queues_takes_at_most_one_pass_per_block(
    spark, caplog, members_per_block, most_passes
):
    caplog.set_level(logging.INFO, "tallyhouse")
    tables = make_competing_queues(spark)
    claimants_df = tables["members"].selectExpr(
        "member_id", "member_id AS turn", "1 AS allowance"
    )
    allocations_df = allocation.allocate(
        claimants_df, tables["rental_queue"], tables["dvds"], members_per_block
    )
    assert_rows(allocations_df, [(n, n, 1, n) for n in range(30)])
    assert count_logged_passes(caplog) <= most_passes


def test_cascading_conflicts_on_multi_copy_titles_take_one_pass_per_block(
    spark, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    # The first block is allocated one copy of each title. In the second, conflicts cascade: each member takes the
    # next member's first choice, forcing them onto their second.
    queue_rows = [(n, n, 1) for n in range(20)] + [
        (20 + n, n + offset, offset) for n in range(19) for offset in (0, 1)
    ]
    dvds_df = table(
        spark, SCHEMAS["dvds"], [(n, None, 2 if n else 1, 0, 0) for n in range(20)]
    )
    claimants_df = spark.range(39).selectExpr(
        "id AS member_id", "id AS turn", "1 AS allowance"
    )
    allocations_df = allocation.allocate(
        claimants_df,
        table(spark, SCHEMAS["rental_queue"], queue_rows),
        dvds_df,
        members_per_block=20,
    )
    assert_rows(
        allocations_df.select("member_id", "dvd_id"),
        [(n, n if n < 20 else n - 19) for n in range(39)],
    )
    assert count_logged_passes(caplog) == 2


def test_allocation_matches_reference_with_small_blocks_and_limited_queue_depth(spark):
    tables = make_random_tables(spark, seed=6, titles=30)
    reference = ReferenceRentalService(tables)
    claimant_rows = [
        (member_id, member_id, reference.allowance(member_id))
        for member_id in reference.plans
    ]
    claimants_df = table(
        spark, "member_id bigint, turn bigint, allowance int", claimant_rows
    )
    reference.serve_everyone()
    allocations_df = allocation.allocate(
        claimants_df,
        tables["rental_queue"],
        tables["dvds"],
        members_per_block=3,
        depth=2,
    )
    assert_rows(allocations_df.drop("turn"), [pick[1:] for pick in reference.picks])


@pytest.mark.parametrize(
    "members_per_block, most_passes", [(allocation.MEMBERS_PER_BLOCK, 1), (11, 6)]
)
def test_replay_of_competing_queues_converges_within_pass_limit(
    spark, store, caplog, members_per_block, most_passes
):
    caplog.set_level(logging.INFO, "tallyhouse")
    tables = make_competing_queues(spark)
    new_rentals_df = replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=members_per_block,
    )
    assert_rows(
        new_rentals_df.select("member_id", "dvd_id"), [(n, n) for n in range(30)]
    )
    assert count_logged_passes(caplog) <= most_passes


def test_replay_matches_reference_with_small_blocks_and_limited_queue_depth(
    spark, store
):
    tables = make_random_tables(spark, seed=7, titles=30)
    reference = ReferenceRentalService(tables)
    reference.replay(reference.actions)
    replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=25,
        depth=4,
    )
    assert_same_state(store, reference)


def test_batch_matches_reference_and_is_idempotent(spark, folder, store):
    tables = read_rental_tables(spark, folder)
    reference = ReferenceRentalService(tables)
    reference.process(reference.actions)
    for _ in range(2):
        batch.process_actions(
            tables["rental_actions"], make_initial_tables(tables), store, RUN_TIME
        )
    assert_same_state(store, reference)


def test_replay_matches_reference_and_is_idempotent(spark, folder, store):
    tables = read_rental_tables(spark, folder)
    reference = ReferenceRentalService(tables)
    reference.replay(reference.actions)
    for _ in range(2):
        replay.replay_actions(
            tables["rental_actions"], make_initial_tables(tables), store, RUN_TIME
        )
    assert_same_state(store, reference)


def test_sliced_replay_matches_reference(spark, store, as_if_large):
    tables = make_random_tables(spark, seed=2, members=15, titles=6, actions=90)
    reference = ReferenceRentalService(tables)
    reference.replay(reference.actions)
    replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        turns_per_slice=7,
        members_per_block=9,
    )
    assert_same_state(store, reference)


def test_incremental_replay_matches_full_replay(spark, store):
    tables = make_random_tables(spark, seed=3)
    reference = ReferenceRentalService(tables)
    reference.replay(reference.actions)
    actions_df = tables["rental_actions"]
    for received_df in (
        actions_df.filter("received_at < TIMESTAMP_NTZ '2024-12-31 12:30:00'"),
        actions_df,
    ):
        replay.replay_actions(received_df, make_initial_tables(tables), store, RUN_TIME)
    assert_same_state(store, reference)


def test_replay_reallocates_single_copy_after_each_return(spark, store):
    start_time = datetime(2024, 12, 31, 12)
    member_ids = range(1, 5)
    member_actions = [
        action
        for member_id in member_ids
        for action in ((member_id, 100, None), (member_id, 7, 0))
    ]
    rows_by_table = {
        "rentals": [
            (member_id, member_id, 100, None, None, None) for member_id in member_ids
        ],
        "dvds": [(7, "Only copy", 1, 0, 0)],
        "rental_queue": [(member_id, 7, 1) for member_id in member_ids],
        "members": [(member_id, 1) for member_id in member_ids],
        "memberships": [(1, 9, 2, None)],
        "rental_actions": [
            (n, *action, start_time + timedelta(minutes=n))
            for n, action in enumerate(member_actions)
        ],
    }
    tables = {
        name: table(spark, SCHEMAS[name], rows) for name, rows in rows_by_table.items()
    }
    new_rentals_df = replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=1,
    )
    assert_rows(
        new_rentals_df.select("member_id", "dvd_id"),
        [(member_id, 7) for member_id in member_ids],
    )
    assert_rows(store.latest(DVDS), [(7, "Only copy", 1, 4, 0)])


def test_replay_recomputes_only_contested_titles(spark, store, caplog):
    caplog.set_level(logging.INFO, "tallyhouse")
    tables = make_competing_queues(spark)
    tables["rental_queue"] = tables["rental_queue"].filter(
        "dvd_id = member_id OR member_id = 1 AND dvd_id = 0"
    )
    new_rentals_df = replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=1,
    )
    assert_rows(
        new_rentals_df.select("member_id", "dvd_id"), [(n, n) for n in range(30)]
    )
    assert [message for message in caplog.messages if "lined up" in message] == [
        "2 titles are lined up again"
    ]


def test_replay_recomputes_only_conflicting_member_in_block(spark, store, monkeypatch):
    original_walk = replay._walk
    member_ids_per_call = []

    def spy_on_walk(facts, depth):
        member_ids_per_call.append(
            {row.member_id for row in facts.dropna(subset=["member_id"]).collect()}
        )
        return original_walk(facts, depth)

    monkeypatch.setattr(replay, "_walk", spy_on_walk)
    tables = make_competing_queues(spark)
    tables["rental_queue"] = tables["rental_queue"].filter(
        "dvd_id = member_id OR member_id = 20 AND dvd_id = 0"
    )
    new_rentals_df = replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=16,
    )
    assert_rows(
        new_rentals_df.select("member_id", "dvd_id"), [(n, n) for n in range(30)]
    )
    assert member_ids_per_call == [set(range(30)), {20}]


def test_cascading_conflicts_within_block_do_not_take_one_pass_per_member(
    spark, store, caplog
):
    caplog.set_level(logging.INFO, "tallyhouse")
    tables = make_competing_queues(spark)
    # The first block's last member takes the next member's first choice, which cascades through the second block.
    tables["rental_queue"] = tables["rental_queue"].filter(
        "dvd_id IN (member_id - 1, member_id)"
    )
    new_rentals_df = replay.replay_actions(
        tables["rental_actions"],
        make_initial_tables(tables),
        store,
        RUN_TIME,
        members_per_block=16,
    )
    assert_rows(
        new_rentals_df.select("member_id", "dvd_id"), [(n, n) for n in range(30)]
    )
    assert count_logged_passes(caplog) == 3


@pytest.mark.parametrize("job", [batch.process_actions, replay.replay_actions])
def test_empty_batch_leaves_state_unchanged(spark, odd_folder, store, job):
    tables = read_rental_tables(spark, odd_folder)
    assert job(
        tables["rental_actions"].limit(0), make_initial_tables(tables), store, RUN_TIME
    ).isEmpty()
    assert_same_state(store, ReferenceRentalService(tables))


def test_accepted_and_rejected_actions_are_stored_separately(spark, odd_folder, store):
    tables = read_rental_tables(spark, odd_folder)
    actions.validate_actions(tables["rental_actions"], tables["rentals"], store)
    assert {row.outcome for row in store.appended(REFUSED).collect()} == {
        "not_held",
        "already_returned",
    }
    assert {row.outcome for row in store.appended(ACCEPTED).collect()} == {
        "returned",
        "lost",
        "no_posting",
    }


def test_postings_are_idempotent(spark, odd_folder, store):
    tables = read_rental_tables(spark, odd_folder)
    source_dfs = tables["rental_actions"], tables["rentals"]

    def run_postings(run_time):
        yield postings.post_returns(*source_dfs, store, run_time).drop(
            "changed"
        ).collect()
        yield postings.post_losses(
            *source_dfs, tables["members"], tables["memberships"], store
        ).collect()
        yield postings.post_stock(*source_dfs, tables["dvds"], store).drop(
            "returned", "lost"
        ).collect()

    for first_run_rows, rerun_rows in zip(
        list(run_postings(RUN_TIME)), run_postings(RUN_TIME + timedelta(hours=1))
    ):
        assert_rows(rerun_rows, first_run_rows)


def test_loss_ids_continue_from_existing_history(spark, odd_folder, store):
    tables = read_rental_tables(spark, odd_folder)
    actions_df = tables["rental_actions"]
    lookup_dfs = (tables["rentals"], tables["members"], tables["memberships"])
    postings.post_losses(
        actions_df.filter("minute(received_at) < 30 AND hour(received_at) = 12"),
        *lookup_dfs,
        store,
    )
    assert_matches_sql(
        postings.post_losses(actions_df, *lookup_dfs, store),
        sql.LOSS_HISTORY,
        odd_folder,
    )


def test_allowance_rules_at_leap_year_february_boundaries(spark):
    window_start = datetime(2024, 1, 31)
    window_end = datetime(2024, 2, 29)
    shipments = {
        1: [(7, window_start, None), (7, window_end, window_start)],
        2: [
            (7, window_start + timedelta(seconds=1), None),
            (7, window_end - timedelta(seconds=1), window_start),
        ],
        3: [(7, window_start, window_start)],
        4: [(None, datetime(2024, 2, 2), None)],
        5: [(7, None, None)] * 4,
    }
    rental_rows = [
        (0, member_id, dvd_id, None, shipped_at, returned_at)
        for member_id, rows in shipments.items()
        for dvd_id, shipped_at, returned_at in rows
    ]
    result_df = allowance.compute_allowances(
        table(
            spark,
            SCHEMAS["members"],
            [(member_id, 1) for member_id in range(1, 7)] + [(7, None)],
        ),
        table(spark, SCHEMAS["memberships"], [(1, 4, 3, None)]),
        table(spark, SCHEMAS["rentals"], rental_rows),
        date(2024, 2, 10),
    )
    assert_rows(
        result_df.select("member_id", "rented_this_month", "out_now", "allowance"),
        [
            (1, 0, 1, 2),
            (2, 2, 1, None),
            (3, 0, None, None),
            (4, 0, 0, 3),
            (5, 0, 4, -1),
            (6, 0, None, 3),
        ]
        + [(7, 0, None, None)],
    )


def test_member_functions_are_callable_from_sql(spark, odd_folder):
    tables = make_initial_tables(read_rental_tables(spark, odd_folder))
    register_member_functions(tables, RUN_TIME.date())
    expected_df = queries.rental_next_in_stock(spark, odd_folder).join(
        queries.rental_remaining_allowance(spark, odd_folder), "member_id"
    )
    result_df = tables.members.selectExpr(
        "member_id", "next_in_stock(member_id)", "remaining_allowance(member_id)"
    )
    assert_rows(result_df, expected_df.select("member_id", "dvd_id", "allowance"))
    assert_rows(
        spark.sql("SELECT next_in_stock(-1), remaining_allowance(-1)"), [(None, None)]
    )


def check_and_group_suggestions(rows, titles_by_member, in_stock_titles):
    """Validate the recommendations and yield (member ID, recommended titles, eligible titles sorted by popularity)."""
    renter_counts = Counter(
        dvd_id for titles in titles_by_member.values() for dvd_id in titles
    )
    popular_titles = sorted(
        renter_counts.keys() & in_stock_titles,
        key=lambda dvd_id: (-renter_counts[dvd_id], dvd_id),
    )
    recommended = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.dvd_id)):
        recommended[row.member_id].append(row.dvd_id)
        assert row.place == len(recommended[row.member_id])
    assert recommended.keys() <= titles_by_member.keys()
    for member_id, rented_titles in titles_by_member.items():
        eligible = [dvd_id for dvd_id in popular_titles if dvd_id not in rented_titles]
        assert (
            len(set(recommended[member_id]) & set(eligible))
            == len(recommended[member_id])
            == min(5, len(eligible))
        )
        yield member_id, recommended[member_id], eligible


def get_titles_by_member(rentals_df):
    titles_by_member = defaultdict(set)
    for row in rentals_df.filter("dvd_id IS NOT NULL").collect():
        titles_by_member[row.member_id].add(row.dvd_id)
    return titles_by_member


def get_titles_in_stock(dvds_df):
    return {row.dvd_id for row in dvds_df.filter("dvd_quantity_on_hand > 0").collect()}


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, sample):
    tables = read_rental_tables(spark, sample)
    cutoff = f"TIMESTAMP_NTZ '{queries.TRAINING_END}'"
    training_titles = get_titles_by_member(
        tables["rentals"].filter(f"rental_request_date < {cutoff}")
    )
    holdout_titles = get_titles_by_member(
        tables["rentals"].filter(f"rental_request_date >= {cutoff}")
    )
    rows = queries.rental_queue_recommendations(spark, sample).collect()
    hits = baseline_hits = 0
    for member_id, recommended, eligible in check_and_group_suggestions(
        rows, training_titles, get_titles_in_stock(tables["dvds"])
    ):
        hits += len(holdout_titles[member_id] & set(recommended))
        baseline_hits += len(holdout_titles[member_id] & set(eligible[:5]))
    assert hits > 2 * baseline_hits


@pytest.mark.parametrize("rentals_kept", ["true", "rental_id < 3", "false"])
def test_recommendations_when_few_titles_are_eligible(spark, odd_folder, rentals_kept):
    tables = read_rental_tables(spark, odd_folder)
    rentals_df = tables["rentals"].filter(rentals_kept)
    rows = recommend.recommend_titles(rentals_df, tables["dvds"]).collect()
    list(
        check_and_group_suggestions(
            rows, get_titles_by_member(rentals_df), get_titles_in_stock(tables["dvds"])
        )
    )
