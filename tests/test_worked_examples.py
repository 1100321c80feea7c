"""Test edge cases of the analytical queries on small inputs with hand-computed results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyboard.queries import articles, rankings, standings
from tallyboard.schemas import RECORD_SCHEMA, USAGE_SCHEMA
from tests.support import make_arrow_table, assert_same_rows

MASTER_SCHEMA = "article_code string, article_group string, replaced_by string"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes the input tables, runs a query and asserts its result.

    Inputs are counts (year, month, group, code, usages), records (id, site, code, time) and article master rows.
    """

    def assert_query_result(query, expected, counts=(), records=(), master=()):
        tables = {
            "usage_counts": make_arrow_table(
                [(src_row, *row, None) for src_row, row in enumerate(counts)],
                USAGE_SCHEMA,
            ),
            "usage_records": make_arrow_table(
                [(*record, datetime(2026, 1, 1), None) for record in records],
                RECORD_SCHEMA,
            ),
            "articles": make_arrow_table(master, MASTER_SCHEMA),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        assert_same_rows(query(spark, str(tmp_path)), expected)

    return assert_query_result


def month(month_number, year=2024, group="G", **usages):
    return [(year, month_number, group, code, count) for code, count in usages.items()]


def test_split_by_group_is_case_sensitive(check):
    counts = (
        month(1, A=6, B=5, C=4, D=3, E=2, F=1)
        + month(2, A=10)
        + month(1, group="g", A=7)
    )
    check(
        rankings.split_by_group,
        [(2024, "G", 6, 2, 5, 30), (2024, "g", 1, 1, 1, 7)],
        counts,
    )


def test_spike_detection_with_median_of_even_length_series(check):
    series = {
        "A": [1, 2, 4, 6, 24, 25],
        "five months": [1, 1, 1, 1, 99],
        "small": [1, 1, 1, 1, 1, 19],
    }
    counts = [
        (2024, month_number, "G", code, count)
        for code, totals in series.items()
        for month_number, count in enumerate(totals, start=1)
    ]
    check(articles.usage_spikes, [(2024, 6, "A", 25, 5.0, 5.0)], counts)


def test_dormancy_cutoff_is_one_year_before_report_date(check):
    before_cutoff = datetime(2024, 10, 31, 23, 59, 59)
    records = [
        (1, 1, "old", before_cutoff),
        (1, 1, "old", before_cutoff),
        (2, 1, "old", datetime(1970, 1, 1)),
    ]
    records += [
        (3, 1, "recent", datetime(2024, 11, 1)),
        (4, 1, "future", datetime(2025, 11, 1)),
        (5, 1, "unlisted", before_cutoff),
    ]
    master = [("old", "G", "recent"), ("recent", "G", None), ("future", None, None)]
    expected = [
        ("old", "G", "recent", 1, date(2024, 10, 31)),
        ("future", None, None, 0, None),
    ]
    check(articles.dormant_articles, expected, records=records, master=master)


def test_classifies_all_master_mismatch_types(check):
    master = [("AB", "G", None), ("ab", "H", None), ("007", None, None)]
    rows = [
        ("G", "AB", 1),
        ("G", "ab", 2),
        ("G", "ab", None),
        (None, " Ab", None),
        (None, "007", 1),
        (None, "7", 4),
    ]
    expected = [
        ("ab", "G", "other_group", "ab", "H", 2, 2),
        (" Ab", None, "misspelled", "AB", "G", 1, 0),
        ("7", None, "unknown", None, None, 1, 4),
    ]
    check(
        articles.master_mismatches,
        expected,
        [(2024, None, *row) for row in rows],
        master=master,
    )


def test_successor_resolution_handles_cycles_and_long_chains(check):
    chains = {f"c{step}": f"c{step + 1}" for step in range(70)} | {
        "c70": None,
        "lost": "gone",
    }
    cycles = {"self": "self", "ping": "pong", "pong": "ping", "into": "ping"}
    expected = [(f"c{step}", "replaced", "c70", 70 - step) for step in range(70)]
    expected += [("c70", "current", "c70", 0), ("lost", "unlisted", "gone", 1)]
    expected += [(code, "loop", None, None) for code in cycles]
    master = [(code, None, successor) for code, successor in (chains | cycles).items()]
    check(articles.resolve_article_successors, expected, master=master)


def test_usage_rolls_up_to_successors_except_in_cycles(check):
    master = [("A", None, "B"), ("B", None, "C"), ("X", None, "Y"), ("Y", None, "X")]
    expected = [
        (2024, 1, 1, "C", 5, 2),
        (2024, 1, 2, "X", 5, 1),
        (2024, 1, 3, "Y", 1, 1),
    ]
    check(
        articles.successor_leaderboard,
        expected,
        month(1, X=5, Y=1, A=1, B=3) + month(1, A=1),
        master=master,
    )


def test_yearly_leader_can_be_outside_every_monthly_top_n(check):
    counts = month(1, A=3, B=3, C=3, D=3, E=3, Z=2) + month(
        2, F=3, G=3, H=3, I=3, J=3, Z=2
    )
    expected = [
        (2024, "G", 1, "Z", 4, 0),
        *((2024, "G", rank, code, 3, 1) for rank, code in enumerate("ABCD", 2)),
    ]
    check(standings.yearly_leaderboard, expected, counts)


def test_rolling_window_drops_usage_after_twelve_months(check):
    counts = month(1, 2023, A=10) + month(12, 2023, B=3) + month(1, A=1, B=1)
    expected = [
        (2023, 1, 1, "A", 10, 1),
        (2023, 12, 1, "A", 10, 1),
        (2023, 12, 2, "B", 3, 1),
    ]
    check(
        standings.rolling_year_leaderboard,
        [*expected, (2024, 1, 1, "B", 4, 2), (2024, 1, 2, "A", 1, 1)],
        counts,
    )


def test_history_sums_both_sources_by_current_group(check):
    counts = month(1, group="old", A=2, B=3, unlisted=9) + month(13, A=9)
    records = [(key, 1, "A", datetime(2024, 1, 31)) for key in (1, 1, 2)] + [
        (3, 1, "A", datetime(1970, 1, 1))
    ]
    expected = [(2024, "new", 1, 1, "A", 4), (2024, "new", 1, 2, "B", 3)]
    check(
        standings.history_leaderboard,
        expected,
        counts,
        records,
        [("A", "new", None), ("B", "new", None)],
    )


def test_site_rank_can_differ_from_global_rank(check):
    events = [
        (1, 1, "B"),
        (2, 1, "B"),
        (3, 1, "A"),
        (4, 2, "A"),
        (4, 2, "A"),
        (5, 2, None),
    ]
    expected = [
        (1, 2024, 5, 1, "B", 2, 2, 2),
        (1, 2024, 5, 2, "A", 1, 2, 1),
        (2, 2024, 5, 1, "A", 1, 2, 1),
    ]
    check(
        standings.site_leaderboard,
        expected,
        records=[(*event, datetime(2024, 5, 1)) for event in events],
    )


def test_rank_movement_spans_year_boundary_but_not_gaps(check):
    counts = (
        month(12, 2023, A=9, B=8, C=7, D=6) + month(1, B=9, A=8, C=7) + month(3, A=1)
    )
    expected = [
        (2023, "G", 12, code, rank, None, "entered")
        for rank, code in enumerate("ABCD", 1)
    ]
    january_rows = [
        ("B", 1, 2, "up"),
        ("A", 2, 1, "down"),
        ("C", 3, 3, "same"),
        ("D", None, 4, "left"),
    ]
    expected += [
        *((2024, "G", 1, *row) for row in january_rows),
        (2024, "G", 3, "A", 1, None, "entered"),
    ]
    check(standings.rank_movement, expected, counts)


def test_streak_spans_year_boundary_and_ends_at_empty_month(check):
    counts = month(12, 2023, B=9, A=1) + month(1, A=2) + month(1, A=4) + month(3, A=8)
    expected = [
        ("G", "B", 2023, 12, 1, 1, 9),
        ("G", "A", 2023, 12, 2, 1, 7),
        ("G", "A", 2024, 3, 1, 1, 8),
    ]
    check(standings.leaderboard_streaks, expected, counts)


def test_year_over_year_compares_only_consecutive_years(check):
    counts = (
        month(1, 2020, A=99)
        + month(1, 2022, A=4, gone=2, negative=-1)
        + month(13, 2023, A=6, new=3)
    )
    expected = [
        ("A", 6, 4, 2, 0.5),
        ("gone", 0, 2, -2, -1.0),
        ("negative", 0, -1, 1, None),
        ("new", 3, 0, 3, None),
    ]
    check(standings.year_over_year, [(2023, *row) for row in expected], counts)


def test_group_history_spans_gaps_and_starts_new_interval_when_group_reverts(check):
    assignments = [
        (2023, 11, "G"),
        (2024, 2, "G"),
        (2024, 2, ""),
        (2024, 3, ""),
        (2024, 4, None),
        (2024, 6, "G"),
    ]
    expected = [
        ("A", 1, "G", date(2023, 11, 1), date(2024, 3, 1), 2),
        ("A", 2, "", date(2024, 3, 1), date(2024, 6, 1), 1),
        ("A", 3, "G", date(2024, 6, 1), None, 1),
    ]
    check(
        articles.article_group_history,
        expected,
        [(*row, "A", None) for row in [*assignments, (2024, 13, "H")]],
    )
