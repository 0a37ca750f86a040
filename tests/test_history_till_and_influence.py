"""Account influence, till lines, copy history, retention and falls on small rows built here."""

import datetime as dt
import os

import numpy as np
import pytest

from batchlens.operators.customers import buyer_retention
from batchlens.operators.influence import mention_links, page_rank
from batchlens.operators.readings import deepest_fall
from batchlens.operators.till import classify_lines, daily_close, products_bought_together
from batchlens.sources.history import record_copy, take_copy

POST = "user_screen_name string, text string"


def exact_scores(accounts, links):
    """PageRank by solving the linear system."""
    place = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    move = np.zeros((n, n))
    for a in accounts:
        targets = [t for s, t in links if s == a]
        move[[place[t] for t in targets] or range(n), place[a]] = 1 / (len(targets) or n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def check_scores(posts):
    accounts, links = mention_links(posts)
    found = {r.account: r.score for r in page_rank(accounts, links).collect()}
    expected = exact_scores([r.account for r in accounts.collect()], [tuple(r) for r in links.collect()])
    assert set(found) == set(expected) and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[a] / x - 1) < 1e-3 for a, x in expected.items())
    return found


def test_influence_equals_the_exact_solution(spark, data_root):
    # Made-up posts: a ring, mail addresses, mentions of oneself, repeated posts and a post without author.
    rows = [("Ann", "hi @Bob, @bob and @ann"), ("Ann", "hi @Bob, @bob and @ann"), ("bob", "@cy!"), ("cy", "@ann @dee_1 me@mail.org"),
            (None, "@nobody"), ("eve", "no one"), ("fay", "@@bob.")]
    found = check_scores(spark.createDataFrame(rows, POST))
    assert set(found) == {"ann", "bob", "cy", "dee_1", "eve", "fay"}
    check_scores(spark.read.parquet(os.path.join(data_root, "sf0.01", "tweets.parquet")))


def test_influence_of_an_empty_feed(spark):
    assert page_rank(*mention_links(spark.createDataFrame([], POST))).count() == 0


def till(spark, *lines):
    return classify_lines(spark.createDataFrame([("day", k, x) for k, x in enumerate(lines)], "path string, line_no long, line string"))


@pytest.mark.parametrize("line,status", [
    ("2000-11-01 01:18:07; 0100 ;F ;E ;2676;0053 ;3;10.5;-11\r", "valid"), (" \t\r", "blank"), ("", "blank"),
    ("2000-11-31 01:18:07;1;F;E;2;5;3;1;1", "rejected"), ("2000-11-01 01:18:07;1;F;E;2;5;3;1;1;", "rejected"),
    ("2000-11-01 01:18:07; ;F;E;2;5;3;1;1", "rejected"), ("2000-11-01 01:18:07;1;F;E;2;5;3;1;1e3", "rejected"),
    ("2000-11-01 01:18:07;1;F;E;2;5;3;1.;1", "rejected"), ("2000-11-01;1;F;E;2;5;3;1;1", "rejected"), (";;;;;;;;", "rejected"),
])
def test_till_line_is_typed_or_set_aside(spark, line, status):
    row = till(spark, line).first()
    assert row.status == status and row.line == (line if status == "rejected" else None)
    if status == "valid":
        assert (row.cust_id, row.prod_id, row.total_cost, row.total_sales) == ("0100", "0053", 10.5, -11.0)


def test_a_till_day_without_valid_lines_is_reported(spark):
    row = daily_close(till(spark, "", "bad")).first()
    assert tuple(row) == ("day", 2, 1, 1, 0, 0.0, 0.0)


def test_rules_count_a_product_once_per_basket(spark):
    sale = lambda minute, product: f"2000-11-01 10:{minute:02}:00;7;A;A;1;{product};1;1;2"
    lines = till(spark, sale(1, "x"), sale(1, "x"), sale(1, "y"), sale(2, "x"), sale(3, "z"), "bad")
    rules = {(r.product, r.also_bought): (r.baskets, r.confidence, r.lift) for r in products_bought_together(lines).collect()}
    assert rules == {("x", "y"): (1, 0.5, 1.5), ("y", "x"): (1, 1.0, 1.5)}


def test_history_keeps_every_version_and_ignores_repeats(spark, scratch):
    day = lambda k: dt.date(2024, 1, k)
    copy = lambda *rows: spark.createDataFrame(rows, "id long, name string")
    take_copy(spark, copy((1, "a"), (2, None), (3, "c")), day(1), None, f"{scratch}/1")
    stored = take_copy(spark, copy((1, "a "), (2, None)), day(2), f"{scratch}/1", f"{scratch}/2")
    expected = {(1, "a", day(1), day(2)), (1, "a ", day(2), None), (2, None, day(1), None), (3, "c", day(1), day(2))}
    assert {tuple(r) for r in stored.collect()} == expected
    for again in (2, 3):
        assert {tuple(r) for r in record_copy(stored, copy((1, "a "), (2, None)), day(again)).collect()} == expected
    back = record_copy(stored, copy((1, "a "), (2, None), (3, "c")), day(4))
    assert {tuple(r) for r in back.collect()} == expected | {(3, "c", day(4), None)}


def test_retention_crosses_the_year_and_skips_unreal_dates(spark):
    rows = [(1, "12-31-2010"), (1, "01-01-2011"), (1, "01-01-2011"), (2, "12-01-2010"), (None, "12-01-2010"), (3, "02-30-2011")]
    found = buyer_retention(spark.createDataFrame(rows, "custno long, txndate string"))
    assert {tuple(r) for r in found.collect()} == {("2010-12", 0, 2, 100.0), ("2010-12", 1, 1, 50.0)}


def test_deepest_fall_takes_the_earliest_of_equal_days(spark):
    day = lambda k: dt.date(2005, 1, k)
    rows = [("a", day(5), 5.0), ("a", day(1), 10.0), ("a", day(2), 10.0), ("a", day(3), 5.0), ("a", day(3), 5.0), ("a", day(4), None),
            ("b", day(1), 1.0), ("b", day(2), 2.0), ("c", day(1), 0.0)]
    found = deepest_fall(spark.createDataFrame(rows, "stock_id string, stock_date date, close double"))
    assert {tuple(r) for r in found.collect()} == {("a", 50.0, day(1), day(3)), ("b", 0.0, day(1), day(1))}
