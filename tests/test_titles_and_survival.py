"""Title words against a plain count, and a hand-worked survival table. All rows are made up."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from datetime import date, datetime as dt
from decimal import Decimal

import pytest

from hostlens import schemas
from hostlens.operators.survival import time_to_top_survival
from hostlens.operators.titles import show_title_words
from hostlens.plans import marketplace
from hostlens.sources.tables import read_input

TITLES = ["Vintage SHOES, shoes & bags", "ｖｉｎｔａｇｅ\tstraße", "STRASSE", "", "— ! —", "́ ´", "ña 3½ ²", "हिन्दी 中文"]


def words_of(title):
    """Runs of letters, marks and numbers with a letter or number in them."""
    found, word = set(), ""
    for c in unicodedata.normalize("NFKC", title).casefold() + " ":
        if unicodedata.category(c)[0] in "LMN":
            word += c
        elif word:
            if any(unicodedata.category(x)[0] in "LN" for x in word):
                found.add(word)
            word = ""
    return found


def expected(titles, sales):
    totals = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for show, title in titles.items():
        for word in words_of(title):
            orders, gmv = sales[show]
            totals[word] = [a + b for a, b in zip(totals[word], (1, int(orders > 0), orders, gmv), strict=True)]
    mean = float(sum(gmv for _, gmv in sales.values())) / len(sales)
    return {w: (*t, pytest.approx(float(t[3]) / t[0]), pytest.approx(float(t[3]) / t[0] / mean)) for w, t in totals.items()}


def test_title_words_of_odd_titles(spark):
    shows = spark.createDataFrame([(k, 1, title, None, None) for k, title in enumerate(TITLES)], schemas.SHOWS)
    sales = {k: (k % 3, Decimal(k % 3 * 10)) for k in range(len(TITLES))}
    performance = spark.createDataFrame([(k, *s) for k, s in sales.items()], "show_id long, orders long, gmv decimal(38,2)")
    got = {r[0]: tuple(r[1:]) for r in show_title_words(shows, performance).collect()}
    assert got == expected(dict(enumerate(TITLES)), sales)
    assert got["strasse"][0] == 2 and got["vintage"][0] == 2


def test_title_words_of_whole_tables(spark, odd_dir):
    titles = {r.show_id: r.title for r in read_input(spark, odd_dir, "dw_shows").collect()}
    sales = {r.show_id: (r.orders, r.gmv) for r in marketplace.show_performance(spark, odd_dir).collect()}
    got = {r[0]: tuple(r[1:]) for r in marketplace.show_title_words(spark, odd_dir).collect()}
    assert got == expected(titles, sales)


def test_survival_counts_hosts_while_they_are_at_risk(spark):
    # Hosts 1 to 4 activate on 1 January. 1 reaches the top after 10 days and 2 after 30; 3 and 4 haven't by day 40.
    # Host 5 activates 20 days before the end and hasn't either; host 6 reached it before hosting; 7 has no date.
    start, late = dt(2024, 1, 1, 9), dt(2024, 1, 21)
    users_cs = [(1, start), (1, start), (2, start), (3, start), (4, start), (5, late), (6, late), (7, start), (8, None)]
    tops = [(1, date(2024, 1, 11)), (2, date(2024, 1, 31)), (3, date(2024, 3, 1)), (6, date(2023, 12, 1)), (7, None)]
    got = time_to_top_survival(
        spark.createDataFrame([(*r, None) for r in users_cs], schemas.USERS_CS),
        spark.createDataFrame([(4, start, dt(2023, 1, 1)), (1, start, start)], schemas.USERS),
        spark.createDataFrame([(u, "show_host", "Segment 5: >=$200k", day) for u, day in tops], schemas.USER_SEGMENTS),
        date(2024, 2, 10),
    )
    # At risk on day 0: all but host 4, who sold before; on day 10: 1, 2, 3 and 5; on day 30: 2 and 3.
    shares = [(0, 5, 1, 1 / 5), (10, 4, 1, 1 - 4 / 5 * 3 / 4), (30, 2, 1, 1 - 4 / 5 * 3 / 4 * 1 / 2)]
    assert sorted(tuple(r) for r in got.collect()) == [("No", *s[:3], pytest.approx(s[3])) for s in shares]
