"""Similar articles, purchase sequences and demand forecasts, against plain Python on small and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_root
from tillroll.plans import demand, jobs, sequences, similar
from tillroll.sources.warehouse import Warehouse


def sequences_by_hand(purchases, least):
    """Every frequent sequence, by trying all types after each one and reading all customers' days."""
    days = defaultdict(lambda: defaultdict(set))
    for customer, kind, day in purchases:
        days[customer][kind].add(day)
    kinds, found = sorted({kind for own in days.values() for kind in own}), {}

    def extend(types, complete):
        for kind in kinds:
            after = {c: min((d for d in days[c].get(kind, ()) if d > day), default=None) for c, day in complete.items()}
            after = {c: day for c, day in after.items() if day is not None}
            if len(after) >= least:
                found[(*types, kind)] = len(after)
                extend((*types, kind), after)

    extend((), {c: dt.date.min for c in days})
    return {types: n for types, n in found.items() if len(types) > 1}


def test_sequences_equal_a_plain_search(spark):
    draw = random.Random(3)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(12))
    purchases = [(f"c{draw.randrange(30)}", draw.choice("aaabbcde"), day()) for _ in range(400)] + [("busy", kind, day()) for kind in "abcde" * 40]
    table = spark.createDataFrame(purchases, "customer_id string, type string, day date")
    got = sequences.frequent_sequences(table, 8).collect()
    expected = sequences_by_hand(purchases, 8)
    assert {tuple(r.types): r.customer_count for r in got} == expected and len(got) == len(expected)
    assert max(map(len, expected)) >= 4
    assert sequences.frequent_sequences(table.limit(0), 1).count() == 0
    same_day = spark.createDataFrame([("c", "a", dt.date(2023, 1, 1)), ("c", "b", dt.date(2023, 1, 1))], table.schema)
    assert sequences.frequent_sequences(same_day, 1).count() == 0


def test_sequences_store_no_row_per_customer_and_sequence(spark, monkeypatch):
    rows, kept = [], sequences.stored
    monkeypatch.setattr(sequences, "stored", lambda df, label: rows.append(kept(df, label)) or rows[-1])
    purchases = [(f"c{c}", kind, dt.date(2023, 1, day)) for c in range(20) for day, kind in enumerate("abcdef", 1)]
    found = sequences.frequent_sequences(spark.createDataFrame(purchases, "customer_id string, type string, day date"), 10)
    assert found.count() == 2**6 - 7
    assert max(df.count() for df in rows) == len(purchases)


def test_sequences_of_odd_tables(spark, tmp_dir):
    raw_dir = os.path.join(data_root(), "odd")
    fact, types = jobs.fact_transactions(spark, raw_dir, Warehouse(spark, tmp_dir)), jobs.dim_articles(spark, raw_dir)
    type_of = {r.article_id: r.product_type_name for r in types.collect() if r.product_type_name is not None}
    lines = fact.select("customer_id", "article_id", "transaction_date").collect()
    customers = len({r.customer_id for r in lines})
    expected = sequences_by_hand([(r[0], type_of[r[1]], r[2]) for r in lines if r[1] in type_of], max(10, -(-customers * 3 // 100)))
    got = jobs.purchase_sequences(spark, raw_dir).collect()
    assert {tuple(r.types): (r.customer_count, r.customer_share) for r in got} == {t: (n, n / customers) for t, n in expected.items()}
    assert len(got) == len(expected) > 0


@pytest.mark.parametrize(("percent", "long_set"), [(50, 200), (80, 200), (80, 7), (50, 1)])
def test_similar_articles_miss_no_pair(spark, monkeypatch, percent, long_set):
    monkeypatch.setattr(similar, "LONG_SET", long_set)
    draw, rows = random.Random(5), []
    for i in range(60):
        words = draw.sample([f"w{n}" for n in range(40)], draw.randint(1, 12))
        for copy in range(4):
            kept = [w for w in words if copy == 0 or draw.random() > 0.1] + ["Extra"] * (copy == 3)
            draw.shuffle(kept)
            rows.append((f"{i:02}{copy}", ", ".join(kept).upper(), draw.choice([None, "", "Über über 1.5"])))
    rows += [("x", None, None), ("y", "", " - "), ("z", None, "Über")]
    table = spark.createDataFrame(rows, "article_id string, prod_name string, detail_desc string")
    sets = {r[0]: set(f"{r[1] or ''} {r[2] or ''}".lower().replace(",", " ").replace("-", " ").replace(".", " ").split()) for r in rows}
    expected = {}
    for a, b in combinations(sorted(i for i, words in sets.items() if words), 2):
        common, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if 100 * common >= percent * either:
            expected[a, b] = common / either
    got = similar.similar_articles(table, percent).collect()
    assert {(r.article_a, r.article_b): r.similarity for r in got} == expected and len(got) == len(expected) > 100


def test_forecasts(spark, tmp_dir):
    wh, raw_dir = Warehouse(spark, tmp_dir), os.path.join(data_root(), "odd")
    rows = jobs.forecast_article_demand(spark, raw_dir, wh).collect()
    lines = jobs.fact_transactions(spark, raw_dir).select("article_id", "transaction_date").collect()
    end = jobs.date_bounds(spark, raw_dir).first().keep_end_date
    sold = defaultdict(int)
    for r in lines:
        sold[r.article_id, 4 - (end - r.transaction_date).days // 7] += 1
    assert {(r.article_id, r.week_no) for r in rows} == {(a, w) for a, _ in sold for w in range(1, 5)}
    assert len(rows) == len({(r.article_id, r.week_no) for r in rows})
    for r in rows:
        assert r.transaction_count == sold[r.article_id, r.week_no]
        assert 0 <= r.forecast_count < float("inf") and 0 <= r.tested_count < float("inf")
    report = wh.read("forecast_report").first()
    assert report.forecast_error <= 1.05 * report.average_error


def test_forecasts_follow_recent_sales(spark):
    """An article that has sold ten times a week for the last half of two years is expected to go on so."""
    end, rows = dt.date(2023, 12, 31), []
    for week in range(104):
        for article in range(20):
            rows += [(f"a{article}", end - dt.timedelta(7 * week + i % 7)) for i in range(10 if week < 5 * article else 2)]
    table = spark.createDataFrame(rows, "article_id string, transaction_date date")
    day = lambda d: spark.sql(f"SELECT DATE'{d}' AS d").scalar()
    got = demand.forecast_demand(table, day("2022-01-03"), day(end)).filter("article_id = 'a10'").collect()
    assert len(got) == 4 and all(abs(r.forecast_count - 10) < 1 for r in got)
    assert demand.forecast_demand(table.limit(0), day("2022-01-03"), day(end)).count() == 0
