"""Shared risk, duplicate persons and arrears against brute force and hand-made cases."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, permutations

import numpy as np
import pytest

from loanbook.operators import enrich, relations, scope
from loanbook.operators.graph import connected_groups
from loanbook.plans import arrears, contagion, persons, receipts
from loanbook.sources.portfolio import TABLE_SCHEMAS, load_book
from loanbook.streaming import missed_payments
from tests.books import make_book

REPORT = dt.date(2026, 3, 31)
DRAW = random.Random(3)


def _losses_by_matrix(book) -> dict[str, tuple[float, float]]:
    """Own and total loss of everyone, from one system of linear equations."""
    active = {tuple(row) for row in scope.active_operations(book).select("company_id", "operation_id").collect()}
    balance, own_loss = defaultdict(float), defaultdict(float)
    for row in enrich.position_usd(book, REPORT).collect():
        amount = max(float(row["direct_usd"] or 0), 0.0)
        balance[row["company_id"], row["operation_id"]] += amount
        own_loss[row["company_id"], row["operation_id"]] += amount * ((row["days_overdue"] or 0) > 90)
    holder = {
        (row["company_id"], row["operation_id"]): row["holder_id"]
        for row in relations.primary_holder(book).collect()
        if row["holder_id"] and (row["company_id"], row["operation_id"]) in active
    }
    guarantors = defaultdict(set)
    for row in relations.guaranteed_operations(book).collect():
        key = row["company_id"], row["operation_id"]
        if key in holder and row["person_id"] != holder[key]:
            guarantors[key].add(row["person_id"])
    people = sorted({*holder.values(), *(person for some in guarantors.values() for person in some)})
    place = {person: i for i, person in enumerate(people)}
    own, given = np.zeros(len(people)), np.zeros((len(people), len(people)))
    for key, person in holder.items():
        own[place[person]] += own_loss[key]
        for other in guarantors[key]:
            given[place[other], place[person]] += balance[key] / len(guarantors[key])
    whole = given.sum(axis=0)
    passed = np.divide(given, whole, out=np.zeros_like(given), where=whole > 0) / 2
    total = np.linalg.solve(np.eye(len(people)) - passed, own)
    return {person: (own[i], total[i]) for i, person in enumerate(people)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contagion_equals_linear_equations(spark, folder):
    book = load_book(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    want = _losses_by_matrix(book)
    found = {row["person_id"]: row for row in contagion.guarantee_contagion(book, REPORT).collect()}
    assert set(found) == set(want)
    assert sum(row["received_loss"] > 0 for row in found.values()) > 5
    for person, (own, total) in want.items():
        row = found[person]
        assert (row["own_loss"], row["total_loss"]) == pytest.approx((own, total), rel=1e-9, abs=1e-6)
        assert row["total_loss"] == pytest.approx(row["own_loss"] + row["received_loss"])


def _operation(number: int) -> tuple:
    return (number, "1", "D", 1, 1, 1, "2", Decimal(100), dt.date(2025, 1, 1), "N", None, "N", None, None, 1)


def _loan(number: int) -> tuple:
    day = dt.date(2025, 1, 1)
    return (number, "1", number, "D", "N", 1, "2", Decimal(100), day, day, None, None, "E1", Decimal(100), None)


def _image(number: int, day: dt.date, overdue: int, balance: int = 100) -> tuple:
    return ("1", number, number, day, "D", "A", overdue, Decimal(balance), Decimal(0), Decimal(0), *[None] * 5)


def test_losses_go_round_a_cycle_of_guarantors(spark):
    # Made up: A and B guarantee each other, and only A's loan is overdue.
    book = make_book(
        spark,
        operations=[_operation(1), _operation(2)],
        loans=[_loan(1), _loan(2)],
        parties=[("1", 1, "A", "D", "S", None), ("1", 1, "B", "G", None, "N"),
                 ("1", 2, "B", "D", "S", None), ("1", 2, "A", "G", None, "N"), ("1", 2, "A", "G", None, "N")],
        loan_snapshots=[_image(1, REPORT, 91), _image(2, REPORT, 0)],
    )
    found = {row["person_id"]: row["total_loss"] for row in contagion.guarantee_contagion(book, REPORT).collect()}
    assert found == pytest.approx({"A": 400 / 3, "B": 200 / 3})


def test_long_chains_and_single_nodes_are_grouped(spark):
    order = DRAW.sample(range(50), 50)
    links = [*zip(order, order[1:]), (500, 500), (601, 600), (600, 601)]
    found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{node: 0 for node in order}, 500: 500, 600: 600, 601: 600}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _distance(a: str | None, b: str | None) -> int | None:
    first, second = persons.name_words(a), persons.name_words(b)
    if not first or len(first) != len(second):
        return None
    least = min(sum(map(_edits, first, other)) for other in permutations(second))
    return least if least < 2 else None


def test_duplicate_persons_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(persons, "BLOCK", 3)  # the common name below then has several blocks
    # Made-up names with what must not matter, and with one or two characters changed.
    names = ["José Ñandú Pérez", "PEREZ, jose nandu", "Jose Nandu Peres", "Jose Nandu Pere", "Jose Nando Peres", "Josee Nandu Perez"]
    names += ["Ana Ana", "Ana Anna", "Ana", "An", "Ana-Ana", "A", "B", "AB", "7 A", "A 8", "", None, " .,- ", "Nũez", "Nunez"]
    names += ["Luz Mar"] * 10 + ["Luz Mas"] * 8 + ["Luz Ma"] * 2
    names += ["".join(DRAW.choices("ab ", k=DRAW.randint(1, 6))) for _ in range(60)]
    rows = [(f"{i:03}", name, []) for i, name in enumerate(names)]
    found = [tuple(row) for row in persons.duplicate_persons(make_book(spark, persons=rows)).collect()]
    want = [
        (a, b, x, y, distance)
        for (a, x, _), (b, y, _) in combinations(rows, 2)
        if (distance := _distance(x, y)) is not None
    ]
    assert len(want) > 300
    assert sorted(found, key=lambda row: row[:2]) == sorted(want, key=lambda row: row[:2])


def test_spells_skip_missing_months_and_stay_open(spark):
    month_ends = [dt.date(2025, 10, 31), dt.date(2025, 11, 30), dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    images = [_image(1, day, overdue, 10 * overdue) for day, overdue in zip(month_ends, (5, 35, 35, 0, 2))]
    found = arrears.delinquency_spells(make_book(spark, loan_snapshots=[*images, images[1]])).orderBy("first_date").collect()
    assert [tuple(row)[2:] for row in found] == [
        (month_ends[0], month_ends[2], 3, 35, month_ends[1], Decimal(350), month_ends[3]),
        (month_ends[4], month_ends[4], 1, 2, month_ends[4], Decimal(20), None),
    ]


def test_survival_counts_loans_while_they_are_seen(spark):
    month_ends = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]
    seen = {1: (0, 0, 0), 2: (0, 91, 0), 3: (0, None, 120), 4: (91, 91, 91), 5: (0, 90, None)}
    images = [_image(loan, day, late) for loan, days in seen.items() for day, late in zip(month_ends, days) if late is not None]
    book = make_book(spark, loans=[_loan(number) for number in seen], loan_snapshots=images)
    found = arrears.default_survival(book).orderBy("age_months").collect()
    assert [(r["age_months"], r["at_risk"], r["defaults"]) for r in found] == [(0, 4, 0), (1, 3, 1), (2, 2, 1)]
    assert [r["survival"] for r in found] == pytest.approx([1, 2 / 3, 1 / 3])


def test_receipts_take_the_rate_of_their_own_day(spark):
    def receipt(number: int, day: int, loan: int = 1) -> tuple:
        at = dt.datetime(2026, 1, day, 23, 59)
        return (number, "1", loan, False, at, at, Decimal("10.01"), Decimal("-0.01"), None, "web")

    local = (*_loan(1)[:6], "1", *_loan(1)[7:])
    rates = [("1", "1", "2", dt.date(2026, 1, day), Decimal(rate)) for day, rate in ((5, "0.5"), (7, "0.25"))]
    rows = [receipt(1, 4), receipt(2, 5), receipt(3, 6), receipt(4, 7), receipt(4, 7), receipt(5, 9), receipt(6, 9, 99)]
    found = receipts.receipts_usd(make_book(spark, loans=[local], fx_rates=rates, receipts=rows)).orderBy("receipt_id").collect()
    assert [(r["rate"] and float(r["rate"]), r["error"]) for r in found] == [
        (None, "NO_RATE"), (0.5, None), (0.5, None), (0.25, None), (0.25, None), (None, "NO_LOAN"),
    ]
    assert (found[1]["principal_usd"], found[1]["interest_usd"], found[1]["penalty_usd"]) == (Decimal("5.01"), Decimal("-0.01"), None)


def test_missed_payments_go_on_after_a_restart(spark, scratch_dir):
    def deliver(name: str, *numbers: int) -> None:
        rows = [("1", 1, number, "A", dt.date(2026, 3, number), None) for number in numbers]
        spark.createDataFrame(rows, TABLE_SCHEMAS["installments"]).coalesce(1).write.parquet(f"{scratch_dir}/installments-{name}.parquet")

    table = f"missed_payments_{os.path.basename(scratch_dir).replace('-', '_').lower()}"

    def alerts() -> list[int]:
        stream = missed_payments.read_installment_stream(spark, scratch_dir)
        missed_payments.run_alerts(stream, table, f"{scratch_dir}/checkpoint", REPORT)
        return sorted(row["installment_no"] for row in missed_payments.read_alerts(spark, table).collect())

    deliver("first", 1, 2)
    assert alerts() == [1, 2]
    assert alerts() == [1, 2]
    deliver("second", 2, 3)  # the second installment comes twice
    assert alerts() == [1, 2, 3]
