"""Hand-computed cases for the business rules, on small books built in each test.

All persons, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

import pytest

from loanbook.operators import enrich, relations, schedule, scope
from loanbook.plans import collections, cohorts, history, provisions
from loanbook.sources.portfolio import SchemaMismatch, read_table
from tests.books import PARAMETERS, make_book

D = dt.date
TS = dt.datetime
REPORT = D(2026, 3, 31)
OPENING = D(2026, 2, 28)


def inst(loan, no, status, due, paid=None, company="1"):
    return (company, loan, no, status, due, paid)


def test_recent_payments_follow_number_range(spark):
    rows = [inst(1, n, "C", D(2025, 1, 1) + dt.timedelta(days=30 * n), TS(2025, 1, 1) + dt.timedelta(days=30 * n))
            for n in (0, 1, 2, 5, 7)]
    book = make_book(spark, installments=rows)
    kept = sorted(r["installment_no"] for r in schedule.recent_paid_installments(book).collect())
    assert kept == [5, 7]


def test_lateness_slots_fill_from_oldest(spark):
    due = [D(2025, m, 1) for m in range(1, 7)]
    rows = [inst(1, n, "C", due[n - 1], TS.combine(due[n - 1], dt.time()) + dt.timedelta(days=10 * n))
            for n in range(1, 7)]
    rows += [inst(2, 1, "C", D(2025, 1, 1), TS(2025, 1, 4)), inst(2, 2, "C", D(2025, 2, 1), TS(2025, 2, 10))]
    book = make_book(spark, installments=rows)
    under = {r["loan_id"]: [r[f"days_late_{i}"] for i in range(1, 7)]
             for r in schedule.lateness_slots_under_line(book).collect()}
    alone = {r["loan_id"]: [r[f"days_late_{i}"] for i in range(1, 7)]
             for r in schedule.lateness_slots_standalone(book).collect()}
    assert under[1] == [0, 0, 60, 50, 40, 30]
    assert alone[1] == [60, 50, 40, 30, 0, 0]
    assert under[2] == [0, 0, 0, 0, 9, 3]
    assert alone[2] == [0, 0, 9, 3, 0, 0]


def test_days_late_round_half_away_and_negative(spark):
    rows = [inst(1, 1, "C", D(2025, 1, 10), TS(2025, 1, 8)), inst(2, 1, "C", D(2025, 1, 10), TS(2025, 1, 11, 18))]
    book = make_book(spark, installments=rows)
    late = {r["loan_id"]: r["days_late"] for r in schedule.recent_paid_installments(book).collect()}
    assert late == {1: -2, 2: 2}


def op(oid, company="1", status="D", otype=1, product=1, credit=1, currency="2", amount="100.00",
       start=D(2025, 1, 1), under="N", parent=None, amend="N", amended=None, approved=None, unit=1):
    return (oid, company, status, otype, product, credit, currency, Dec(amount), start, under, parent, amend,
            amended, approved, unit)


def test_undated_amendment_wins_then_highest_id(spark):
    base = [op(1, otype=9, status="P"), op(11, otype=9, status="M", amend="S", amended=1, approved=D(2025, 5, 1)),
            op(12, otype=9, status="M", amend="S", amended=1, approved=D(2025, 5, 1))]
    book = make_book(spark, operations=base)
    assert relations.latest_amendment(book).first()["amendment_id"] == 12
    book = make_book(spark, operations=base + [op(10, otype=9, status="M", amend="S", amended=1)])
    assert relations.latest_amendment(book).first()["amendment_id"] == 10


def loan(lid, oid, company="1", status="D", line="N", credit=1, currency="2", amount="100.00",
         current="50.00", available=None, analyst=None, executive="E1"):
    return (lid, company, oid, status, line, credit, currency, Dec(amount), D(2025, 1, 1), D(2030, 1, 1),
            None, analyst, executive, Dec(current), Dec(available) if available else None)


def test_cancelled_operation_shows_last_paid_due_date(spark):
    book = make_book(
        spark,
        operations=[op(1, status="C")],
        loans=[loan(100, 1, status="C")],
        installments=[inst(100, 1, "C", D(2026, 1, 1), TS(2026, 1, 1)), inst(100, 2, "C", D(2026, 2, 1), TS(2026, 2, 1))],
    )
    assert schedule.next_due_date(book).first()["next_due_date"] == D(2026, 2, 1)


def run(company, rid, at, posted="S"):
    return (company, rid, at, posted)


def test_current_run_is_highest_id_by_day(spark):
    runs = [run("1", 7, TS(2026, 3, 31, 18)), run("1", 8, TS(2026, 2, 28)), run("1", 9, TS(2026, 4, 1))]
    book = make_book(spark, provision_runs=runs)
    assert provisions.current_provision_run(book, REPORT).first()["run_id"] == 8
    book = make_book(spark, provision_runs=[runs[0], runs[2]])
    assert provisions.current_provision_run(book, REPORT).first()["run_id"] == 7


def codes_for(company="1"):
    return PARAMETERS + [
        ("operation_type", None, None, "1", "Loans", None),
        ("instrument", company, None, "1", "Instrument one", None),
        ("product", company, 1, "1", "Product one", None),
        ("status", None, None, "D", "Disbursed", "DES"),
        ("currency", None, None, "1", "Local", "LC"),
        ("currency", None, None, "2", "Dollar", "USD"),
        ("company", None, None, company, "Company", None),
    ]


def test_null_base_provision_drops_deferred_and_rounding_per_operation(spark):
    book = make_book(
        spark,
        operations=[op(1, currency="1"), op(2, currency="1"), op(3)],
        parties=[("1", 1, "P1", "D", "S", None), ("1", 2, "P1", "D", "S", None), ("1", 3, "P1", "D", "S", None)],
        provision_runs=[run("1", 1, TS(2026, 3, 1))],
        ratings=[("1", 1, 1, Dec("0.03"), None, None), ("1", 2, 1, Dec("0.03"), None, None),
                 ("1", 3, 1, None, Dec("50.00"), None)],
        fx_rates=[("1", "1", "2", D(2026, 1, 1), Dec("0.500000"))],
        codes=codes_for(),
    )
    detail = {r["operation_id"]: r["direct_usd"] for r in provisions.provision_detail(book, REPORT).collect()}
    assert detail == {1: Dec("0.02"), 2: Dec("0.02"), 3: Dec("0.00")}
    total = provisions.provision_totals(provisions.provision_detail(book, REPORT)).first()
    assert total["total_provision"] == Dec("0.04")


def test_repeated_party_row_doubles_provision_not_history(spark):
    parties = [("1", 1, "P1", "D", "S", None)] * 2
    book = make_book(
        spark, operations=[op(1)], loans=[loan(100, 1)], parties=parties,
        provision_runs=[run("1", 1, TS(2026, 3, 1))], ratings=[("1", 1, 1, Dec("100.00"), None, None)],
        codes=codes_for(),
    )
    total = provisions.provision_totals(provisions.provision_detail(book, REPORT)).first()
    assert total["total_provision"] == Dec("200.00")
    rows = history.credit_history(book, REPORT).filter("record_type = 'FL'").count()
    assert rows == 1


def receipt(rid, at, principal, deferred=False, loan_id=100):
    return (rid, "1", loan_id, deferred, at, at, Dec(principal), Dec("0.00"), None, "X")


def test_receipt_period_ends_at_midnight_of_last_day(spark):
    book = make_book(spark, receipts=[receipt(1, TS(2026, 3, 31), "10.00"), receipt(2, TS(2026, 3, 31, 12), "20.00")])
    assert collections.receipt_totals(book, OPENING, REPORT).first()["principal"] == Dec("10.00")
    whole = collections.receipt_totals(book, OPENING, REPORT, whole_last_day=True).first()
    assert whole["principal"] == Dec("30.00")
    assert whole["penalties"] is None


def _money(x):
    return Dec(x) if x is not None else None


def snap(day, status="D", paid="0.00", deferred=None, deferred_paid=None, post=None, accrued=None, interest=None):
    m = _money
    return ("1", 100, 1, day, status, "A-1", 0, Dec("0.00"), Dec("0.00"), Dec(paid), m(deferred), m(deferred_paid),
            m(post), m(accrued), m(interest))


def test_movement_signs_and_null_interest(spark):
    book = make_book(spark, loan_snapshots=[
        snap(OPENING, paid="100.00", deferred="20.00", deferred_paid="5.00", post="1.00", accrued=None, interest="4.00"),
        snap(REPORT, paid="180.00", deferred="30.00", deferred_paid="12.00", post="3.00", accrued="1.00", interest="6.00"),
    ])
    m = collections.period_movements(book, OPENING, REPORT).first()
    assert m["principal_movement"] == Dec("70.00")
    assert m["deferred_paid_movement"] == Dec("-7.00")
    assert m["post_interest_movement"] == Dec("-7.00")


def test_company_lists_sort_as_text_and_group_as_number(spark):
    codes = PARAMETERS + [("company", None, None, c, f"Co {c}", None) for c in ("1", "5", "10")] + [
        ("operation_type", None, None, "1", "Loans", None), ("operation_type", None, None, "2", "Trade", None)]
    ops = [op(1, company="1"), op(1, company="5", otype=2), op(1, company="10")]
    parties = [(c, 1, "P1", "D", "S", None) for c in ("1", "5", "10")]
    book = make_book(spark, operations=ops, parties=parties, codes=codes)
    row = cohorts.multi_company_cohort(book).first()
    assert row["companies"] == "1 - Co 1, 10 - Co 10, 5 - Co 5"
    assert row["operation_types"] == "1 - Loans, 2 - Trade"
    assert [r["company_id"] for r in scope.group_companies(book).orderBy("position").collect()] == ["1", "5", "10"]


def test_default_address_with_no_text_is_not_registered(spark):
    persons = [("P1", "Name", [("S", "T", None), ("N", "C", "Home\t")]), ("P2", "Name", []),
               ("P3", "Name", [("N", "C", " Street 1\n")])]
    book = make_book(spark, persons=persons)
    got = {r["person_id"]: r["address"] for r in enrich.preferred_address(book).collect()}
    assert got == {"P1": "NO REGISTRADA", "P2": None, "P3": "Street 1"}


def test_group_list_needs_pipes_on_both_sides(spark):
    codes = [c for c in PARAMETERS if c[3] != "ANTECEDENTES_CRED"] + [
        ("parameter", None, None, "ANTECEDENTES_CRED", "|10|5", None)] + [
        ("company", None, None, c, c, None) for c in ("10", "1", "5")]
    book = make_book(spark, codes=codes)
    got = {r["company_id"]: r["in_group"] for r in scope.company_in_group(book).collect()}
    assert got == {"10": True, "1": False, "5": False}


def test_first_failed_lookup_and_holder_errors(spark):
    ops = [op(1, product=99, currency="7"), op(2, status="P"), op(3, status="P")]
    parties = [("1", 2, "G1", "G", None, "N"), ("1", 3, "G1", "G", None, "N"),
               ("1", 3, "P1", "D", "S", None), ("1", 3, "P2", "D", "S", None)]
    book = make_book(spark, operations=ops, parties=parties, codes=codes_for())
    errors = {r["operation_id"]: r["error"] for r in enrich.decode_dimensions(book).collect()}
    assert errors[1] == "UNKNOWN_PRODUCT"
    debtors = {r["operation_id"]: (r["debtor_name"], r["error"]) for r in relations.guaranteed_debtors(book).collect()}
    assert debtors == {2: (None, None), 3: (None, "MULTIPLE_HOLDERS")}


def test_missing_rate_is_an_error_and_negative_balances_stay(spark):
    book = make_book(
        spark,
        loans=[loan(100, 1, status="P", line="S", currency="2", current="-25.00", available="5.00"),
               loan(101, 2, status="P", line="S", currency="1", current="10.00", available="5.00")],
        codes=codes_for(),
    )
    got = {r["loan_id"]: (r["current_usd"], r["error"]) for r in enrich.line_balances_usd(book, REPORT).collect()}
    assert got == {100: (Dec("-25.00"), None), 101: (None, "NO_RATE")}


def test_drawing_shows_for_line_customer_only(spark):
    ops = [op(1, status="P", otype=9), op(2, under="S", parent=1)]
    parties = [("1", 1, "A", "D", "S", None), ("1", 2, "B", "D", "S", None)]
    book = make_book(spark, operations=ops, loans=[loan(100, 1, status="P", line="S")], parties=parties)
    got = [(r["customer_id"], r["drawing_operation_id"]) for r in relations.customer_line_drawings(book).collect()]
    assert got == [("A", 2)]


def test_missing_parameter_fails(spark):
    book = make_book(spark, codes=[c for c in PARAMETERS if c[3] != "COD_OPER_TARJETA"])
    with pytest.raises(Exception, match="COD_OPER_TARJETA"):
        scope.resolve_parameters(book).collect()


def test_schema_mismatch_fails(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "loan_id string, company_id string").write.parquet(f"{scratch_dir}/loans.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "loans")


def test_clean_view_turns_flags_to_booleans_and_blanks_to_null(spark):
    parties = [("1", 1, "P1", "D", "S", None), ("1", 1, "P2", "D", "N", None), ("1", 1, "P3", "G", None, " S"),
               ("1", 1, "P4", "G", None, "")]
    book = make_book(spark, parties=parties)
    got = {r["person_id"]: (r["holder_flag"], r["is_holder"], r["unsecured_flag"], r["is_unsecured"])
           for r in book.clean("parties").collect()}
    assert got == {"P1": ("S", True, None, None), "P2": ("N", False, None, None),
                   "P3": (None, None, " S", None), "P4": (None, None, None, None)}
    assert book.parties.filter("unsecured_flag = ''").count() == 1


def test_only_loan_type_operations_show_payments_in_history(spark):
    # Made-up book: two standalone operations with identical paid schedules, of types 1 and 2.
    paid = [inst(loan_id, n, "C", D(2025, n, 1), TS(2025, n, 3)) for loan_id in (100, 200) for n in (1, 2)]
    book = make_book(
        spark,
        operations=[op(1, otype=1), op(2, otype=2)],
        loans=[loan(100, 1), loan(200, 2)],
        parties=[("1", 1, "P1", "D", "S", None), ("1", 2, "P1", "D", "S", None)],
        installments=paid + [inst(100, 3, "A", D(2025, 3, 1)), inst(200, 3, "A", D(2025, 3, 1))],
        codes=codes_for() + [("operation_type", None, None, "2", "Trade", None),
                             ("product", "1", 2, "1", "Product two", None)],
    )
    rows = {r["operation_id"]: r for r in history.section(book, REPORT, "FL").collect()}
    typed, other = rows[1], rows[2]
    assert [typed[f"days_late_{s}"] for s in range(1, 7)] == [0, 0, 2, 2, 0, 0]
    assert typed["paid_at_4"] == TS(2025, 1, 3) and typed["next_due_date"] == D(2025, 3, 1)
    assert [other[f"days_late_{s}"] for s in range(1, 7)] == [0] * 6
    assert [other[f"paid_at_{s}"] for s in range(1, 5)] == [None] * 4 and other["next_due_date"] is None


def test_schedule_summary_matches_ranked_payments_across_blocks(spark):
    # Made-up schedules: gaps, a highest paid number at a block edge (8 spans blocks 1 and 2),
    # a single paid installment, a negative number, and loans with no paid or only open rows.
    def paid(loan_id, n, late):
        due = D(2025, 1, 1) + dt.timedelta(days=30 * n)
        return inst(loan_id, n, "C", due, TS.combine(due, dt.time()) + dt.timedelta(hours=late))

    rows = [paid(1, n, 10 * n) for n in (0, 1, 2, 5, 7)]
    rows += [paid(2, n, 24 * n) for n in range(1, 9)] + [inst(2, 9, "A", D(2026, 1, 1))]
    rows += [paid(3, 4, 36), inst(3, -1, "A", D(2024, 1, 1))]
    rows += [inst(4, 1, "A", D(2025, 2, 1)), inst(4, 2, "A", D(2025, 3, 1))]
    rows += [paid(5, 0, 5)]
    book = make_book(spark, installments=rows)
    got = {r["loan_id"]: r.asDict() for r in schedule.loan_schedule_summary(book).collect()}
    recent = {}
    for r in schedule.recent_paid_installments(book).collect():
        recent.setdefault(r["loan_id"], {})[r["rank"]] = (r["days_late"], r["paid_at"])
    bounds = {r["loan_id"]: r for r in schedule.due_date_bounds(book).collect()}
    assert set(got) == set(bounds) == {1, 2, 3, 4}
    for loan_id, g in got.items():
        ranks = recent.get(loan_id, {})
        assert [g[f"_late_{r}"] for r in range(1, 5)] == [ranks.get(r, (None, None))[0] for r in range(1, 5)]
        assert [g[f"_paid_{r}"] for r in range(1, 5)] == [ranks.get(r, (None, None))[1] for r in range(1, 5)]
        assert (g["_first_open_due"], g["_last_paid_due"]) == (
            bounds[loan_id]["_first_open_due"], bounds[loan_id]["_last_paid_due"])
    assert [got[2][f"_late_{r}"] for r in range(1, 5)] == [5, 6, 7, 8]
    assert [got[1][f"_late_{r}"] for r in range(1, 5)] == [2, 3, None, None]


def test_schedule_summary_has_no_window(spark):
    # Made-up schedule; only the physical plan is inspected.
    book = make_book(spark, installments=[inst(1, 1, "C", D(2025, 1, 1), TS(2025, 1, 2))])
    plan = schedule.loan_schedule_summary(book)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("installments.parquet") == 1
