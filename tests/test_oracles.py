"""Each query with reference SQL matches it on sf0.01 and on the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loanbook import jobs
from loanbook.operators import enrich, relations, schedule, scope
from loanbook.plans import arrears, cohorts, collections, contagion, cube, history, migration, provisions, quality, receipts
from loanbook.sources import portfolio
from loanbook.streaming import missed_payments
from tests.compare import assert_same_rows

R, O = dt.date(2026, 3, 31), dt.date(2026, 2, 28)

CASES = {
    "load_portfolio": (portfolio.load_portfolio, portfolio.LOAD_PORTFOLIO_SQL),
    "resolve_parameters": (scope.resolve_parameters, scope.RESOLVE_PARAMETERS_SQL),
    "company_in_group": (scope.company_in_group, scope.COMPANY_IN_GROUP_SQL),
    "report_scope": (scope.report_scope, scope.REPORT_SCOPE_SQL),
    "group_companies": (scope.group_companies, scope.GROUP_COMPANIES_SQL),
    "open_operations": (scope.open_operations, scope.OPEN_OPERATIONS_SQL),
    "active_operations": (scope.active_operations, scope.ACTIVE_OPERATIONS_SQL),
    "live_lines": (scope.live_lines, scope.LIVE_LINES_SQL),
    "customer_activity": (cohorts.customer_activity, cohorts.CUSTOMER_ACTIVITY_SQL),
    "customer_label_lists": (cohorts.customer_label_lists, cohorts.CUSTOMER_LABEL_LISTS_SQL),
    "multi_company_cohort": (cohorts.multi_company_cohort, cohorts.MULTI_COMPANY_COHORT_SQL),
    "repeat_product_cohort": (cohorts.repeat_product_cohort, cohorts.REPEAT_PRODUCT_COHORT_SQL),
    "top_customers": (lambda b: cohorts.top_customers(cohorts.multi_company_cohort(b)), cohorts.TOP_CUSTOMERS_SQL),
    "customer_operations": (relations.customer_operations, relations.CUSTOMER_OPERATIONS_SQL),
    "guaranteed_operations": (relations.guaranteed_operations, relations.GUARANTEED_OPERATIONS_SQL),
    "primary_holder": (relations.primary_holder, relations.PRIMARY_HOLDER_SQL),
    "guaranteed_debtors": (relations.guaranteed_debtors, relations.GUARANTEED_DEBTORS_SQL),
    "line_drawings": (relations.line_drawings, relations.LINE_DRAWINGS_SQL),
    "customer_line_drawings": (relations.customer_line_drawings, relations.CUSTOMER_LINE_DRAWINGS_SQL),
    "customer_standalone_operations": (relations.customer_standalone_operations,
                                       relations.CUSTOMER_STANDALONE_OPERATIONS_SQL),
    "latest_amendment": (relations.latest_amendment, relations.LATEST_AMENDMENT_SQL),
    "chronological_operations": (relations.chronological_operations, relations.CHRONOLOGICAL_OPERATIONS_SQL),
    "decode_dimensions": (enrich.decode_dimensions, enrich.DECODE_DIMENSIONS_SQL),
    "convert_to_usd": (lambda b: enrich.convert_to_usd(b, R), enrich.CONVERT_TO_USD_SQL),
    "line_balances_usd": (lambda b: enrich.line_balances_usd(b, R), enrich.LINE_BALANCES_USD_SQL),
    "operation_position": (lambda b: enrich.operation_position(b, R), enrich.OPERATION_POSITION_SQL),
    "position_usd": (lambda b: enrich.position_usd(b, R), enrich.POSITION_USD_SQL),
    "preferred_address": (enrich.preferred_address, enrich.PREFERRED_ADDRESS_SQL),
    "recent_paid_installments": (schedule.recent_paid_installments, schedule.RECENT_PAID_INSTALLMENTS_SQL),
    "lateness_slots_under_line": (schedule.lateness_slots_under_line, schedule.LATENESS_SLOTS_UNDER_LINE_SQL),
    "lateness_slots_standalone": (schedule.lateness_slots_standalone, schedule.LATENESS_SLOTS_STANDALONE_SQL),
    "next_due_date": (schedule.next_due_date, schedule.NEXT_DUE_DATE_SQL),
    "drawing_lateness": (schedule.drawing_lateness, schedule.DRAWING_LATENESS_SQL),
    "history_lines": (lambda b: history.history_lines(b, R), history.HISTORY_LINES_SQL),
    "history_under_line": (lambda b: history.section(b, R, "BL"), history.HISTORY_UNDER_LINE_SQL),
    "history_standalone": (lambda b: history.section(b, R, "FL"), history.HISTORY_STANDALONE_SQL),
    "history_indirect": (lambda b: history.section(b, R, "IND"), history.HISTORY_INDIRECT_SQL),
    "group_credit_history": (lambda b: history.group_credit_history(b, R), history.GROUP_CREDIT_HISTORY_SQL),
    "validate_portfolio": (lambda b: quality.validate_portfolio(b, R), quality.VALIDATE_PORTFOLIO_SQL),
    "check_history_contract": (lambda b: quality.check_history_contract(history.group_credit_history(b, R)),
                               quality.CHECK_HISTORY_CONTRACT_SQL),
    "validation_summary": (lambda b: quality.validation_summary(quality.validate_portfolio(b, R)),
                           quality.VALIDATION_SUMMARY_SQL),
    "provisionable_operations": (provisions.provisionable_operations, provisions.PROVISIONABLE_OPERATIONS_SQL),
    "current_provision_run": (lambda b: provisions.current_provision_run(b, R), provisions.CURRENT_PROVISION_RUN_SQL),
    "provision_detail": (lambda b: provisions.provision_detail(b, R), provisions.PROVISION_DETAIL_SQL),
    "provision_totals": (lambda b: provisions.provision_totals(provisions.provision_detail(b, R)),
                         provisions.PROVISION_TOTALS_SQL),
    "closing_snapshot": (lambda b: collections.closing_snapshot(b, R), collections.CLOSING_SNAPSHOT_SQL),
    "officer_portfolio": (lambda b: collections.officer_portfolio(b, R), collections.OFFICER_PORTFOLIO_SQL),
    "portfolio_receipts": (lambda b: collections.portfolio_receipts(b, R), collections.PORTFOLIO_RECEIPTS_SQL),
    "receipt_totals": (lambda b: collections.receipt_totals(b, O, R), collections.RECEIPT_TOTALS_SQL),
    "deferred_receipt_totals": (lambda b: collections.deferred_receipt_totals(b, O, R),
                                collections.DEFERRED_RECEIPT_TOTALS_SQL),
    "deferred_snapshot_pivot": (lambda b: collections.deferred_snapshot_pivot(b, O, R),
                                collections.DEFERRED_SNAPSHOT_PIVOT_SQL),
    "post_deferred_snapshot_pivot": (lambda b: collections.post_deferred_snapshot_pivot(b, O, R),
                                     collections.POST_DEFERRED_SNAPSHOT_PIVOT_SQL),
    "period_movements": (lambda b: collections.period_movements(b, O, R), collections.PERIOD_MOVEMENTS_SQL),
    "loan_collections": (lambda b: collections.loan_collections(b, O, R), collections.LOAN_COLLECTIONS_SQL),
    "provision_movement": (lambda b: provisions.provision_movement(b, R), provisions.PROVISION_MOVEMENT_SQL),
    "customer_provisions": (lambda b: jobs.customer_provisions(b.spark, b.location), provisions.CUSTOMER_PROVISIONS_SQL),
    "overdue_migration": (migration.overdue_migration, migration.OVERDUE_MIGRATION_SQL),
    "receipts_usd": (receipts.receipts_usd, receipts.RECEIPTS_USD_SQL),
    "delinquency_spells": (arrears.delinquency_spells, arrears.DELINQUENCY_SPELLS_SQL),
    "default_survival": (arrears.default_survival, arrears.DEFAULT_SURVIVAL_SQL),
    "exposure_cube": (lambda b: cube.exposure_cube(b, R), cube.EXPOSURE_CUBE_SQL),
    "connected_exposure": (lambda b: contagion.connected_exposure(b, R), contagion.CONNECTED_EXPOSURE_SQL),
    "org_hierarchy": (lambda b: collections.collections_organisation(b, R), collections.ORG_HIERARCHY_SQL),
    "regulatory_class": (collections.regulatory_class, collections.REGULATORY_CLASS_SQL),
    "collections_report": (lambda b: collections.collections_report(b, O, R), collections.COLLECTIONS_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    build, sql = CASES[name]
    assert_same_rows(build(portfolio.load_book(spark, location)), sql, location)


JOB_CASES = {
    "credit_history_company": (jobs.credit_history_company, jobs.CREDIT_HISTORY_COMPANY_SQL),
    "customer_credit_history": (jobs.customer_credit_history, jobs.CUSTOMER_CREDIT_HISTORY_SQL),
    "write_history": (jobs.write_history, jobs.WRITE_HISTORY_SQL),
    "stream_missed_payments": (jobs.stream_missed_payments, missed_payments.STREAM_MISSED_PAYMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_defaults_match_reference_sql(spark, folder, name):
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = JOB_CASES[name]
    assert assert_same_rows(job(spark, location), sql, location) > 0
