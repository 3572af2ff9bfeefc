"""Job entry points: each takes a SparkSession and the folder holding the portfolio tables.

Report dates come from the session so that one deployment can run any month:
`loanbook.report_date` (the closing and report date) and `loanbook.opening_date` (the previous
month-end), both ISO dates. Written outputs go under `loanbook.output_dir`, or under the
cluster's shared `spark.checkpoint.dir` when that is unset.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import enrich, relations, schedule, scope
from loanbook.plans import arrears, cohorts, collections, contagion, cube, exposure, history, migration, persons
from loanbook.plans import provisions, quality
from loanbook.plans import receipts as dated_receipts
from loanbook.sources import portfolio, sinks
from loanbook.streaming import missed_payments
from loanbook.streaming import receipts as receipt_stream

DEFAULT_REPORT_DATE = "2026-03-31"
DEFAULT_OPENING_DATE = "2026-02-28"
#: How written history rows are ordered within a company.
HISTORY_ORDER = ("record_type", "customer_id", "operation_id")


def report_date(spark: SparkSession) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get("loanbook.report_date", DEFAULT_REPORT_DATE))


def opening_date(spark: SparkSession) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get("loanbook.opening_date", DEFAULT_OPENING_DATE))


def output_root(spark: SparkSession) -> str:
    """Shared folder for written results; never a machine-local temporary folder."""
    root = spark.conf.get("loanbook.output_dir", None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise ValueError("set loanbook.output_dir or spark.checkpoint.dir to a shared folder")
        root = checkpoint.rstrip("/") + "/loanbook_output"
    return root.rstrip("/")


def _book(spark: SparkSession, location: str) -> portfolio.PortfolioBook:
    return portfolio.load_book(spark, location)


def _options(book: portfolio.PortfolioBook) -> dict:
    """The book's own codes for lines, loans and USD, which every history job goes by."""
    found = scope.settings(book)
    return {"line_type": found.line_type, "loan_type": found.loan_type, "usd": found.usd_currency}


def _provision_options(book: portfolio.PortfolioBook) -> tuple[tuple[int, ...], str]:
    found = scope.settings(book)
    return found.provisioned_types, found.usd_currency


def _group_history(book: portfolio.PortfolioBook) -> DataFrame:
    return history.group_credit_history(book, report_date(book.spark), **_options(book))


# Loading and settings ----------------------------------------------------------------------

def load_portfolio(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.load_portfolio(_book(spark, location))


def resolve_parameters(spark: SparkSession, location: str) -> DataFrame:
    return scope.resolve_parameters(_book(spark, location))


def company_in_group(spark: SparkSession, location: str) -> DataFrame:
    return scope.company_in_group(_book(spark, location))


def report_scope(spark: SparkSession, location: str) -> DataFrame:
    return scope.report_scope(_book(spark, location))


def group_companies(spark: SparkSession, location: str) -> DataFrame:
    return scope.group_companies(_book(spark, location))


def open_operations(spark: SparkSession, location: str) -> DataFrame:
    return scope.open_operations(_book(spark, location))


def active_operations(spark: SparkSession, location: str) -> DataFrame:
    return scope.active_operations(_book(spark, location))


def live_lines(spark: SparkSession, location: str) -> DataFrame:
    return scope.live_lines(_book(spark, location))


# Cohorts -----------------------------------------------------------------------------------

def customer_activity(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.customer_activity(_book(spark, location))


def customer_label_lists(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.customer_label_lists(_book(spark, location))


def multi_company_cohort(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.multi_company_cohort(_book(spark, location))


def repeat_product_cohort(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.repeat_product_cohort(_book(spark, location))


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.top_customers(cohorts.multi_company_cohort(_book(spark, location)))


# Relations and lookups ---------------------------------------------------------------------

def customer_operations(spark: SparkSession, location: str) -> DataFrame:
    return relations.customer_operations(_book(spark, location))


def guaranteed_operations(spark: SparkSession, location: str) -> DataFrame:
    return relations.guaranteed_operations(_book(spark, location))


def primary_holder(spark: SparkSession, location: str) -> DataFrame:
    return relations.primary_holder(_book(spark, location))


def guaranteed_debtors(spark: SparkSession, location: str) -> DataFrame:
    return relations.guaranteed_debtors(_book(spark, location))


def line_drawings(spark: SparkSession, location: str) -> DataFrame:
    return relations.line_drawings(_book(spark, location))


def customer_line_drawings(spark: SparkSession, location: str) -> DataFrame:
    return relations.customer_line_drawings(_book(spark, location))


def customer_standalone_operations(spark: SparkSession, location: str) -> DataFrame:
    return relations.customer_standalone_operations(_book(spark, location))


def latest_amendment(spark: SparkSession, location: str) -> DataFrame:
    return relations.latest_amendment(_book(spark, location))


def chronological_operations(spark: SparkSession, location: str) -> DataFrame:
    return relations.chronological_operations(_book(spark, location))


def decode_dimensions(spark: SparkSession, location: str) -> DataFrame:
    return enrich.decode_dimensions(_book(spark, location))


def convert_to_usd(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return enrich.convert_to_usd(book, report_date(spark), scope.settings(book).usd_currency)


def line_balances_usd(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return enrich.line_balances_usd(book, report_date(spark), scope.settings(book).usd_currency)


def operation_position(spark: SparkSession, location: str) -> DataFrame:
    return enrich.operation_position(_book(spark, location), report_date(spark))


def position_usd(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return enrich.position_usd(book, report_date(spark), scope.settings(book).usd_currency)


def preferred_address(spark: SparkSession, location: str) -> DataFrame:
    return enrich.preferred_address(_book(spark, location))


# Schedules -----------------------------------------------------------------------------------

def recent_paid_installments(spark: SparkSession, location: str) -> DataFrame:
    return schedule.recent_paid_installments(_book(spark, location))


def lateness_slots_under_line(spark: SparkSession, location: str) -> DataFrame:
    return schedule.lateness_slots_under_line(_book(spark, location))


def lateness_slots_standalone(spark: SparkSession, location: str) -> DataFrame:
    return schedule.lateness_slots_standalone(_book(spark, location))


def next_due_date(spark: SparkSession, location: str) -> DataFrame:
    return schedule.next_due_date(_book(spark, location))


def drawing_lateness(spark: SparkSession, location: str) -> DataFrame:
    return schedule.drawing_lateness(_book(spark, location))


# Credit history ------------------------------------------------------------------------------

def history_lines(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    found = scope.settings(book)
    return history.history_lines(book, report_date(spark), found.line_type, found.usd_currency)


def history_under_line(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return history.section(book, report_date(spark), "BL", **_options(book))


def history_standalone(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return history.section(book, report_date(spark), "FL", **_options(book))


def history_indirect(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return history.section(book, report_date(spark), "IND", **_options(book))


def group_credit_history(spark: SparkSession, location: str) -> DataFrame:
    return _group_history(_book(spark, location))


def credit_history_company(spark: SparkSession, location: str) -> DataFrame:
    """The company comes from `loanbook.company` (default: the first group member)."""
    book = _book(spark, location)
    company = spark.conf.get("loanbook.company", None) or scope.first_member(book)
    return history.credit_history_company(book, report_date(spark), company, **_options(book))


def customer_credit_history(spark: SparkSession, location: str) -> DataFrame:
    """The customer comes from `loanbook.customer` (default: the most complex customer)."""
    book = _book(spark, location)
    customer = spark.conf.get("loanbook.customer", None)
    if not customer:
        top = cohorts.top_customers(cohorts.multi_company_cohort(book), 1).first()
        customer = top["person_id"] if top else ""
    return history.customer_credit_history(book, report_date(spark), customer, **_options(book))


# Reference SQL (DuckDB) for the two entry points with their default company and customer:
# the first group member by code, and the first of the most complex customers.
CREDIT_HISTORY_COMPANY_SQL = f"""
{history.ALL_SECTIONS_WITH_SQL},
  first_member AS (SELECT min(c.code) AS company_id FROM codes c, grp
                   WHERE c.domain = 'company' AND coalesce(contains(grp.list, '|' || c.code || '|'), false))
SELECT h.* FROM h JOIN first_member m ON m.company_id = h.company_id
"""

CUSTOMER_CREDIT_HISTORY_SQL = f"""
WITH g AS ({history.GROUP_CREDIT_HISTORY_SQL}),
  top AS (SELECT person_id FROM ({cohorts.TOP_CUSTOMERS_SQL}) WHERE rank = 1)
SELECT g.* FROM g JOIN top ON top.person_id = g.customer_id
"""


def customer_exposure(spark: SparkSession, location: str) -> DataFrame:
    return exposure.customer_exposure(_group_history(_book(spark, location)))


def provision_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Provision held against each customer's own exposure, per group company, at the report date."""
    book = _book(spark, location)
    as_of = report_date(spark)
    held = provisions.provision_totals(
        provisions.provision_detail(book, as_of, *_provision_options(book))
    ).filter(scope.in_group(F.col("company_id"), scope.group_list(book)))
    return exposure.provision_coverage(
        exposure.customer_exposure(_group_history(book)), held
    )


def check_history_contract(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_history_contract(_group_history(_book(spark, location)))


def validate_portfolio(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return quality.validate_portfolio(book, report_date(spark), **_options(book))


def validation_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers checked, passed and failed; with `loanbook.strict` set, any failure raises."""
    summary = quality.validation_summary(validate_portfolio(spark, location))
    return quality.enforce(summary) if _strict(spark) else summary


def _target(spark: SparkSession, name: str, location: str) -> str:
    """A table folder per job and source, so runs over different sources never mix."""
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def _table(spark: SparkSession, name: str, location: str) -> str:
    """The result table of a job and source, so runs over different sources never mix.

    Without a lasting catalog, a table lives as long as its application and is named after it.
    """
    table = f"loanbook_{name}_{hashlib.sha1(location.rstrip('/').encode()).hexdigest()[:12]}"
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        table += "_" + re.sub(r"\W", "_", spark.sparkContext.applicationId).lower()
    return table


def _strict(spark: SparkSession) -> bool:
    return spark.conf.get("loanbook.strict", "false").lower() == "true"


def _history_check(spark: SparkSession):
    """Rows are refused when they break the table rules, and in strict mode when any has an error."""
    strict = _strict(spark)

    def check(rows: DataFrame) -> None:
        quality.require_history_contract(rows)
        if strict:
            quality.require_no_errors(rows)

    return check


def write_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the group history (a full replacement) and report rows per company.

    With `loanbook.strict=true` a history with any error row is refused and earlier output
    stays current.
    """
    table = _table(spark, "credit_history", location)
    rows = _group_history(_book(spark, location))
    sinks.write_table(rows, table, f"{output_root(spark)}/staging", HISTORY_ORDER, _history_check(spark))
    return sinks.partition_counts(spark.table(table))


def released_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the history of customers without any error, and the others to a quarantine table.

    The quarantine has each withheld customer's first error. Returns the released rows.
    """
    released, quarantine = (_table(spark, name, location) for name in ("released_history", "history_quarantine"))
    staging = f"{output_root(spark)}/staging"
    with sinks.Staged(_group_history(_book(spark, location)), staging) as rows:
        withheld = quality.failing_customers(rows).select(
            "customer_id", F.col("company_id").alias("error_company_id"),
            F.col("operation_id").alias("error_operation_id"), "error",
        )
        withheld.write.mode("overwrite").format("parquet").saveAsTable(quarantine)
        sinks.write_table(quality.withhold_failing_customers(rows), released, staging, HISTORY_ORDER)
    columns = [name for name in history.HISTORY_COLUMNS if name not in ("line_position", "error")]
    return spark.table(released).select(*columns, F.col("line_position").alias("position"))


# Reference SQL (DuckDB): what a full write of the group history holds, per company.
WRITE_HISTORY_SQL = f"""
WITH g AS ({history.GROUP_CREDIT_HISTORY_SQL})
SELECT company_id, count(*)::BIGINT AS rows, count(error)::BIGINT AS error_rows FROM g GROUP BY company_id
"""


def refresh_company_history(spark: SparkSession, location: str) -> DataFrame:
    """Refresh one company (`loanbook.company`, default the first member) in the written history.

    If there is no written history yet, the full one is written.
    """
    table = _table(spark, "credit_history", location)
    if not spark.catalog.tableExists(table):
        return write_history(spark, location)
    book = _book(spark, location)
    company = spark.conf.get("loanbook.company", None) or scope.first_member(book)
    rows = history.credit_history_company(book, report_date(spark), company, **_options(book))
    sinks.refresh_company(rows, table, f"{output_root(spark)}/staging", company, HISTORY_ORDER, _history_check(spark))
    return sinks.partition_counts(spark.table(table))


# Provisions ----------------------------------------------------------------------------------

def provisionable_operations(spark: SparkSession, location: str) -> DataFrame:
    return provisions.provisionable_operations(_book(spark, location))


def current_provision_run(spark: SparkSession, location: str) -> DataFrame:
    return provisions.current_provision_run(_book(spark, location), report_date(spark))


def provision_detail(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return provisions.provision_detail(book, report_date(spark), *_provision_options(book))


def provision_totals(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return provisions.provision_totals(
        provisions.provision_detail(book, report_date(spark), *_provision_options(book))
    )


def customer_provisions(spark: SparkSession, location: str) -> DataFrame:
    """Provision totals of requested customers in each company of the group.

    `loanbook.customers` names them, separated by commas; by default all persons are asked for.
    """
    book = _book(spark, location)
    asked = spark.conf.get("loanbook.customers", None)
    customers = book.persons if asked is None else spark.createDataFrame(
        [(name.strip(),) for name in asked.split(",")], "person_id string"
    )
    members = [row["company_id"] for row in scope.company_in_group(book).where("in_group").distinct().collect()]
    return provisions.customer_provisions(provision_totals(spark, location), members, customers)


def provision_movement(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return provisions.provision_movement(book, report_date(spark), scope.settings(book).usd_currency)


def write_provision_detail(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    detail = provisions.provision_detail(book, report_date(spark), *_provision_options(book))
    table = _table(spark, "provision_detail", location)
    sinks.write_table(detail, table, f"{output_root(spark)}/staging", ("person_id", "operation_id"))
    return sinks.partition_counts(spark.table(table))


# Collections ---------------------------------------------------------------------------------

def closing_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return collections.closing_snapshot(_book(spark, location), report_date(spark))


def officer_portfolio(spark: SparkSession, location: str) -> DataFrame:
    return collections.officer_portfolio(_book(spark, location), report_date(spark))


def portfolio_receipts(spark: SparkSession, location: str) -> DataFrame:
    return collections.portfolio_receipts(_book(spark, location), report_date(spark))


def receipt_totals(spark: SparkSession, location: str) -> DataFrame:
    return collections.receipt_totals(_book(spark, location), opening_date(spark), report_date(spark))


def deferred_receipt_totals(spark: SparkSession, location: str) -> DataFrame:
    return collections.deferred_receipt_totals(_book(spark, location), opening_date(spark), report_date(spark))


def deferred_snapshot_pivot(spark: SparkSession, location: str) -> DataFrame:
    return collections.deferred_snapshot_pivot(_book(spark, location), opening_date(spark), report_date(spark))


def post_deferred_snapshot_pivot(spark: SparkSession, location: str) -> DataFrame:
    return collections.post_deferred_snapshot_pivot(_book(spark, location), opening_date(spark), report_date(spark))


def period_movements(spark: SparkSession, location: str) -> DataFrame:
    return collections.period_movements(_book(spark, location), opening_date(spark), report_date(spark))


def loan_collections(spark: SparkSession, location: str) -> DataFrame:
    return collections.loan_collections(_book(spark, location), opening_date(spark), report_date(spark))


def collections_report(spark: SparkSession, location: str) -> DataFrame:
    return collections.collections_report(_book(spark, location), opening_date(spark), report_date(spark))


def export_collections_by_role(spark: SparkSession, location: str) -> DataFrame:
    """Write one CSV folder per role and report the rows written per role, read back."""
    report = collections.collections_report(_book(spark, location), opening_date(spark), report_date(spark))
    # The sort reads the report twice, so it is computed once into a copy that goes afterwards.
    with sinks.Staged(report, f"{output_root(spark)}/staging") as rows:
        path = sinks.export_csv_by_partition(
            rows, _target(spark, "collections_by_role", location), "role_id", "operation_id"
        )
    written = spark.read.option("header", True).csv(path)
    return written.groupBy(F.col("role_id_part").cast("string").alias("role_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def org_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    return collections.collections_organisation(_book(spark, location), report_date(spark))


def regulatory_class(spark: SparkSession, location: str) -> DataFrame:
    return collections.regulatory_class(_book(spark, location))


def overdue_migration(spark: SparkSession, location: str) -> DataFrame:
    return migration.overdue_migration(_book(spark, location))


# Risk ----------------------------------------------------------------------------------------

def receipts_usd(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return dated_receipts.receipts_usd(book, scope.settings(book).usd_currency)


def delinquency_spells(spark: SparkSession, location: str) -> DataFrame:
    return arrears.delinquency_spells(_book(spark, location))


def default_survival(spark: SparkSession, location: str) -> DataFrame:
    return arrears.default_survival(_book(spark, location))


def exposure_cube(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return cube.exposure_cube(book, report_date(spark), scope.settings(book).usd_currency)


def connected_exposure(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return contagion.connected_exposure(book, report_date(spark), scope.settings(book).usd_currency)


def guarantee_contagion(spark: SparkSession, location: str) -> DataFrame:
    book = _book(spark, location)
    return contagion.guarantee_contagion(book, report_date(spark), scope.settings(book).usd_currency)


def duplicate_persons(spark: SparkSession, location: str) -> DataFrame:
    return persons.duplicate_persons(_book(spark, location))


# Streaming -----------------------------------------------------------------------------------

def stream_missed_payments(spark: SparkSession, location: str) -> DataFrame:
    """Run the installments stream over everything available and return all alerts so far."""
    alerts = _table(spark, "missed_payments", location)
    missed_payments.run_alerts(
        missed_payments.read_installment_stream(spark, location), alerts, f"{output_root(spark)}/streams/{alerts}", report_date(spark)
    )
    return missed_payments.read_alerts(spark, alerts)


def stream_receipt_totals(spark: SparkSession, location: str) -> DataFrame:
    """Run the receipts stream over everything available and return the maintained totals."""
    totals, receipts = _table(spark, "receipt_totals", location), _table(spark, "receipts", location)
    receipt_stream.run_monthly_totals(
        receipt_stream.read_receipt_stream(spark, location), receipts, totals, f"{output_root(spark)}/streams/{totals}"
    )
    return receipt_stream.read_monthly_totals(spark, totals)
