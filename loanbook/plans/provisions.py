"""Loan-loss provisions: per customer and operation, and totals per company and customer.

Plan shape: the run in force is one row per company (broadcast). Ratings are cut to that run
and collapsed to one row per operation, carrying a count so that a repeated rating becomes an
error instead of a doubled amount. Amounts are converted per operation, before the operation
fans out to its debtors, so the conversion runs once per operation, not once per debtor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import ACTIVE_STATUSES, TOTAL, exact_in
from loanbook.operators.enrich import RATES_AT_SQL, USD, rates_at, with_usd
from loanbook.sources.portfolio import PortfolioBook

OP_KEY = ["company_id", "operation_id"]
DEFAULT_PROVISIONED_TYPES = (1, 2, 3, 4, 5)


def provisionable_operations(book: PortfolioBook, provisioned_types=DEFAULT_PROVISIONED_TYPES) -> DataFrame:
    """Active operations of the provisioned types whose instrument and type codes exist."""
    instruments = (
        book.codes.filter(F.col("domain") == "instrument")
        .select(F.col("company_id"), F.col("code").alias("_instrument")).distinct())
    types = (
        book.codes.filter(F.col("domain") == "operation_type").select(F.col("code").alias("_type")).distinct())
    ops = book.operations.filter(
        exact_in("status", ACTIVE_STATUSES) & F.col("operation_type").isin(list(provisioned_types))
    )
    ops = ops.join(
        instruments,
        (ops.company_id == instruments.company_id) & (ops.credit_type.cast(T.StringType()) == instruments._instrument),
        "left_semi",
    )
    ops = ops.join(types, ops.operation_type.cast(T.StringType()) == types._type, "left_semi")
    return ops.select("company_id", "operation_id", "operation_type", "currency_code")


def current_provision_run(book: PortfolioBook, as_of: dt.date) -> DataFrame:
    """Per company, the highest posted run id rated on or before the report day."""
    return (
        book.provision_runs.filter(
            (F.col("posted_flag") == "S") & (F.to_date("rated_at") <= F.lit(as_of))
        )
        .groupBy("company_id")
        .agg(F.max("run_id").alias("run_id"))
    )


def operation_provisions(book: PortfolioBook, as_of: dt.date, provisioned_types=DEFAULT_PROVISIONED_TYPES,
                         usd: str = USD) -> DataFrame:
    """Per provisionable operation: direct and contingent provision in USD, and an error."""
    runs = current_provision_run(book, as_of)
    rated = (
        book.ratings.join(runs, ["company_id", "run_id"], "left_semi")
        .groupBy(*OP_KEY)
        .agg(
            F.count(F.lit(1)).alias("_ratings"),
            F.max("provision").alias("_provision"),
            F.max("deferred_provision").alias("_deferred"),
            F.max("contingent_provision").alias("_contingent"),
        )
    )
    ops = provisionable_operations(book, provisioned_types).join(rated, OP_KEY, "left")
    single = F.col("_ratings") == 1
    zero = F.lit(0).cast(T.DecimalType(16, 2))
    ops = ops.withColumns({
        "_direct": F.when(single & F.col("_provision").isNotNull(),
                          F.col("_provision") + F.coalesce(F.col("_deferred"), zero)).otherwise(zero),
        "_contingent_amt": F.when(single, F.coalesce(F.col("_contingent"), zero)).otherwise(zero),
    })
    converted = with_usd(
        ops, rates_at(book, as_of, usd), {"_direct": "direct_usd", "_contingent_amt": "contingent_usd"}, usd=usd
    )
    error = F.when(F.col("_ratings") >= 2, F.lit("DUPLICATE_RATING")).otherwise(F.col("fx_error"))
    return converted.select(
        *OP_KEY,
        F.when(error.isNull(), F.col("direct_usd")).alias("direct_usd"),
        F.when(error.isNull(), F.col("contingent_usd")).alias("contingent_usd"),
        error.alias("error"),
    )


def provision_detail(book: PortfolioBook, as_of: dt.date, provisioned_types=DEFAULT_PROVISIONED_TYPES,
                     usd: str = USD) -> DataFrame:
    """Per debtor row and provisionable operation: direct and contingent provision in USD.

    Every debtor row gets the full amount of the operation, and repeated debtor rows repeat
    it; sums across customers therefore double-count shared operations, by design.
    """
    debtors = book.parties.filter(F.col("role") == "D").select(*OP_KEY, "person_id")
    return operation_provisions(book, as_of, provisioned_types, usd).join(debtors, OP_KEY, "inner").select(
        "company_id", "person_id", "operation_id", "direct_usd", "contingent_usd", "error"
    )


def provision_totals(detail: DataFrame) -> DataFrame:
    """Totals per (company, customer) with the error of the lowest failing operation."""
    zero = F.lit(0).cast(TOTAL)
    return detail.groupBy("company_id", "person_id").agg(
        F.coalesce(F.sum(F.coalesce("direct_usd", zero)), zero).cast(TOTAL).alias("total_provision"),
        F.coalesce(F.sum(F.coalesce("contingent_usd", zero)), zero).cast(TOTAL).alias("total_contingent"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("operation_id", "error")))["error"].alias("error"),
    )


def provision_totals_for(totals: DataFrame, requested: DataFrame) -> DataFrame:
    """The totals of the requested (company_id, person_id) pairs, zero where there are none."""
    zero = F.lit(0).cast(TOTAL)
    return requested.join(totals, ["company_id", "person_id"], "left").withColumns(
        {name: F.coalesce(name, zero) for name in ("total_provision", "total_contingent")}
    )


def customer_provisions(totals: DataFrame, companies: list[str], customers: DataFrame) -> DataFrame:
    """Totals of every requested customer (`person_id`) in each company, zero where there are none."""
    each = F.explode(F.array(*map(F.lit, companies)).cast("array<string>"))
    requested = customers.select("person_id").distinct().withColumn("company_id", each)
    return provision_totals_for(totals, requested).select(
        "person_id", "company_id", "total_provision", "total_contingent", "error"
    )


def provision_movement(book: PortfolioBook, as_of: dt.date, usd: str = USD) -> DataFrame:
    """Change of each operation's provision between its company's current run and the one before.

    Both amounts are converted at the report date's rate, so exchange rates cause no movement. An
    operation that is rated in one of the runs only has 0 in the other.
    """
    posted = book.provision_runs.where((F.col("posted_flag") == "S") & (F.to_date("rated_at") <= F.lit(as_of)))
    last = F.slice(F.sort_array(F.collect_set("run_id"), asc=False), 1, 2)
    runs = posted.groupBy("company_id").agg(last.alias("runs")).where(F.size("runs") == 2).select(
        "company_id", F.col("runs")[0].alias("current_run_id"), F.col("runs")[1].alias("previous_run_id")
    )
    zero = F.lit(0).cast(T.DecimalType(16, 2))
    amount = F.coalesce(F.col("provision") + F.coalesce("deferred_provision", zero), zero)
    rated = (
        book.ratings.join(runs, "company_id")
        .where(F.col("run_id").isin(F.col("current_run_id"), F.col("previous_run_id")))
        .groupBy(*OP_KEY, "previous_run_id", "current_run_id")
        .agg(
            *(
                F.coalesce(F.max(F.when(F.col("run_id") == F.col(f"{run}_run_id"), amount)), zero).alias(f"_{run}")
                for run in ("previous", "current")
            )
        )
    )
    ops = book.operations.select(*OP_KEY, "currency_code").join(rated, OP_KEY)
    converted = with_usd(ops, rates_at(book, as_of, usd), {"_previous": "previous_usd", "_current": "current_usd"}, usd=usd)
    known = F.col("fx_error").isNull()
    return converted.select(
        *OP_KEY, "previous_run_id", "current_run_id",
        F.when(known, F.col("previous_usd")).alias("previous_usd"),
        F.when(known, F.col("current_usd")).alias("current_usd"),
        F.when(known, F.col("current_usd") - F.col("previous_usd")).cast(T.DecimalType(17, 2)).alias("change_usd"),
        F.col("fx_error").alias("error"),
    )


PROVISIONABLE_OPERATIONS_SQL = """
SELECT o.company_id, o.operation_id, o.operation_type, o.currency_code FROM operations o
WHERE o.status IN ('D','E','V','J','G','I','L','T') AND o.operation_type IN (1,2,3,4,5)
  AND EXISTS (SELECT 1 FROM codes c WHERE c.domain = 'instrument' AND c.company_id = o.company_id
              AND c.code = CAST(o.credit_type AS VARCHAR))
  AND EXISTS (SELECT 1 FROM codes c WHERE c.domain = 'operation_type' AND c.code = CAST(o.operation_type AS VARCHAR))
"""

CURRENT_PROVISION_RUN_SQL = """
SELECT company_id, max(run_id) AS run_id FROM provision_runs
WHERE posted_flag = 'S' AND CAST(rated_at AS DATE) <= DATE '2026-03-31' GROUP BY company_id
"""

PROVISION_DETAIL_SQL = f"""
WITH po AS ({PROVISIONABLE_OPERATIONS_SQL}),
run AS ({CURRENT_PROVISION_RUN_SQL}),
rt AS (SELECT r.company_id, r.operation_id, count(*) AS n, max(provision) AS p, max(deferred_provision) AS d,
              max(contingent_provision) AS c
       FROM ratings r JOIN run ON run.company_id = r.company_id AND run.run_id = r.run_id GROUP BY ALL),
fx AS (SELECT company_id, from_currency, arg_max(rate, rate_date) AS rate FROM fx_rates
       WHERE to_currency = '2' AND rate_date <= DATE '2026-03-31' GROUP BY ALL),
op AS (
  SELECT po.company_id, po.operation_id, po.currency_code, fx.rate,
         CASE WHEN rt.n = 1 AND rt.p IS NOT NULL THEN rt.p + coalesce(rt.d, 0) ELSE 0 END AS direct,
         CASE WHEN rt.n = 1 THEN coalesce(rt.c, 0) ELSE 0 END AS contingent,
         CASE WHEN rt.n >= 2 THEN 'DUPLICATE_RATING'
              WHEN po.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS error
  FROM po LEFT JOIN rt ON rt.company_id = po.company_id AND rt.operation_id = po.operation_id
  LEFT JOIN fx ON fx.company_id = po.company_id AND fx.from_currency = po.currency_code)
SELECT op.company_id, p.person_id, op.operation_id,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN currency_code = '2' OR currency_code IS NULL THEN CAST(direct AS DECIMAL(16,2))
            ELSE CAST(round(direct * rate, 2) AS DECIMAL(16,2)) END AS direct_usd,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN currency_code = '2' OR currency_code IS NULL THEN CAST(contingent AS DECIMAL(16,2))
            ELSE CAST(round(contingent * rate, 2) AS DECIMAL(16,2)) END AS contingent_usd,
       error
FROM op JOIN parties p ON p.company_id = op.company_id AND p.operation_id = op.operation_id
WHERE p.role = 'D'
"""

PROVISION_TOTALS_SQL = f"""
WITH d AS ({PROVISION_DETAIL_SQL})
SELECT company_id, person_id,
       CAST(sum(coalesce(direct_usd, 0)) AS DECIMAL(26,2)) AS total_provision,
       CAST(sum(coalesce(contingent_usd, 0)) AS DECIMAL(26,2)) AS total_contingent,
       arg_min(error, operation_id) FILTER (WHERE error IS NOT NULL) AS error
FROM d GROUP BY company_id, person_id
"""

WRITE_PROVISION_DETAIL_SQL = f"""
WITH d AS ({PROVISION_DETAIL_SQL})
SELECT company_id, count(*)::BIGINT AS rows, count(error)::BIGINT AS error_rows FROM d GROUP BY company_id
"""

CUSTOMER_PROVISIONS_SQL = f"""
WITH t AS ({PROVISION_TOTALS_SQL}),
  g AS (SELECT c.code AS company_id FROM codes c, (SELECT max(description) AS list FROM codes
        WHERE domain = 'parameter' AND code = 'ANTECEDENTES_CRED') p
        WHERE c.domain = 'company' AND contains(p.list, '|' || c.code || '|'))
SELECT pe.person_id, g.company_id, coalesce(t.total_provision, 0)::DECIMAL(26,2) AS total_provision,
       coalesce(t.total_contingent, 0)::DECIMAL(26,2) AS total_contingent, t.error
FROM persons pe CROSS JOIN g LEFT JOIN t ON t.person_id = pe.person_id AND t.company_id = g.company_id
"""

PROVISION_MOVEMENT_SQL = f"""
WITH {RATES_AT_SQL},
  r AS (SELECT company_id, run_id, row_number() OVER (PARTITION BY company_id ORDER BY run_id DESC) AS n
        FROM provision_runs WHERE posted_flag = 'S' AND CAST(rated_at AS DATE) <= DATE '2026-03-31'),
  p AS (SELECT a.company_id, a.run_id AS cur, b.run_id AS prev FROM r a JOIN r b ON b.company_id = a.company_id
        WHERE a.n = 1 AND b.n = 2),
  g AS (SELECT DISTINCT company_id, operation_id, run_id,
               coalesce(provision + coalesce(deferred_provision, 0), 0) AS amount FROM ratings),
  m AS (SELECT o.company_id, o.operation_id, o.currency_code, p.prev, p.cur, coalesce(gp.amount, 0) AS before,
               coalesce(gc.amount, 0) AS after
        FROM operations o JOIN p ON p.company_id = o.company_id
        LEFT JOIN g gp ON gp.company_id = o.company_id AND gp.operation_id = o.operation_id AND gp.run_id = p.prev
        LEFT JOIN g gc ON gc.company_id = o.company_id AND gc.operation_id = o.operation_id AND gc.run_id = p.cur
        WHERE gp.run_id IS NOT NULL OR gc.run_id IS NOT NULL),
  u AS (SELECT m.*, m.currency_code <> '2' AND fx.rate IS NULL AS missing,
               CASE WHEN m.currency_code <> '2' THEN round(before * fx.rate, 2) ELSE before END AS b,
               CASE WHEN m.currency_code <> '2' THEN round(after * fx.rate, 2) ELSE after END AS a
        FROM m LEFT JOIN fx ON fx.company_id = m.company_id AND fx.from_currency = m.currency_code)
SELECT company_id, operation_id, prev AS previous_run_id, cur AS current_run_id,
       CAST(b AS DECIMAL(16,2)) AS previous_usd, CAST(a AS DECIMAL(16,2)) AS current_usd,
       CAST(a - b AS DECIMAL(17,2)) AS change_usd, CASE WHEN missing THEN 'NO_RATE' END AS error
FROM u
"""
