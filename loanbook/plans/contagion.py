"""Risk that persons share: groups tied by common debts, and losses passed on through guarantees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expressions import TOTAL
from loanbook.operators import enrich, relations, scope
from loanbook.operators.graph import connected_groups
from loanbook.plans.arrears import DEFAULT_DAYS
from loanbook.sources.portfolio import PortfolioBook
from loanbook.sources.sinks import stored

OP_KEY = ["company_id", "operation_id"]
#: Of what a holder loses, this share reaches the guarantors.
PASSED_ON = 0.5
#: Losses are passed on until less than this is left on the way, as a share of all losses.
REST = 1e-12
#: Steps of passing on before the results are stored.
STEPS = 6


def _active_keys(book: PortfolioBook) -> DataFrame:
    return scope.active_operations(book).select(*OP_KEY)


def connected_exposure(book: PortfolioBook, as_of: dt.date, usd: str = enrich.USD) -> DataFrame:
    """Exposure in USD to each group of persons who are tied by active operations.

    Debtors and secured guarantors of one operation are connected, and so are persons connected
    through others, over all companies. Each loan counts once however many persons share it.
    """
    parties = book.parties
    tied = parties.where((F.col("role") == "D") | ((F.col("role") == "G") & (F.col("unsecured_flag") == "N")))
    tied = tied.select(*OP_KEY, "person_id").distinct().join(_active_keys(book), OP_KEY, "left_semi")
    # An operation links its persons to the least of them, so many persons need few links.
    least = tied.groupBy(*OP_KEY).agg(F.min("person_id").alias("least"))
    groups = connected_groups(tied.join(least, OP_KEY).select(F.col("person_id").alias("a"), F.col("least").alias("b")))
    balances = enrich.position_usd(book, as_of, usd).groupBy(*OP_KEY).agg(
        F.sum("direct_usd").alias("direct_usd"), F.sum("contingent_usd").alias("contingent_usd")
    )
    exposure = (
        least.join(groups.withColumnRenamed("node", "least"), "least")
        .join(balances, OP_KEY, "left")
        .groupBy("group_id", "company_id")
        .agg(F.count("*").alias("n"), *(F.sum(name).alias(name) for name in ("direct_usd", "contingent_usd")))
        .groupBy("group_id")
        .agg(
            F.count("*").alias("company_count"), F.sum("n").alias("operation_count"),
            *(F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name) for name in ("direct_usd", "contingent_usd")),
        )
    )
    persons = groups.groupBy("group_id").agg(F.count("*").alias("person_count"))
    return persons.join(exposure, "group_id").select(
        "group_id", "person_count", "company_count", "operation_count", "direct_usd", "contingent_usd"
    )


def guarantee_contagion(book: PortfolioBook, as_of: dt.date, usd: str = enrich.USD) -> DataFrame:
    """What each holder or guarantor loses when overdue debtors fail, guarantees included.

    A holder's own loss is the balance of their loans in default. Half of all that a holder loses
    is passed to the guarantors of their operations, in proportion to the balance each guarantees,
    and so on along chains and cycles. As half stays behind at each step, the rest on its way
    halves too, and passing on ends when it no longer counts.
    """
    positions = enrich.position_usd(book, as_of, usd)
    balance = F.greatest(F.coalesce("direct_usd", F.lit(0)), F.lit(0)).cast("double")
    in_default = F.coalesce(F.col("days_overdue") > DEFAULT_DAYS, F.lit(False))
    balances = positions.groupBy(*OP_KEY).agg(
        F.sum(balance).alias("balance"), F.sum(F.when(in_default, balance).otherwise(0)).alias("own_loss")
    )
    held = stored(
        relations.primary_holder(book).where("holder_id IS NOT NULL").select(*OP_KEY, "holder_id")
        .join(_active_keys(book), OP_KEY, "left_semi")
        .join(balances, OP_KEY, "left")
        .na.fill(0.0, ["balance", "own_loss"])
    )
    guarantors = (
        relations.guaranteed_operations(book).distinct().join(held, OP_KEY).where("person_id != holder_id")
        .select(*OP_KEY, "holder_id", "person_id", "balance")
    )
    counts = guarantors.groupBy(*OP_KEY).agg(F.count("*").alias("n"))
    guaranteed = stored(
        guarantors.join(counts, OP_KEY).groupBy("holder_id", "person_id")
        .agg(F.sum(F.col("balance") / F.col("n")).alias("guaranteed"))
    )
    whole = guaranteed.groupBy("holder_id").agg(F.sum("guaranteed").alias("whole")).where("whole > 0")
    share = (PASSED_ON * F.col("guaranteed") / F.col("whole")).alias("share")
    links = stored(guaranteed.join(whole, "holder_id").select("holder_id", "person_id", share))

    own = held.groupBy(F.col("holder_id").alias("person_id")).agg(F.sum("own_loss").alias("own_loss"))
    received = _passed_on(own.where("own_loss > 0").withColumnRenamed("own_loss", "loss"), links)
    everyone = own.unionByName(guaranteed.select("person_id", F.lit(0.0).alias("own_loss")))
    losses = everyone.groupBy("person_id").agg(F.sum("own_loss").alias("own_loss"))
    return losses.join(received, "person_id", "left").select(
        "person_id", "own_loss",
        F.coalesce("loss", F.lit(0.0)).alias("received_loss"),
        (F.col("own_loss") + F.coalesce("loss", F.lit(0.0))).alias("total_loss"),
    )


def _passed_on(losses: DataFrame, links: DataFrame) -> DataFrame:
    """What each person receives (`loss`) when losses go along the links until hardly any is left."""
    whole = losses.agg(F.sum("loss")).first()[0] or 0.0
    received = losses.where("false")
    while True:
        for _ in range(STEPS):
            losses = (
                losses.withColumnRenamed("person_id", "holder_id").join(links, "holder_id")
                .groupBy("person_id").agg(F.sum(F.col("loss") * F.col("share")).alias("loss"))
            )
            received = received.unionByName(losses)
        received = stored(received.groupBy("person_id").agg(F.sum("loss").alias("loss")))
        losses = stored(losses)
        if (losses.agg(F.sum("loss")).first()[0] or 0.0) <= REST * whole:
            return received


CONNECTED_EXPOSURE_SQL = f"""
WITH RECURSIVE
  t AS (SELECT DISTINCT p.company_id, p.operation_id, p.person_id
        FROM parties p JOIN operations o ON o.company_id = p.company_id AND o.operation_id = p.operation_id
        WHERE o.status IN ('D','E','V','J','G','I','L','T') AND (p.role = 'D' OR (p.role = 'G' AND p.unsecured_flag = 'N'))),
  e AS (SELECT DISTINCT a.person_id AS a, b.person_id AS b
        FROM t a JOIN t b ON b.company_id = a.company_id AND b.operation_id = a.operation_id),
  r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
  g AS (SELECT a AS person_id, min(b) AS group_id FROM r GROUP BY a),
  og AS (SELECT DISTINCT t.company_id, t.operation_id, g.group_id FROM t JOIN g ON g.person_id = t.person_id),
  pu AS ({enrich.POSITION_USD_SQL}),
  x AS (SELECT og.group_id, count(DISTINCT og.company_id) AS company_count,
               count(DISTINCT (og.company_id, og.operation_id)) AS operation_count,
               CAST(coalesce(sum(pu.direct_usd), 0) AS DECIMAL(26,2)) AS direct_usd,
               CAST(coalesce(sum(pu.contingent_usd), 0) AS DECIMAL(26,2)) AS contingent_usd
        FROM og LEFT JOIN pu ON pu.company_id = og.company_id AND pu.operation_id = og.operation_id GROUP BY og.group_id)
SELECT x.group_id, (SELECT count(*) FROM g WHERE g.group_id = x.group_id) AS person_count,
       company_count, operation_count, direct_usd, contingent_usd
FROM x
"""
