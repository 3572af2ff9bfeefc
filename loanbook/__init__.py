"""Credit-portfolio analytics on Spark.

Computes, for every customer of a group of lending companies at once, a multi-company credit
history, loan-loss provision totals, monthly collections reports, customer cohorts and
data-quality results, as composable DataFrame transformations built from Spark's own functions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
