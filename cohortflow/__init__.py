"""Subscription retention analytics on Apache Spark.

From raw tables of customers, acquisition groups and subscription periods, the
package labels every active customer-month as new, retained or reactivated,
builds cohort retention curves and monthly KPIs per country and business group,
keeps a type-2 history of acquisition groups, runs data-quality checks, and
profiles the raw tables. Every operator is a function from DataFrames to
DataFrames built on Spark's own functions; only the jobs in ``cohortflow.plans``
and ``cohortflow.streaming`` read or write storage.
"""

__version__ = "0.1.0"
