"""martforge: a multi-client retail transaction warehouse built on Spark DataFrames.

Raw feeds (CSV masters and orders, XML and JSON transaction documents) are
landed with file lineage, cleaned and deduplicated deterministically, and
turned into a star schema of client, customer, product, date and payment-type
dimensions around a line-grain and a transaction-grain fact.  Reports,
data-quality checks and general table operators sit on top.

Every transform is a plain function from DataFrames to a DataFrame, so
Catalyst sees one logical plan per model and picks joins, pushdown and
partial aggregation itself.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
