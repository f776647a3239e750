"""plateflow: order, loyalty and delivery analytics as Spark DataFrame jobs.

Two businesses share the data model: a restaurant with a loyalty club
(purchases, menu, memberships) and a pizza delivery service (order lines,
courier trips, couriers and the pizza catalogue).  Every analytic is a pure
function from DataFrames to a DataFrame built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the Parquet scan and chooses
the join strategy; the ``jobs`` package binds those functions to tables on
storage.
"""

__version__ = "0.1.0"
