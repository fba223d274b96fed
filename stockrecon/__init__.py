"""stockrecon: inventory reconciliation on Spark.

Book stock (the ledger) is compared with physical stock (warehouse bins,
automated storage and pending movements) per product, scored as an accuracy
percentage, stored as timestamped snapshots, and consecutive snapshots are
compared to find, rank and summarise the products whose accuracy changed.

Every operator maps DataFrames to DataFrames and carries the scope
(``comp_cd``, ``branch_cd``) and ``snapshot_ts`` as columns, so one job
handles every branch and every snapshot at once.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
