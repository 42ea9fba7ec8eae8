"""Personal-auto exposure, premium and claims exhibits on Spark.

Reads policy, coverage, on-level premium and loss-reserve tables, earns premium up
to a valuation date, slices terms into calendar quarters, attaches claims to the
term in force on the loss date, and builds two parquet marts: one per policy-term
row, one per term and accident quarter.
"""

from lossrun.config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
