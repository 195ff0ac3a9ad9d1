"""Claims analytics on Spark: change feeds to history, a star-joined adjudication fact with
marts, batch adjudication rules, duplicate linkage, fraud clustering, precedent retrieval,
event routing, ledger operations and evaluation gates.

Every operator is a function from DataFrames to DataFrames; ``claimlake.plans.catalog.Lake``
wires the raw tables of one lake folder into the published tables.
"""

__version__ = "0.1.0"
