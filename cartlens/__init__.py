"""Shopper behaviour analytics and implicit-feedback recommendation on Spark.

The library turns a clickstream of view, cart, purchase and removal events into
cleaned logs, business reports, cohort retention tables, shopper drill-downs,
user-item interaction matrices and per-segment ALS recommenders.  Every public
function takes and returns DataFrames; nothing is collected to the driver except
bounded parameter lists and small per-partition summaries.
"""

__all__ = [
    "functions",
    "sources",
    "operators",
    "recommend",
    "plans",
    "streaming",
]
