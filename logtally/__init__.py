"""logtally: batch and streaming analytics for text corpora and access logs on Spark.

The library counts words, lists distinct users, counts and ranks user actions,
sorts large tables into ordered files and produces grouped reports.  Every
operator is a plain function that takes and returns Spark DataFrames, built
from Spark's own column expressions so Catalyst can prune, push down and
generate code for the whole plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
