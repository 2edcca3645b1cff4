"""Regional compliance analytics on Spark.

From a registry of regulated facilities and their inspection, violation,
penalty, discharge and emission feeds, the jobs place facilities in districts
and counties and compute yearly summaries, rates per 1000 facilities,
inflation-adjusted penalties, rankings, grades and per-region scorecards,
for all regions in one distributed job.
"""
