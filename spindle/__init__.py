"""spindle: batch and streaming jobs over line-oriented text tables on Spark.

The library rebuilds four classic file-processing jobs -- word count, an inverted
index, a numbered sort of integers and k-means clustering -- as Spark DataFrame
plans, together with the reports, maintenance jobs and streaming variants a data
team runs around them.  Every function takes and returns DataFrames built from
Spark's own expressions, so Catalyst can prune, push down and fuse the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
