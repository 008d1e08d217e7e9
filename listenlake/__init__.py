"""listenlake: a music-listening warehouse built on Spark DataFrames.

Play/stop clickstream events land in a date-partitioned parquet lake. Daily jobs
pair them into timed plays, look up user, track and calendar dimension keys and
load a date-partitioned fact table that is safe to rerun. Around that core sit
data-quality reports, listening reports, landed catalogue API parsing, synthetic
table builders for load tests and Structured Streaming variants of the loads.
"""

__version__ = "0.1.0"
