"""wxledger: incremental loading and cleaning of station time series on Spark.

Hourly weather reports and 15-minute electricity meter readings arrive as
dirty text files from many stations or meters.  This package plans which date
ranges are still missing, reads them, turns flagged text into typed measures,
snaps report times to the hour, keeps the best report per hour, holds back the
unfinished last day, appends to the stored fact table under its unique key and
reports coverage.  Everything is expressed as DataFrame transformations so that
Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
