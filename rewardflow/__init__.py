"""Card reward points on Spark.

Transactions arrive as keyed JSON records. Every transaction earns one point per
whole currency unit (the amount truncated toward zero), and the points are kept as
lifetime, daily and monthly balances per record key. The same DataFrame functions
serve batch backfills and restartable Structured Streaming jobs.

Layout:

* ``rewardflow.schemas``    record schemas, wire formats, topic names, grains
* ``rewardflow.functions``  column expressions: points, balance keys, JSON codecs
* ``rewardflow.sources``    readers and writers: topics, tables, feeds, storage
* ``rewardflow.operators``  DataFrame operators: decoding, balances, ledgers, feeds,
                            lookups, intake validation and reports
* ``rewardflow.streaming``  streaming queries built from the same operators
* ``rewardflow.plans``      the named jobs, each a function of (spark, data_dir);
                            ``python -m rewardflow JOB DATA_DIR OUT`` runs one
"""

__version__ = "0.1.0"
