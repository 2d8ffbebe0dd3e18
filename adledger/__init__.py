"""adledger: a Spark-native paid-media analytics warehouse.

The package loads social-platform and search-platform ad extracts, store-visit
counts and a campaign planning sheet, cleans them (currency conversion, micros
scaling, de-duplication, renamed campaigns), builds a daily star schema and
answers the business questions of the media team on top of it.

Layout:

* ``sources``    readers for the raw feeds and lookups, and table sinks
* ``functions``  column expressions (money rounding, keys, calendar buckets)
* ``operators``  reusable DataFrame operators (lookups, fan-out, top row per group)
* ``plans``      the warehouse models: staging, marts, answers, checks, jobs
* ``streaming``  incremental loads and the lookback refresh
"""

__version__ = "0.1.0"
