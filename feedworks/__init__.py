"""feedworks: Spark-native processing of file feeds and message streams.

The package is a set of functions from DataFrames to DataFrames, grouped by
layer:

* ``functions``  - column expressions (trimming, field splitting, number and
  time parsing, hashtag matching, JSON checks);
* ``sources``    - readers and writers for delimited text, key=value side
  files, ZIP archives, nested risk records and message topics;
* ``operators``  - reusable relational building blocks (config-driven joins
  and aggregations, lookups, ranking with ties, reconciliation, typing);
* ``plans``      - the analytics jobs of each business area, as DataFrame
  plans over the raw feeds;
* ``streaming``  - the same plans run as Structured Streaming queries with
  checkpoints, watermarks and micro-batch sinks.

Every job keeps its work inside Catalyst and Tungsten; the only Python stage
is the archive reader, which must open ZIP files inside tasks.
"""

__version__ = "0.1.0"
