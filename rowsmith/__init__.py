"""rowsmith: batch and streaming jobs over text records, web logs and message streams.

Every operator is a function from DataFrame to DataFrame built on the
DataFrame API, so Catalyst plans, prunes and pushes down across operator
boundaries. Sources and sinks sit at the edges:

* ``rowsmith.sources``   - text, small files, archives, catalog tables, JDBC, topics
* ``rowsmith.sinks``     - delimited text, routed/partitioned output, audit tables, topics
* ``rowsmith.functions`` - column expressions (splitting, rounding, salting, log fields)
* ``rowsmith.operators`` - token counts, traffic, score reports, ranking, skew, quality, files
* ``rowsmith.streaming`` - Structured Streaming jobs over topic records and site records
* ``rowsmith.plans``     - whole jobs and table-level queries that wire the above together
"""

__version__ = "0.1.0"
