"""Writers: delimited text, routed and list-partitioned output, fan-out,
redistribution and compaction, audit rows, topics."""
