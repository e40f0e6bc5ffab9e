"""Whole jobs (source -> operators -> sink) and table-level queries.

Each query function takes ``(spark, base)`` where ``base`` is a folder of
Parquet tables named ``<table>.parquet``, and returns a DataFrame. Jobs that
write output take explicit input and output locations; the table-level
wrappers put their output under a fresh folder of the session's shared
checkpoint location.
"""
