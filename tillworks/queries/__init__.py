"""Jobs and reports exposed as functions of ``(spark, folder)``, where the folder holds a snapshot.

Jobs that write run against a scratch copy of the snapshot's store, so the snapshot is never
modified. Each ``*_sql`` module reimplements the corresponding module's queries in DuckDB SQL,
which the tests use as an independent reference.
"""
