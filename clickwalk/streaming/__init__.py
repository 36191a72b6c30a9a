"""Streaming jobs that update results incrementally as files arrive, instead of recomputing the full history.

Rows can arrive weeks late and none may be dropped, so the jobs do not use watermarks. Because Spark's
state store would then grow without bound, they keep state in time-partitioned Parquet tables instead,
and each micro-batch reads only the partitions it affects.
"""
