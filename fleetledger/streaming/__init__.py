"""Structured Streaming jobs that update tables incrementally as files arrive.

No job sets a watermark, because rows may arrive weeks late and must not be dropped. Each `start_*`
function takes a `Store` and its input streams and returns the running query. When restarted on the
same store, the query resumes from its checkpoint.
"""
