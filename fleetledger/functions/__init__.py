"""Column expressions built as Spark SQL strings.

A SQL string reaches the JVM in one call, whereas a tree of `Column` objects needs several calls per
node. On the wide invoice projections this saves seconds per job.
"""
