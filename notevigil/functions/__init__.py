"""Row-level helper functions.

Apart from `encoders` and `batches`, each function takes Spark SQL expression strings and returns
one, for use in `selectExpr` or `expr`. Nested lambdas read better as SQL than as `Column` calls,
and a whole expression reaches the JVM in one call instead of several per node.
"""
