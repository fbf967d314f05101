"""Scalar expressions that take and return Spark SQL strings, for ``selectExpr`` or ``F.expr``.

They use only built-in functions, so they run in the JVM. SQL strings let a wide table's hundreds of
expressions be sent in a few Py4J calls; ``Column`` objects would need several calls per operator.
"""
