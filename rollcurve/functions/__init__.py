"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings (usually column names) and returns a new one for
use in ``selectExpr``, ``where`` or ``expr``. This sends the whole expression to the JVM in one Py4J
call. The ``Column`` API makes several calls per operator and would take seconds to build a report's plan.
"""
