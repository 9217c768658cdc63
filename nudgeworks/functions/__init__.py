"""Row-level expression builders.

Except in ``arrow``, each function takes and returns Spark SQL expression strings. These can be
composed and passed to ``selectExpr``, ``where`` or ``F.expr``, so a large expression is sent to the JVM
in a single call and evaluated there.
"""
