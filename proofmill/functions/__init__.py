"""Scalar helpers that take and return Spark SQL expression strings, so rules can be written as SQL."""
