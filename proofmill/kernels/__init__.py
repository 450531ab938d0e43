"""Batch kernels for operations with no Spark built-in: Unicode normalization, BLAKE2b, image and markup processing.

Kernels only extract features. Spark partitions their input and applies all rules, joins and
aggregations to their output.
"""
