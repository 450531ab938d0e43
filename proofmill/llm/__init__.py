"""Operators that turn a raw corpus into training data for language models.

The rest of the library never imports this subpackage, so it can be left out of a deployment.
"""
