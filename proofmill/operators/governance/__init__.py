"""Completeness, consistency and freshness checks for business case evidence."""
