"""Tests for proofmill."""
