"""Brute-force reference implementations of each query in plain Python, sharing no code with the library."""
