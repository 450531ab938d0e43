"""Near-duplicate detection with shingles, MinHash banding and exact verification.

Documents with identical shingle sets share a `set_key` and are treated as one set throughout. Pairing,
scoring and clustering process each distinct set once, and reports derive pair counts among exact
duplicates without enumerating the pairs. `corpus.Corpus` orchestrates these steps.
"""
