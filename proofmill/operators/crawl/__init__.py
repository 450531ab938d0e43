"""Operators that read WARC records listed in a crawl index and extract text blocks with provenance."""
