"""Named queries over a folder of Parquet tables. Each takes (spark, folder) and returns a DataFrame.

The sibling `*_sql` modules provide DuckDB SQL reference implementations that the tests compare against.
"""

ENTRIES_PER_PAGE = 50
"""Maximum entries per row of a paginated query, sized for a person or an agent to review at once."""
