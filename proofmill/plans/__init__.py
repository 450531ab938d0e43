"""End-to-end jobs: read and validate the inputs, run the operators, check the results, publish a release.

Each job takes paths and settings and returns the published `Release`. Invalid input rows go to the
release's quarantine tables; with `strict`, they fail the job before anything is written.
"""

PAGE_SIZE = 10_000
"""Maximum number of group members per published row. Larger groups are split across rows, numbered by `page`."""
