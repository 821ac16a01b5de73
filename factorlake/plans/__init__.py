"""Composed jobs: the refresh, the analysis, the back-test and incremental upserts."""
