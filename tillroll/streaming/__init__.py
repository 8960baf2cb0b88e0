"""Incremental jobs: streaming revenue, dimension refreshes and exactly-once extract loading."""
