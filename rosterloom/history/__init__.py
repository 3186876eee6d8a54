"""Jobs that analyze changes over time across archived runs.

Most jobs first reduce the archive to one row per slug and run. A window partitioned by slug then
contains at most one row per run, regardless of how many cards or visits the slug had.
"""
