"""Structured Streaming jobs: running funnels and a continuously updated tag store.

Every job reads the ad log as a file stream, keeps its aggregation state in a
checkpointed state store, and merges the groups that a run updated into a
versioned Parquet store, so the published result after any number of
restarts counts each input row exactly once.
"""
