"""Preparing text corpora for training language models: mixing, counting,
scanning, sharding, deduplicating, identifying and encoding documents."""
