"""Operators that prepare text for training: filtering, deduplication, mixing, sharding and packing."""
