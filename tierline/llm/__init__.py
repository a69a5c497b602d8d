"""Operators that prepare text corpora: cleaning, deduplication, scoring, sharding and packing."""
