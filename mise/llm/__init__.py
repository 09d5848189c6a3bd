"""Preparing training data for language models: filtering, deduplication, mixing, packing and formatting."""
