"""Preparing text corpora for training language models: cleaning, deduplication, scoring, mixing and packing."""
