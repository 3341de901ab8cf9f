"""Preparing text for language-model training: cleaning, deduplication, formatting, packing."""
