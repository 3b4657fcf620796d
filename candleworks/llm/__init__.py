"""Preparation of language-model training data: scans, filters, deduplication, packing."""
