"""Preparing text and vector tables for training: filters, deduplication, mixing, encoding, search."""
