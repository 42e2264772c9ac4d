"""Operators for preparing language-model training text: scoring, deduplication,
classification, decontamination, mixing and sharding of document tables."""
