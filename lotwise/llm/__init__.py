"""Operators that prepare text for training language models: filters, duplicate detection, scans and tokenizers."""
