"""Operators that prepare training text: filter, classify, clean, de-duplicate and pack documents."""
