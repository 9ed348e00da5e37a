"""Operators that prepare large text collections for language-model training: duplicates, quality, personal data, tokens."""
