"""Operators for preparing language-model training data: tokens, near copies, quality and packing."""
