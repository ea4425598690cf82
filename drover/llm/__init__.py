"""Preparation of language-model training data: filtering, deduplication, mixing and packing of texts.

Each module holds one operator with its own general interface; ``jobs`` applies
them with production parameters to a folder of tables. Nothing else in the
library imports this subpackage.
"""
