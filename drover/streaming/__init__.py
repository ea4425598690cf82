"""Incremental maintenance of the clean export table as releases arrive."""
