"""Readers, scanners and sinks of release archives and stored tables."""
