"""Incremental and streaming maintenance of the weekly tables."""
