"""Incremental maintenance of clean tables from landed rows arriving as a stream."""
