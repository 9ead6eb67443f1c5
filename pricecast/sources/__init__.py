"""Readers for landed tables and raw feed documents."""
