"""Reusable DataFrame transformations; none of them collects data to the driver."""
