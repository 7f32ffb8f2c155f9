"""Reusable relational steps of the routing pipeline."""
