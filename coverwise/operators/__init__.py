"""Reusable relational building blocks composed by the pipelines."""
