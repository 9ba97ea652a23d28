"""Spark jobs that turn raw insurance and payment records into validated, query-ready tables."""

__version__ = "0.1.0"
