"""Daily active user (DAU) metrics."""
