"""Data quality checks. Each returns a report DataFrame; failing a job based on that report is a separate step."""
