"""End-to-end batch jobs. Each has a single entry point for a scheduler and can be rerun after an interruption."""
