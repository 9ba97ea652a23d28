"""Generic DataFrame transformations with no insurance or payments business logic."""
