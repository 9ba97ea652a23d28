"""Insurance: the claims feed, warehouse models, policy history, reports and ML scoring."""
