"""Sources and sinks outside the catalog: CSV, staged files, a paginated JSON API and external warehouses."""
