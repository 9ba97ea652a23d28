"""Table storage: catalog databases, versioned Parquet tables, DML operations and maintenance."""
