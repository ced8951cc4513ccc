"""Writers: Parquet layouts, audit logs and document tables."""
