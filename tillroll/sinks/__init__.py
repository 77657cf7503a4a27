"""Writers: Parquet datasets, raw text landing, catalog tables and views, and
small tables that streams replace with each batch."""
