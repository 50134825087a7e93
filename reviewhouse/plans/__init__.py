"""Named queries over the warehouse, each a function of (spark, tables_dir)."""
