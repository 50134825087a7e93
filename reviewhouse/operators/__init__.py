"""DataFrame operators of the warehouse: ingest, staging, keys, versioning,
dimensions, facts, rankings and the analytical operators."""
