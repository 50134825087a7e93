"""Readers of the landing feeds and the load bookkeeping, and the warehouse tables."""
