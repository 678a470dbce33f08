"""Warehouse tables and the steps that update them. Every step is idempotent."""
