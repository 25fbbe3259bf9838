"""Reusable DataFrame operators: keyed mutations, per-key picks, lookups, SQL rendering."""
