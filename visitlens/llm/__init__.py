"""Operators that prepare training text: deduplication, filtering, counting, packing, rendering."""
