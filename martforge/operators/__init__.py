"""Table operators: deduplication, keys, nested data, reshaping, generators, graphs."""

from martforge.operators import dedup, generate, graph, keys, nested, reshape

__all__ = ["dedup", "generate", "graph", "keys", "nested", "reshape"]
