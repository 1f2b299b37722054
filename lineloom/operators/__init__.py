"""Relational building blocks, event pairing, graph reachability and archive sinks."""
