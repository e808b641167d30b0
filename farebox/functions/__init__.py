"""Column-level building blocks: keys, validation rules and join helpers."""
