"""Table I/O: declared schemas, data folders, the model store and scratch space."""
