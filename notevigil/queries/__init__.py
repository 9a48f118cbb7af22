"""Ready-made queries over a data folder, each a function of a session and the folder's path.

A query that saves tables writes them to a new folder in the scratch space and returns what it
reads back. Beside each query whose result is fixed lies a `.sql` file that states the same
result in plain DuckDB SQL; see `specification`.
"""
