"""DataFrame -> DataFrame operators, each usable on batch or streaming input
unless its docstring says it needs a whole table (windows, joins on versions)."""
