"""Jobs over a folder of input tables, one function per named query."""
