"""Jobs and named analyses that tie sources, operators and tables together."""
