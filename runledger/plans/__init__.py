"""Jobs that combine operators and write tables: projection, chunk index and delivery."""
