"""Reading and writing: the input tables, file hand-offs and the stored tables."""
