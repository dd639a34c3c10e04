"""Column expressions shared by the operators (text, time, links, ranking)."""
