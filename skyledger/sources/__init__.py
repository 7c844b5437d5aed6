"""Data sources: seed tables, the weather source, and landed files and messages."""
