"""Output tables with atomic commits, and their serialization formats."""
