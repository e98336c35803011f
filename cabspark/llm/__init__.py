"""Operators that turn a document corpus into training data: filter, deduplicate, mix and tokenise."""
