"""Operators that prepare web pages and documents as training text for
language models, and search vectors at scale."""
