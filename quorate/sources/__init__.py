"""Readers that parse archived pages, documents, responses and files into typed rows."""
