"""Structured Streaming jobs that incrementally update tables from orders, documents and invoice lines."""
