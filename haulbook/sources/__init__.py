"""Readers for archive tables, uploaded CSV text, folders of files and PDF pages."""
