"""Resumable file-to-file jobs that chain the operators."""
