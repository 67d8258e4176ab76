"""Readers for uploaded files and the upload triage."""
