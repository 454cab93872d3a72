"""Readers, writers and schema contracts for the extract and the warehouse."""
