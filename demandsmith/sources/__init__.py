"""Readers and writers of the planning tables."""
