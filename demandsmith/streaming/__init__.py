"""Incremental maintenance of the weekly history as site reports arrive."""
