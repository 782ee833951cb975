"""Readers and writers for files, declared tables, the transactional store and databases."""
