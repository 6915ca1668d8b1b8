"""Readers and writers of the register's tables."""
