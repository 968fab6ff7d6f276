"""Readers: landing tables, bronze CSV folders, lake layers, JDBC tables."""
