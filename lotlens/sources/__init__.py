"""Readers and writers: raw tables, wide exports, CSV and JDBC."""
