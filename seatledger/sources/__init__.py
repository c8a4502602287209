"""Readers and writers: workbooks, CSV exports, stored tables and relational databases."""
