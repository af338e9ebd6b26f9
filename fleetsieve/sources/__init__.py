"""Readers for tables, folders and topics."""
