"""Readers and writers of the stored tables, published reports and audit logs."""
