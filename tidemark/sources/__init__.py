"""Readers and writers: feed tables, hourly archives, the landing table, the ledger, JDBC."""
