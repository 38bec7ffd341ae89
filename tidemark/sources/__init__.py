"""Readers and writers: snapshot scans, landed CSV files, change files, schema stores and ledgers."""
