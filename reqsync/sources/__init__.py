"""Readers and writers: table snapshots, feed files, workbooks, batches and appends."""
