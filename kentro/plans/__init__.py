"""End-to-end batch jobs that combine readers, operators and writers."""
