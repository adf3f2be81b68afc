"""Batch jobs that read raw feeds or stored tables, apply operators and write to a warehouse."""
