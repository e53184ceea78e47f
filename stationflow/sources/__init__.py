"""Readers and writers: input tables, raw file archives, the warehouse and portable exports."""
