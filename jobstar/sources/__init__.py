"""Readers and writers: the raw bucket, the stored dictionary, the run log, landing."""
