"""Readers: estate tables, the instrument table, FASTQ heads and the real file system."""
