"""End-to-end jobs over one estate: the archive job and the per-question entry points."""
