"""End-to-end jobs that read files or tables and write to an output directory. Run with ``python -m gridwright``."""
