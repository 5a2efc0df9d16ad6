"""Query plan utilities shared across operators: checkpoints, size-aware and salted joins, and global ordering."""
