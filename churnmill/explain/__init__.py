"""Model explainability: per-customer attributions and global feature importance."""
