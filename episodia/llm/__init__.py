"""Text preparation for training corpora: filtering, near-copies, repeated passages, tokens and packing."""
