"""Business measures and slices over the gold star schema."""
