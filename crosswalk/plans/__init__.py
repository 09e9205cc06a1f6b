"""Planning: find providers whose code is missing or incorrect, and enqueue the required changes."""
