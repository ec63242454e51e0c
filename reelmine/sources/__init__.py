"""I/O for raw text input, saved results, versioned tables and scratch storage."""
