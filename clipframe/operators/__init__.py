"""Table-level steps as DataFrame -> DataFrame functions."""
