"""Table schemas, readers, curated history and CSV input and output."""
