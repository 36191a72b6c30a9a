"""End-to-end batch jobs. Each reads its inputs, validates its results, writes its documents and returns a summary."""
