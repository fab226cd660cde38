"""Column expressions, and the small numpy helpers that tasks use on Arrow batches."""
