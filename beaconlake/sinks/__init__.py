"""Table sinks with idempotent writes that can be retried without duplicating rows."""
