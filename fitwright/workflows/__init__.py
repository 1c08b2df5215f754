"""Schema-agnostic, end-to-end workflows. The jobs in `plans` apply them to specific tables."""
