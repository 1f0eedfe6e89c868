"""Reports on answers, pay, model errors and scoring requests."""
