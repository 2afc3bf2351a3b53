"""Read-only analyses of concepts, stored evaluations and the call log."""
