"""Business rules and declared constraints, as set-based checks on stored and incoming rows."""
