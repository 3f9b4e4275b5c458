"""Read-only reports. ``queries`` runs each of them on a data directory with the default parameters."""
